"""Price parsing and the percentage-change arithmetic behind reaction flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(col: Column | str) -> Column:
    """NULL, empty after trimming, or the text 'null' in any case."""
    t = F.trim(_col(col))
    return t.isNull() | (t == "") | (F.lower(t) == "null")


def parse_double(col: Column | str) -> Column:
    """Trimmed text as double; NULL, empty, 'null', unparsable, 'NaN' and infinite values give NULL.

    So do numbers with the type letter of program code, such as '12.5d', which the cast would take.
    """
    text = F.trim(_col(col))
    value = text.try_cast("double")
    return F.when((F.abs(value) < float("inf")) & ~F.lower(F.right(text, F.lit(1))).isin("d", "f"), value)  # NaN ranks above infinity


def parse_long(col: Column | str) -> Column:
    """Trimmed text as long; NULL, empty, 'null' or unparsable give NULL."""
    return F.trim(_col(col)).try_cast("bigint")


def pct_change(cur: Column | str, base: Column | str) -> Column:
    """``(cur - base) * 100 / base`` in doubles, in that order; NULL when base is NULL or 0."""
    c, b = _col(cur).cast("double"), _col(base).cast("double")
    return F.when(b != 0, (c - b) * 100 / b)


def rise_flag(pct: Column | str, threshold: float = 5.0) -> Column:
    """1 when pct >= threshold, else 0; NULL pct gives 0."""
    return F.when(_col(pct) >= threshold, 1).otherwise(0).cast("int")


def signed_move(pct: Column | str, threshold: float = 5.0) -> Column:
    """1 for a rise of at least threshold, -1 for a fall of at least threshold, 0 flat, 100 unpriced."""
    p = _col(pct)
    return (F.when(p.isNull(), 100).when(p >= threshold, 1)
            .when(p <= -threshold, -1).otherwise(0).cast("int"))
