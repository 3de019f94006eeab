"""Strict date parsing: a value either is a valid calendar date in the given form or is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(col: Column | str) -> Column:
    """Exactly eight digits forming a valid ``yyyyMMdd`` date, else NULL."""
    c = _col(col)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def parse_iso_date(col: Column | str) -> Column:
    """A valid ISO ``yyyy-MM-dd`` date, else NULL."""
    c = _col(col)
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def in_open_range(col: Column | str, after: str, before: str) -> Column:
    """Dates strictly after ``after`` and strictly before ``before``."""
    c = _col(col)
    return (c > F.lit(after).cast("date")) & (c < F.lit(before).cast("date"))


def in_compact_range(col: Column | str, after: str, before: str) -> Column:
    """``in_open_range`` for ``yyyyMMdd`` text, compared as text; only valid dates are told apart."""
    c = _col(col)
    return (c > after.replace("-", "")) & (c < before.replace("-", ""))
