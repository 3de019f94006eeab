"""Text transforms used to match company names inside headlines and to split reviews."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Maximal runs of ASCII letters, digits and underscore; accented letters split words.
WORD_PATTERN = "[A-Za-z0-9_]+"
# Letter-aware alternative for callers who want accented words kept whole.
UNICODE_WORD_PATTERN = "[\\p{L}\\p{N}_]+"


def _make_fold_udf():
    # Built inside a function so the worker receives the code itself and needs
    # no installed copy of this package.
    def fold_series(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def fold_one(text):
            if text is None or text.isascii():
                return text
            return ud.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")

        return pd.Series([fold_one(t) for t in texts], dtype=object)

    return pandas_udf(fold_series, T.StringType())


_fold_udf = _make_fold_udf()


def fold_text(text: str | None) -> str | None:
    """The same fold for one Python string."""
    if text is None or text.isascii():
        return text
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


def ascii_fold(col: Column | str) -> Column:
    """NFKD-decompose, then delete every non-ASCII character.

    Spark has no Unicode normalisation function, so this is the one vectorised
    Python step; ASCII strings skip the decomposition. '™' gives 'TM', 'ﬁ' gives
    'fi', 'é' gives 'e', a no-break space gives a space, 'ß' vanishes.
    """
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def normalize_headline(col: Column | str) -> Column:
    """Headline text with double quotes removed, folded, then lower-cased.

    Pure-ASCII text decomposes to itself, so only other texts are handed to the
    Python fold; ASCII rows send it a NULL and are lower-cased on the JVM. One pass,
    and the Arrow batches carry almost nothing for the common case.
    """
    c = F.col(col) if isinstance(col, str) else col
    unquoted = F.replace(c, F.lit('"'), F.lit(""))
    folded = ascii_fold(F.when(~is_ascii(unquoted), unquoted))
    return F.lower(F.coalesce(folded, unquoted))


def is_ascii(col: Column | str) -> Column:
    """True when every character is ASCII (one byte per character in UTF-8)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c) == F.length(c)


def has_token(col: Column | str, token: str = "Limited", sep: str = "_") -> Column:
    """True when the exact, case-sensitive token is one of the sep-separated pieces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_contains(F.split(c, _regex_literal(sep)), token)


def clean_company_name(folded_name: Column | str, sep: str = "_") -> Column:
    """Drop the last sep-separated token, join the rest with spaces and lower-case."""
    c = F.col(folded_name) if isinstance(folded_name, str) else folded_name
    tokens = F.split(c, _regex_literal(sep))
    return F.lower(F.array_join(F.slice(tokens, 1, F.size(tokens) - 1), " "))


def short_alias(clean_name: Column | str, words: int = 2) -> Column:
    """The first ``words`` pieces of the name split on single spaces, joined by one space."""
    c = F.col(clean_name) if isinstance(clean_name, str) else clean_name
    return F.array_join(F.slice(F.split(c, " "), 1, words), " ")


def tokenize(col: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of the pattern's matches, in text order, case kept; NULL text gives an empty array."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.regexp_extract_all(c, F.lit(pattern), 0), F.array().cast("array<string>"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
