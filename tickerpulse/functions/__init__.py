"""Column functions: text folding, date and number parsing, price arithmetic."""

from tickerpulse.functions.dates import parse_compact_date, parse_iso_date, in_open_range
from tickerpulse.functions.numbers import (
    parse_double, parse_long, pct_change, rise_flag, signed_move, is_missing_text,
)
from tickerpulse.functions.text import (
    ascii_fold, normalize_headline, clean_company_name, short_alias, tokenize,
    has_token, WORD_PATTERN, UNICODE_WORD_PATTERN,
)

__all__ = [
    "parse_compact_date", "parse_iso_date", "in_open_range",
    "parse_double", "parse_long", "pct_change", "rise_flag", "signed_move",
    "is_missing_text", "ascii_fold", "normalize_headline", "clean_company_name",
    "short_alias", "tokenize", "has_token", "WORD_PATTERN", "UNICODE_WORD_PATTERN",
]
