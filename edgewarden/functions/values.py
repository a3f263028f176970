"""Strict numeric parsing and tokenization of stored strings.

Values are validated by regex first, since a plain cast also accepts padding, exponents and ``NaN``.
"""

from edgewarden.functions.sql import Sql, quote

# Accepted formats for decimals, integers, numeric row keys and search terms.
NUMERIC_PATTERN = r"-?[0-9]{1,9}(\.[0-9]{1,9})?"
INTEGER_PATTERN = r"-?[0-9]{1,9}"
NUMERIC_KEY_PATTERN = r"[+-]?[0-9]+"
TERM_PATTERN = r"[\p{L}\p{N}]+"


def _cast_if_matching(text: Sql, pattern: str, data_type: str) -> Sql:
    anchored_pattern = quote(rf"\A{pattern}\z")
    return f"try_cast(regexp_extract({text}, {anchored_pattern}, 0) AS {data_type})"


def as_numeric(text: Sql) -> Sql:
    """Cast ``text`` to double if it is a plain decimal number, otherwise return null."""
    return _cast_if_matching(text, NUMERIC_PATTERN, "DOUBLE")


def as_whole(text: Sql) -> Sql:
    """Cast ``text`` to int if it is an integer of at most nine digits, otherwise return null."""
    return _cast_if_matching(text, INTEGER_PATTERN, "INT")


def as_long_id(row_key: Sql) -> Sql:
    """Cast an optionally signed integer row key to bigint; null if invalid or out of range."""
    return _cast_if_matching(row_key, NUMERIC_KEY_PATTERN, "BIGINT")


def words(text: Sql) -> Sql:
    """Tokenize ``text`` into alphanumeric words, preserving order and case; null yields ``[]``."""
    return f"regexp_extract_all(coalesce({text}, ''), {quote(TERM_PATTERN)}, 0)"


def terms(text: Sql) -> Sql:
    """Return the ``words`` of ``text`` as lowercase search terms.

    Lowercasing runs after tokenization because it can add combining marks that would split a word.
    """
    return f"transform({words(text)}, _word -> lower(_word))"
