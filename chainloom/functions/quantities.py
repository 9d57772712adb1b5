"""Parsers for quantities: numbers encoded as strings.

A quantity is either `0x` followed by hex digits, of which only the first 64 are used, or a decimal
number with optional sign, fraction and exponent. Surrounding ASCII whitespace is ignored. Amounts
are never parsed through a floating-point type, so they keep full precision.
"""

from __future__ import annotations

import string

from chainloom.functions.words import first_word, hex_to_decimal

_HEX_PATTERN = r"r'^\s*+0x[0-9a-fA-F]++\s*+\z'"
_DECIMAL_PATTERN = r"r'^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z'"
_MISSING_PATTERN = r"r'^\s*+(?:0x)?\s*+\z'"
# Fast paths: nearly all quantities use one of these two formats, which need no trimming or padding.
_PLAIN_DIGITS_PATTERN = r"r'^\d{1,38}\z'"
_PLAIN_WORD_PATTERN = r"r'^0x0{32}[0-9a-fA-F]{32}\z'"


def to_decimal(text: str) -> str:
    """Parse a quantity as DECIMAL(38, 0), truncated toward zero; null if invalid or on overflow."""
    word = first_word(_hex_digits(text))
    return f"""CASE
        WHEN {text} RLIKE {_PLAIN_DIGITS_PATTERN} THEN CAST({text} AS DECIMAL(38, 0))
        WHEN {text} RLIKE {_PLAIN_WORD_PATTERN} THEN {hex_to_decimal(text, start=35)}
        WHEN {text} RLIKE {_bounded_hex_pattern(digits=32)} THEN {hex_to_decimal(word, start=33)}
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN try_cast({_integer_part(text)} AS DECIMAL(38, 0))
    END"""


def to_long(text: str) -> str:
    """Parse a quantity as BIGINT, truncated toward zero; null if invalid or on overflow."""
    integer_text = f"""CASE
        WHEN {text} RLIKE {_PLAIN_DIGITS_PATTERN} THEN {text}
        WHEN {text} RLIKE {_bounded_hex_pattern(digits=16)} THEN conv({_hex_digits(text)}, 16, 10)
        WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN {_integer_part(text)}
    END"""
    return f"try_cast({integer_text} AS BIGINT)"


def _bounded_hex_pattern(digits: int) -> str:
    """Build a regex for hex quantities with at most `digits` significant digits."""
    short_form = f"0*+[0-9a-fA-F]{{0,{digits}}}+"
    full_word = f"0{{{64 - digits}}}[0-9a-fA-F]*+"
    return rf"r'^\s*+0x(?=\S)(?:{short_form}|{full_word})\s*+\z'"


def _hex_digits(text: str) -> str:
    return f"substr(btrim({text}, '{string.whitespace}'), 3, 64)"


def _integer_part(text: str) -> str:
    """Extract the signed integer part after applying the exponent. A cast wouldn't truncate."""
    sign = rf"regexp_extract({text}, r'^\s*(-?)')"
    significand = rf"regexp_replace({text}, r'^[^1-9eE]+|[eE].*|\D', '')"
    fraction = rf"regexp_extract({text}, r'\.(\d*)')"
    exponent = rf"coalesce(try_cast(regexp_extract({text}, r'[eE](\S+)') AS DOUBLE), 0)"
    width = f"least(length({significand}) - length({fraction}) + {exponent}, 39)"
    return f"concat({sign}, '0', rpad({significand}, CAST(greatest({width}, 0) AS INT), '0'))"


def classify_quantity_format(text: str, parsed_value: str) -> str:
    """Return the format of `text`, or the reason its `parsed_value` is null."""
    return f"""CASE
        WHEN {parsed_value} IS NOT NULL THEN IF(contains({text}, '0x'), 'hex', 'decimal')
        WHEN {text} IS NULL OR {text} RLIKE {_MISSING_PATTERN} THEN 'missing'
        WHEN {text} RLIKE {_HEX_PATTERN} OR {text} RLIKE {_DECIMAL_PATTERN} THEN 'overflow'
        ELSE 'unreadable'
    END"""


def to_whole_units(amount: str, decimals: str) -> str:
    """Convert an amount in an asset's smallest unit to whole coins or tokens, as a DOUBLE."""
    return f"try_divide(CAST({amount} AS DOUBLE), pow(10D, {decimals}))"
