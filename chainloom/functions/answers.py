"""Decoders for the return data of token contract calls.

`payload` normalizes return data to the lowercase hex digits that the other functions expect.
"""

from __future__ import annotations

from chainloom.functions.sql import let
from chainloom.functions.words import first_word, word_to_text

# The well-formed UTF-8 byte sequences of RFC 3629, as patterns over hex digits.
_UTF8_CONTINUATION_BYTE = "[89ab]."
_UTF8_CHARACTER = "|".join(
    [
        "[0-7].",
        f"(?:c[2-9a-f]|d.){_UTF8_CONTINUATION_BYTE}",
        f"(?:e0[ab].|e[1-9abcef]{_UTF8_CONTINUATION_BYTE}|ed[89].){_UTF8_CONTINUATION_BYTE}",
        f"(?:f0[9ab].|f[1-3]{_UTF8_CONTINUATION_BYTE}|f48.){_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}",
    ]
)
_TRIM_PATTERN = r"r'(?U)^\s++|(?<!\s)\s++\z'"


def payload(return_data: str) -> str:
    """Extract the hex digits of return data; null unless it is `0x` and one or more whole bytes."""
    is_valid = (
        rf"{return_data} RLIKE r'^0x[0-9a-fA-F]++\z' AND length({return_data}) % 2 = 0"
    )
    return f"IF({is_valid}, lower(substr({return_data}, 3)), NULL)"


def decode_abi_string(hex_data: str) -> str:
    """Decode and trim a length-prefixed name or symbol, falling back to a null-terminated one."""
    text = f"coalesce({_decode_length_prefixed(hex_data)}, {_decode_null_terminated(hex_data)})"
    return f"regexp_replace({text}, {_TRIM_PATTERN}, '')"


def _decode_length_prefixed(hex_data: str) -> str:
    """Decode an ABI string: an offset to a length word, then valid UTF-8 zero-padded to a word."""
    body = f"substr({hex_data}, 2 * place + 65, 2 * size)"
    padding = f"substr({hex_data}, 2 * (place + size) + 65, 2 * pmod(-size, 32))"
    is_complete = (
        f"length({body}) = 2 * size AND {padding} = repeat('00', pmod(-size, 32))"
    )
    text = f"IF({is_complete}, try_validate_utf8(CAST(unhex({body}) AS STRING)), NULL)"
    return let(
        "place",
        _decode_size_at(hex_data, "0"),
        let("size", _decode_size_at(hex_data, "place"), text),
    )


def _decode_size_at(hex_data: str, byte_offset: str) -> str:
    """Decode the word at a byte offset; null if truncated or too large for an offset or length."""
    low_digits = f"regexp_extract(substr({hex_data}, 2 * {byte_offset} + 1, 64), '^0{{57}}(.{{7}})')"
    return f"CAST(conv({low_digits}, 16, 10) AS INT)"


def _decode_null_terminated(hex_data: str) -> str:
    """Decode the bytes before the first null byte, dropping invalid UTF-8."""
    return f"CAST(unhex(regexp_replace({hex_data}, '00.*|({_UTF8_CHARACTER})|..', '$1')) AS STRING)"


def decode_decimals(hex_data: str) -> str:
    """Decode the first word if below 256, else all bytes as one number; null on INT overflow."""
    hex_value = f"""CASE
        WHEN {hex_data} RLIKE '^0{{62}}..' THEN substr({hex_data}, 63, 2)
        WHEN {hex_data} RLIKE '^0*+.{{0,8}}$' THEN right({hex_data}, 8)
    END"""
    return f"try_cast(conv({hex_value}, 16, 10) AS INT)"


def decode_total_supply(hex_data: str) -> str:
    """Decode the first word as an exact decimal string."""
    return word_to_text(first_word(hex_data))
