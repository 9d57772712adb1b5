"""Exact arithmetic on EVM words: unsigned 256-bit integers encoded as 64 hex digits."""

from __future__ import annotations

_LIMB_DIGITS = 26
_LIMB = f"DECIMAL({_LIMB_DIGITS}, 0)"
_LIMB_BASE = f"{10**_LIMB_DIGITS}BD"


def first_word(hex_data: str) -> str:
    """Return the first 64 hex digits, left-padding shorter input with zeros."""
    return f"lpad({hex_data}, 64, '0')"


def hex_to_decimal(text: str, start: int) -> str:
    """Convert the 32 hex digits at 1-based position `start` to DECIMAL(38, 0); null on overflow."""
    high, low = (
        f"CAST(conv(substr({text}, {position}, 16), 16, 10) AS DECIMAL(20, 0))"
        for position in (start, start + 16)
    )
    return f"try_add(try_multiply({high}, {2**64}BD), {low})"


def word_to_text(word: str) -> str:
    """Convert a word to a decimal string of up to 78 digits, without leading zeros.

    No Spark numeric type is wide enough, so it is accumulated 32 bits at a time in three limbs.
    """
    low = f"(limbs.low * {2**32} + CAST(conv(piece, 16, 10) AS BIGINT))"
    middle = f"(limbs.middle * {2**32} + {low} DIV {_LIMB_BASE})"
    high = f"(limbs.high * {2**32} + {middle} DIV {_LIMB_BASE})"
    padded_limbs = ", ".join(
        f"lpad(CAST(limbs.{limb} AS STRING), {_LIMB_DIGITS}, '0')"
        for limb in ("high", "middle", "low")
    )
    return f"""aggregate(
        regexp_extract_all({word}, '.{{8}}', 0),
        {_build_limb_struct("0", "0", "0")},
        (limbs, piece) -> {_build_limb_struct(high, f"{middle} % {_LIMB_BASE}", f"{low} % {_LIMB_BASE}")},
        limbs -> regexp_replace(concat({padded_limbs}), '^0+(?=.)', ''))"""


def _build_limb_struct(high: str, middle: str, low: str) -> str:
    return (
        f"struct(CAST({high} AS {_LIMB}) AS high, CAST({middle} AS {_LIMB}) AS middle, "
        f"CAST({low} AS {_LIMB}) AS low)"
    )


def hex_amount_to_text(amount: str) -> str:
    """Convert a feed amount (hex digits, `0x` optional) to an exact decimal string.

    A null or empty amount becomes `0`. Invalid input and values over 256 bits become null.
    """
    digits = f"replace({amount}, '0x')"
    word = first_word(f"trim(LEADING '0' FROM {digits})")
    return rf"""CASE
        WHEN {amount} IS NULL OR {amount} = '' THEN '0'
        WHEN {amount} RLIKE r'^(?:0x)?[0-9a-fA-F]{{1,16}}\z' THEN conv({digits}, 16, 10)
        WHEN {amount} RLIKE r'^(?:0x)?0*[0-9a-fA-F]{{1,64}}\z' THEN {word_to_text(word)}
    END"""


def shift_decimal_point(digits: str, scale: str) -> str:
    """Divide a decimal string by 10^`scale`, in plain notation and without trailing zeros."""
    integer_part = (
        f"coalesce(nullif(left({digits}, length({digits}) - {scale}), ''), '0')"
    )
    fraction = f"lpad(right({digits}, {scale}), {scale}, '0')"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM concat({integer_part}, '.', {fraction})))"
