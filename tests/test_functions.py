"""Test SQL expressions against Python reference implementations, using fixed and random inputs.

Malformed values are synthetic.
"""

from __future__ import annotations

import json
import re
import string
from datetime import date, datetime
from decimal import Context, Decimal
from fractions import Fraction
from random import Random

import pytest

from chainloom.functions import answers, events, json_text, quantities, times, words
from chainloom.functions.catalog import register_sql_functions
from chainloom.functions.sql import exact_sum, quote_identifier, text_literal
from tests.support import create_df, collect_rows, abi_encode_string, word


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column `x` and maps inputs to results."""

    def evaluate_expression(expression, values, data_type="STRING"):
        df = create_df(spark, f"x {data_type}", [(value,) for value in values])
        return dict(collect_rows(df, "x", expression))

    return evaluate_expression


def generate_random_texts(fragments, count=3000, longest=7):
    rng = Random(1)
    return {
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    }


def generate_random_numbers(count=300):
    rng = Random(2)
    edge_cases = [
        0,
        2**64 - 1,
        2**64,
        10**26,
        10**38 - 1,
        10**38,
        2**128,
        10**52,
        2**256 - 1,
    ]
    return edge_cases + [rng.getrandbits(rng.randint(1, 256)) for _ in range(count)]


def quantity(text):
    text = text.strip(string.whitespace)
    if re.fullmatch("0x[0-9a-fA-F]+", text):
        number = int(text[:66], 16)
    elif re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        mantissa, _, exponent = text.lower().partition("e")
        number = int(
            Fraction(mantissa) * Fraction(10) ** max(-999, min(int(exponent or 0), 999))
        )
    else:
        return None
    return number if abs(number) < 10**38 else None


def test_to_long_parses_supported_formats(evaluate):
    expected = {
        **{"0x10": 16, " 7 ": 7, "1.9": 1, "-1.9": -1, "1e3": 1000, "2.100e+04": 21000},
        **{str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)},
        **dict.fromkeys(
            [None, "", "0x", "0x ", "0x1g", "nan", "abc", str(2**63), hex(2**70)]
        ),
    }
    assert evaluate(quantities.to_long("x"), expected) == expected


def test_to_decimal_preserves_integer_precision(evaluate):
    expected = {
        "1234567890123456789": 1234567890123456789,
        "9" * 38 + ".99": 10**38 - 1,
        "-" + "9" * 38: 1 - 10**38,
        word(5) + "f" * 64: 5,
        "1e38": None,
        word(2**256 - 1) + "0" * 64: None,
    }
    assert evaluate(quantities.to_decimal("x"), expected) == expected


def test_quantity_parsing_matches_exact_arithmetic(evaluate):
    fragments = ["0x", "0x", "0", "0" * 31, "7", "19", "9" * 19, "f", *".eE-+ \n\v"]
    texts = generate_random_texts(fragments, 20_000)
    texts |= {
        formatter(n)
        for n in generate_random_numbers()
        for formatter in (hex, word, str)
    }
    expected = {text: quantity(text) for text in texts}
    assert evaluate(quantities.to_decimal("x"), texts) == expected
    long_overflows = {
        text: None for text, n in expected.items() if n and not -(2**63) <= n < 2**63
    }
    assert evaluate(quantities.to_long("x"), texts) == expected | long_overflows


def test_classify_quantity_format_reports_null_reason(evaluate):
    expected = {
        **dict.fromkeys([None, "", " ", " 0x "], "missing"),
        **dict.fromkeys(["nan", "0X1", "0x1g"], "unreadable"),
        **dict.fromkeys([hex(2**63), "1e19", word(2**255)], "overflow"),
        **{" 0xA": "hex", "-1.5": "decimal"},
    }
    assert (
        evaluate(
            quantities.classify_quantity_format("x", quantities.to_long("x")), expected
        )
        == expected
    )


def test_hex_amount_to_text_returns_exact_decimal_string(evaluate):
    expected = {
        formatter(n): str(n)
        for n in generate_random_numbers()
        for formatter in (hex, word, "{:X}".format)
    }
    expected |= {
        None: "0",
        "": "0",
        "2710": "10000",
        "0" * 90: "0",
        "0" * 90 + "a": "10",
    }
    expected |= dict.fromkeys(["0x", "0x1g", "0x1\n", "-0x1", hex(2**256)])
    assert evaluate(words.hex_amount_to_text("x"), expected) == expected


@pytest.mark.parametrize("places", [0, 1, 6, 18, 255])
def test_shift_decimal_point_divides_exactly(evaluate, places):
    context = Context(prec=100)
    expected = {
        str(n): f"{Decimal(n).scaleb(-places, context).normalize(context):f}"
        for n in [1_500_000, 100, *generate_random_numbers(30)]
    }
    assert evaluate(words.shift_decimal_point("x", str(places)), expected) == expected


def test_to_whole_units_preserves_small_amounts(evaluate):
    units = evaluate(
        quantities.to_whole_units("x", "18"), [400_000_000_000, None], "DECIMAL(38)"
    )
    assert units == {400_000_000_000: 4.0e-7, None: None}


def test_exact_sum_distinguishes_empty_input_from_overflow(spark):
    rows = [
        ("fits", 10**38 - 2),
        ("fits", 1),
        ("over", 10**38 - 1),
        ("over", 1),
        ("none", 5),
    ]
    create_df(spark, "k STRING, x DECIMAL(38)", rows).createOrReplaceTempView("amounts")
    sums_df = spark.sql(f"SELECT k, {exact_sum('x', 'x != 5')} FROM amounts GROUP BY k")
    assert dict(collect_rows(sums_df)) == {"fits": 10**38 - 1, "over": None, "none": 0}


def parse_json_array(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


JSON_FRAGMENTS = [
    "[",
    "]",
    "]",
    ",",
    ", ",
    "1",
    "10",
    '"a"',
    "'a'",
    "null",
    "NaN",
    "{}",
    "}",
    '"k":',
]


def test_parse_topics_accepts_only_valid_json_arrays(evaluate):
    texts = {
        prefix + text
        for text in generate_random_texts(JSON_FRAGMENTS, longest=5)
        for prefix in ("", "[")
    }
    sizes = evaluate(
        f"array_size({events.parse_topics('x')})", texts | {'["a"],"k":["b"]'}
    )
    arrays = {text: parse_json_array(text) for text in sizes}
    assert sizes == {
        text: None if array is None else len(array) for text, array in arrays.items()
    }


def test_parse_trace_address_accepts_only_integer_arrays(evaluate):
    def parse_int_array(text):
        array = parse_json_array(text)
        return (
            array if array is not None and all(type(n) is int for n in array) else None
        )

    texts = {
        f"[{text}]"
        for text in generate_random_texts([*JSON_FRAGMENTS, "1.5"], longest=4)
    }
    assert evaluate(events.parse_trace_address("x"), texts) == {
        text: parse_int_array(text) for text in texts
    }


def test_to_json_array_adds_spaces_only_between_elements(evaluate):
    arrays = [[], ["a"], ["a", None, "b"], ["a,b", '","', "\\", "null,"], [None, None]]
    expected = {json.dumps(array): json.dumps(array) for array in arrays} | {None: "[]"}
    json_expr = json_text.to_json_array("from_json(x, 'ARRAY<STRING>')")
    assert evaluate(json_expr, expected) == expected


def test_address_decoders_differ_on_case_and_short_topics(evaluate):
    topic = "0x" + "0" * 24 + "Ab" * 20
    address = "0x" + "Ab" * 20
    topics = [topic, "0xabc", None]
    expected_decoded = {topic: address.lower(), "0xabc": "0x", None: None}
    assert evaluate(events.decode_topic_address("x"), topics) == expected_decoded
    expected_suffixes = {topic: address, "0xabc": "0x0xabc", None: None}
    assert evaluate(events.extract_address_suffix("x"), topics) == expected_suffixes


def test_block_timestamps_and_dates_use_utc(evaluate):
    epoch_seconds = [-1, 0, 86_399, 253_402_300_800]
    assert evaluate(times.block_time("x"), epoch_seconds, "BIGINT") == dict(
        zip(
            epoch_seconds,
            [None, datetime(1970, 1, 1), datetime(1970, 1, 1, 23, 59, 59), None],
        )
    )
    monday = 1_709_510_400
    week_start_expr = times.week_start(times.utc_day(times.block_time("x")))
    expected = {monday - 1: date(2024, 2, 26), monday: date(2024, 3, 4)}
    assert evaluate(week_start_expr, expected, "BIGINT") == expected


def test_decode_abi_string_handles_dynamic_and_bytes32_encodings(evaluate):
    expected = {
        abi_encode_string(b"USDC"): "USDC",
        abi_encode_string(b"x" * 32): "x" * 32,
        abi_encode_string("\u00a0 a\0b\n\u3000".encode()): "a\0b",
        word(64) + word(9)[2:] + abi_encode_string(b"far")[66:]: "far",
        abi_encode_string(b""): "",
        abi_encode_string(b"bad\xff"): "",
        abi_encode_string(b"short padding")[:-2]: "",
        abi_encode_string(b"dirty padding")[:-1] + "1": "",
        "0x" + b"MKR".ljust(32, b"\0").hex().upper(): "MKR",
        **dict.fromkeys(["0x", "0x4", "4d", "0xzz"]),
    }
    assert (
        evaluate(answers.decode_abi_string(answers.payload("x")), expected) == expected
    )


def test_decode_abi_string_drops_only_invalid_utf8_bytes(evaluate):
    fragments = (
        "00 10 41 80 9f a0 bf c0 c3 e0 ed ef f0 f4 f5 90 8f efbfbd f09f9fa3".split()
    )
    expected = {
        f"0x{digits}": bytes.fromhex(digits)
        .partition(b"\0")[0]
        .decode(errors="ignore")
        .strip()
        for digits in generate_random_texts(fragments) - {""}
    }
    assert (
        evaluate(answers.decode_abi_string(answers.payload("x")), expected) == expected
    )


def test_decodes_decimals_and_total_supply(evaluate):
    decimals = {
        word(6): 6,
        "0x12": 18,
        word(300): 300,
        word(8) + "ff": 8,
        word(300) + "00": 76800,
    }
    decimals |= {word(2**31 - 1): 2**31 - 1, word(2**31): None, "0x": None}
    assert evaluate(answers.decode_decimals(answers.payload("x")), decimals) == decimals
    supplies = {
        word(2**256 - 1) + "ff": str(2**256 - 1),
        "0x0100": "256",
        word(0): "0",
        "0x": None,
    }
    assert (
        evaluate(answers.decode_total_supply(answers.payload("x")), supplies)
        == supplies
    )


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a \\ `name`"
    result_df = spark.sql(f"SELECT {text_literal(text)} AS {quote_identifier(text)}")
    assert result_df.first().asDict() == {text: text}


def test_registered_functions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    result_df = spark.sql(
        """SELECT whole_units(quantity_to_decimal('0xf4240'), 6), quantity_to_long('1e3'),
            hex_amount_to_text(repeat('f', 64)), address_in_word(topic_list('["0xabc"]')[0]),
            address_at_end('0xabc'), utc_day(block_time(86400))"""
    )
    assert collect_rows(result_df) == [
        (1.0, 1000, str(2**256 - 1), "0x", "0x0xabc", date(1970, 1, 2))
    ]
