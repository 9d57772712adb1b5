"""Generate a small synthetic blockchain dataset with a wide range of edge cases.

Values are drawn from small pools, producing duplicate keys with conflicting values, ids that are
out of order with run ids, overflowing sums, and nulls in every nullable column. Malformed strings
are intentional.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from chainloom.chain import INITIAL_MARK, TRANSFER_SIGNATURE
from tests.support import address, abi_encode_string, word

_MONDAY_TIMESTAMP = 1_709_510_400
_BLOCK_NUMBERS = [
    INITIAL_MARK + n for n in (-501, 0, 1, 2, 3, 499, 500, 501, 1750, 1751, 2600, 7300)
]
_TIMESTAMPS = [
    _MONDAY_TIMESTAMP + 3600 * hour
    for hour in (-1, 0, 5, 23, 24, 100, 167, 168, 400, 730, 900)
]
_EDGE_CASE_TIMESTAMPS = [-1, 0, 253_402_300_799, 253_402_300_800, 2**62]
_RUN_IDS = range(1, 13)
_EDGE_CASE_QUANTITIES = [
    *("", " ", "0x", "0X1", "0x1g", "nan", "1e", ".", "1_0", "١", "--1"),
    *(
        "0",
        "-0.9",
        "1.9",
        "+7",
        ".5e1",
        "5.",
        "1E3",
        "12e-1",
        "0e999",
        "1e-999",
        "1e999",
    ),
    *(
        " 0xFf\n",
        "\t42 ",
        "0" * 50 + "7",
        word(5) + "f" * 64,
        word(2**256 - 1),
        word(10**38),
    ),
    *(
        str(2**63),
        str(2**63 - 1),
        str(10**38),
        "9" * 38 + ".9",
        word(10**38 - 1),
        "7" * 38,
    ),
]
_EDGE_CASE_AMOUNTS = [
    "",
    "0x",
    "2710",
    "0XA",
    "0x1g",
    " 0x1",
    "0xAbC",
    word(2**256 - 1),
    hex(2**256),
]
_TRACE_ADDRESSES = [
    "[]",
    "[]",
    "[0]",
    "[1]",
    "[10]",
    "[1, 0]",
    "[1,0]",
    "[ 1 ]",
    "[0, 1, 2]",
]
_EDGE_CASE_TRACE_ADDRESSES = [
    "",
    "[1",
    "[1]]",
    "[null]",
    '["1"]',
    "[1.5]",
    "7",
    "[[1]]",
]
_CALL_RESULTS = [
    *(
        abi_encode_string(text)
        for text in (b"Coin", b"", b' a,"b"\r\n\\c ', b"x" * 70, b"bad\xff")
    ),
    *(
        abi_encode_string("\u2003Ż \U0001f7e3\u00a0".encode()),
        abi_encode_string(b"cut off")[:-8],
    ),
    *(
        "0x" + b"MKR".ljust(32, b"\0").hex(),
        "0x41ff42c3",
        "0x",
        "0x4",
        "4d",
        "0xzz",
        "0x06",
    ),
    *(word(6), word(300), word(2**31), word(2**256 - 1), word(8) + "f" * 64),
]


def generate_irregular_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    return {
        "raw_blocks": generator.landed(70, generator.block),
        "raw_transactions": generator.landed(200, generator.transaction),
        "raw_traces": generator.landed(500, generator.trace),
        "raw_logs": generator.landed(600, generator.log),
        "block_feed": [
            {
                "line_id": line_id,
                "received_at": _received_at(line_id),
                "line": generator.line(),
            }
            for line_id in generator.sample(range(-50, 1000), 90)
        ],
        "extract_runs": [generator.run(run_id) for run_id in (*_RUN_IDS[1:], 20, 21)],
        "token_metadata": [generator.metadata(token) for token in range(0xA0, 0xA7)],
        "metadata_calls": [
            generator.call(call_id) for call_id in generator.sample(range(1000), 120)
        ],
        "token_requests": [{"token_address": generator.token(30)} for _ in range(20)],
        "address_labels": [generator.label() for _ in range(30)],
    }


def _received_at(line_id: int) -> datetime:
    return datetime(2024, 3, 4) + timedelta(seconds=1799.5 * line_id)


class _RandomRowGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list | None = None, rate: float = 0.08
    ) -> object:
        return (
            self.choice([None, *(edge_cases or [])])
            if self.random() < rate
            else default
        )

    def any_case(self, text: str) -> str:
        return "0x" + text[2:].upper() if self.random() < 0.15 else text

    def party(self) -> int:
        return self.choice([0, 0xAA, 0xAA, 0xAB, self.randrange(0xAC, 0xD0)])

    def account(self) -> str | None:
        return self.mostly(self.any_case(address(self.party())), [""])

    def token(self, pool_size: int = 14) -> str | None:
        return self.mostly(
            self.any_case(address(0xA0 + self.randrange(pool_size))), [""]
        )

    def number(self) -> int | None:
        return self.mostly(
            self.choice(_BLOCK_NUMBERS), [INITIAL_MARK + self.randrange(9000)]
        )

    def hash(self, null_rate: float = 0.08) -> str | None:
        return self.mostly(
            word(0xF00 + self.choice([0, self.randrange(90)])), rate=null_rate
        )

    def quantity(self) -> str | None:
        amount = self.randrange(10 ** self.randrange(1, 24))
        return self.mostly(
            self.choice([str, hex, word])(amount), _EDGE_CASE_QUANTITIES, 0.35
        )

    def amount(self) -> str | None:
        return self.mostly(
            hex(self.randrange(10 ** self.randrange(24))), _EDGE_CASE_AMOUNTS, 0.25
        )

    def time(self) -> int | None:
        return self.mostly(self.choice(_TIMESTAMPS), _EDGE_CASE_TIMESTAMPS, 0.25)

    def landed(self, count: int, row_factory) -> list[dict]:
        ids = self.sample(range(10 * count), count)
        return [
            {"id": row_id, "run_id": self.choice(_RUN_IDS), **row_factory()}
            for row_id in ids
        ]

    def block(self) -> dict:
        return {
            "number": self.number(),
            "timestamp": self.time(),
            "hash": self.hash(),
            "gas_used": self.quantity(),
            "gas_limit": self.quantity(),
        }

    def transaction(self) -> dict:
        return {
            "hash": self.hash(),
            "block_number": self.number(),
            "transaction_index": self.mostly(self.randrange(5)),
            "from_address": self.account(),
            "to_address": self.account(),
            **{name: self.quantity() for name in ("value", "gas", "gas_price")},
        }

    def trace(self) -> dict:
        return {
            "transaction_hash": self.hash(null_rate=0.006),
            "block_number": self.number(),
            "trace_address": self.mostly(
                self.choice(_TRACE_ADDRESSES), _EDGE_CASE_TRACE_ADDRESSES, 0.15
            ),
            "call_type": self.mostly("call", ["CALL", "call ", "delegatecall"], 0.3),
            "error": self.choice(
                [None, None, None, None, "", "reverted", "Reverted", " "]
            ),
            "from_address": self.account(),
            "to_address": self.account(),
            "value": self.quantity(),
        }

    def topics(self) -> list:
        signature = self.mostly(
            TRANSFER_SIGNATURE, [word(1), TRANSFER_SIGNATURE.upper()], 0.15
        )
        indexed_args = [
            self.mostly(self.any_case(word(self.party())), ["0xabc", ""])
            for _ in range(3)
        ]
        return [signature, *indexed_args][
            : self.choice([0, 1, 2, 3, 3, 3, 3, 3, 3, 4, 4])
        ]

    def log(self) -> dict:
        text = json.dumps(self.topics())
        edge_cases = [
            text[:75],
            text + "]",
            f" {text}",
            text.replace('["', '[ "'),
            "{}",
            '"x"',
        ]
        return {
            "transaction_hash": self.hash(null_rate=0.006),
            "block_number": self.number(),
            "log_index": self.mostly(self.randrange(12)),
            "address": self.token(),
            "data": self.mostly(self.quantity(), ["-5"], 0.02),
            "topics": self.mostly(text, [*edge_cases, text.replace('"', "'")], 0.15),
        }

    def fields(self, **values: object) -> dict:
        return {name: value for name, value in values.items() if self.random() > 0.01}

    def message(self) -> dict:
        tx_indexes = (
            self.mostly([0, 1, 2], [[2, 0, 1], [0, 1, 1, 2], [5, None, 0, 1, 2]], 0.3)
            or []
        )
        non_null_indexes = [index for index in tx_indexes if index is not None]
        referenced_indexes = [
            self.mostly(index, [9, -1], 0.01) for index in non_null_indexes
        ]
        header = self.fields(
            number=self.number(),
            timestamp=self.time(),
            hash=self.hash(),
            gasUsed=self.amount(),
        )
        return self.fields(
            header=self.mostly(header),
            transactions=[self.feed_transaction(index) for index in tx_indexes],
            traces=self.mostly(
                [self.feed_trace(index) for index in referenced_indexes], [[]]
            ),
            logs=self.mostly(
                [self.feed_log(index) for index in referenced_indexes], [[]]
            ),
            unknown={"logs": [1]},
        )

    def feed_transaction(self, index: int | None) -> dict:
        amounts = {name: self.amount() for name in ("value", "gas", "gasPrice")}
        addresses = {"from": self.account(), "to": self.account()}
        return self.fields(
            transactionIndex=index, hash=self.hash(0.005), **addresses, **amounts
        )

    def feed_trace(self, index: int | None) -> dict:
        return self.fields(
            transactionIndex=index,
            traceAddress=self.mostly(json.loads(self.choice(_TRACE_ADDRESSES))),
            error=self.mostly(None, ["", "out of gas"], 0.3),
            callFrom=self.account(),
            callTo=self.account(),
            callValue=self.amount(),
            callType=self.mostly("call", ["CALL", "staticcall"], 0.3),
        )

    def feed_log(self, index: int | None) -> dict:
        return self.fields(
            transactionIndex=index,
            logIndex=self.mostly(self.randrange(12)),
            address=self.token(),
            data=self.mostly(self.quantity(), ["-5"], 0.02),
            topics=self.mostly(self.topics(), [['a,"b', "null,\\"]]),
        )

    def line(self) -> str:
        text = json.dumps(self.message())
        batch = json.dumps([self.message(), self.message()])
        mixed_batch = json.dumps(
            [7, self.message(), None, "{}", [self.message()], self.message()]
        )
        with_messages = [batch, mixed_batch, f" \t{text} ", f"[null,\n{text}]", "{}"]
        without_messages = [
            "",
            " \t",
            "[]",
            "null",
            "12",
            '"{}"',
            "[[{}]]",
            "timed out",
            "{'header': {}}",
        ]
        malformed = [
            text[:-1],
            batch[:-1],
            text[1:],
            f"{text} x",
            f"{text},{text}",
            text + text,
        ]
        return (
            self.mostly(text, 3 * with_messages + without_messages + malformed, 0.6)
            or text
        )

    def run(self, run_id: int) -> dict:
        first_block = self.choice(_BLOCK_NUMBERS[:8])
        return {
            "run_id": run_id,
            "job_name": self.choice(["main", "main", "Main", "repair", "it's odd"]),
            "first_block": first_block,
            "last_block": first_block + self.choice([-1, 0, 2, 498, 1250]),
            "updated_at": self.mostly(
                datetime(2024, 3, self.randrange(4, 7)), rate=0.3
            ),
        }

    def metadata(self, token: int) -> dict:
        names = [
            "",
            " padded ",
            'a,"b"',
            "two\nlines",
            "two\r\nlines",
            "back\\",
            '""',
            "Ż",
        ]
        return {
            "token_address": self.any_case(address(token)),
            "token_name": self.mostly(self.choice(names), rate=0.2),
            "symbol": self.mostly("TOK", ["", "null"], 0.5),
            "decimals": self.mostly(self.choice([0, 6, 18]), [255, 256, -2], 0.4),
            "total_supply": self.mostly(str(2**256 - 1), rate=0.5),
            "supply_source": self.mostly("onchain"),
        }

    def call(self, call_id: int) -> dict:
        return {
            "call_id": call_id,
            "token_address": self.any_case(address(self.randrange(0xA5, 0xB8))),
            "call_name": self.choice(
                ["name", "symbol", "decimals", "totalSupply", "Name"]
            ),
            "success": self.random() < 0.85,
            "return_data": self.any_case(self.choice(_CALL_RESULTS)),
        }

    def label(self) -> dict:
        if self.random() < 0.1:
            return {"address": self.account(), "label": "watch"}
        return {
            "address": self.token(),
            "label": self.mostly(self.choice(["spam", "genuine"])),
        }
