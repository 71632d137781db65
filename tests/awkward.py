"""Hostile rows to add to a dataset. Everything here, including the corrupted text, is made up for the tests."""

import json
from datetime import datetime, timezone

from slotmill.plans.logs import COUNCIL_PROGRAM, TOKEN_PROGRAM
from slotmill.plans.shared import WATCHED_WALLET
from tests.brute_force import to_base58
from tests.samples import (
    ALPHA,
    BETA,
    NOON,
    address,
    at,
    length_prefixed,
    make_data_line,
    defined,
    make_transaction,
    enum,
    fields,
    make_idl,
    make_listing,
    make_notification,
    number,
    signature,
    stored,
    struct,
    tick,
    write_dataset,
)

SPECIAL_CHARS = 'quote" slash\\ \\u001F \x00\x0b\x1f\x7f\n  é😀 {0} %s'
KEY = bytes(range(32))

TYPES = [
    7,
    {"name": "Borrowed", "type": {"kind": "struct", "fields": [{"name": "untyped"}]}},
    struct("Borrowed", level="u8"),
    struct("Nothing"),
    struct("Point", x="i8", X="u64"),
    enum(
        "Mixed",
        Plain=None,
        Small=fields(size="u8"),
        Large=fields(size="string", variant="bool"),
    ),
    enum("Chain", End=None, Link=fields(next=defined("Chain"))),
    {"name": "Bodiless"},
]
IDL_FILES = [
    (
        "zz_alpha.json",
        make_idl(
            ALPHA,
            TYPES,
            Tick=fields(value="i32"),
            Borrowed=None,
            Clashing=[
                *fields(slot="u8", Signature="i64", program_id="bool"),
                *fields(slot="u16"),
            ],
            Nested=fields(
                nothing=defined("Nothing"),
                point=defined("Point"),
                mixed=defined("Mixed"),
            ),
            Chained=fields(chain=defined("Chain")),
            Broken=fields(body=defined("Bodiless"), null=None, number=7),
            **{
                "Odd name/é=%41:{}*": fields(
                    **{
                        'a.b `c` "d" {e}': "u8",
                        "": "vec<option<bytes>>",
                        "😀": "u8",
                        "￮": "u8",
                    }
                )
            },
        ),
    ),
    ("zz_beta.json", make_idl(BETA, Tick=fields(value="u32"))),
    (
        "zz_repeated_key.json",
        '{"address": 7, "events": 7, "address": "Unlisted", "events": [{"name": "Tick"}]}',
    ),
    ("zzz_trailing.json", make_idl(ALPHA) + " x"),
    ("zzz_two_values.json", f"{make_idl(ALPHA)},{make_idl(ALPHA)}"),
    *(
        (
            f"zzz_wrong_{index}.json",
            json.dumps({"address": ALPHA, "events": []} | invalid_fields),
        )
        for index, invalid_fields in enumerate(
            [
                {"address": 7},
                {"name": 7},
                {"version": []},
                {"metadata": []},
                {"types": {}},
                {"events": {}},
                {"events": [None]},
                {"events": [{"name": 7}]},
                {"events": [{"name": "A", "fields": {}}]},
                {"events": [{"name": "A", "fields": ["u8"]}]},
            ]
        )
    ),
]

TRANSFER_LINE = make_data_line(
    "Transfer", bytes(32) + bytes(2) + KEY[:30] + number(2**64 - 1, 8)
)
PROPOSAL_BODY = (
    number(2**32 - 1, 4)
    + length_prefixed(SPECIAL_CHARS.encode())
    + length_prefixed(b"")
    + number(0, 4)
    + length_prefixed(b"")
    + b"\0\7"
)
SWAP_BODY = KEY + KEY + b"\1" + number(2**63, 8) + number(0, 8) + number(65535, 2)
LOAN_BODY = (
    KEY + number(1, 8) + number(2, 2) + b"\2" + number(-(2**63), 8) + KEY + number(3, 8)
)
LOGS = [
    f"Program {ALPHA} success",
    tick(-1),
    None,
    f"Program {ALPHA} invoke [7]",
    "Program log: success",
    f"Program {BETA} invoke [2]\n",
    f"Program {BETA} invoke [2]",
    f"Program {ALPHA} consumed 5 of 9 compute units",
    f"Program {BETA} consumed 6 of 9 compute units",
    f"Program {BETA} consumed {'9' * 18} of 9 compute units",
    f"Program {BETA} consumed {'9' * 19} of 9 compute units",
    tick(1).replace(": ", ": 　\t") + " \n",
    f"Program {ALPHA} failed: two\nlines",
    tick(2) + "\x1f",
    tick(3).replace(": ", ":"),
    tick(4)[:-1],
    make_data_line("Tick").replace("=", ""),
    make_data_line("Tick")[:-2] + "B=",
    make_data_line("Tick") + "=",
    make_data_line("Tick"),
    "Program data:",
    "Program data: ",
    "Program data: ====",
    make_data_line("Borrowed", b"\1"),
    make_data_line("Clashing", b"\1" + number(-5, 8) + b"\2" + number(300, 2)),
    make_data_line(
        "Nested", b"\xff" + number(7, 8) + b"\2" + length_prefixed(b"big") + b"\1"
    ),
    make_data_line("Nested", b"\1" + number(7, 8) + b"\1\5"),
    make_data_line("Chained", b"\1" * 40 + b"\0"),
    make_data_line("Broken"),
    make_data_line(
        "Odd name/é=%41:{}*",
        b"\1" + number(2, 4) + b"\0\1" + length_prefixed(b"\xab") + b"\2\3",
    ),
    "Program Unlisted invoke [2]",
    tick(5),
    TRANSFER_LINE,
    TRANSFER_LINE,
    make_data_line("ProposalCreated", PROPOSAL_BODY),
    make_data_line(
        "ProposalCreated",
        number(1, 4) + length_prefixed(b"\xed\xa0\x80") + PROPOSAL_BODY[-14:],
    ),
    make_data_line(
        "ProposalCreated",
        number(1, 4) + length_prefixed(b"") * 2 + number(2**32 - 1, 4),
    ),
    *(
        make_data_line(
            "SwapExecuted",
            SWAP_BODY + number(unsigned, 16) + number(signed, 16) + number(-(2**31), 4),
        )
        for unsigned, signed in [
            (0, 0),
            (2**128 - 1, -(2**127)),
            (10**38, 2**127 - 1),
            (2**64, -(2**64)),
            (9, -1),
        ]
    ),
    *(
        make_data_line("LoanOpened", LOAN_BODY + schedule + number(-1, 6))
        for schedule in (
            b"\0",
            b"\1\xff\xff\xff",
            b"\2" + bytes(4),
            b"\2" + b"\xff" * 4,
            b"\3",
            b"",
        )
    ),
]

DOCUMENTS = [
    make_transaction(1, "late", None),
    make_transaction(2, "late", LOGS, time=10**17),
    make_transaction(3, "late", [tick(9)]),
    make_transaction(4, "failed first", [tick(1)], err='"AccountInUse"'),
    make_transaction(5, "failed first", [tick(1)]),
    make_transaction(6, "slot zero", LOGS, slot=0),
    make_transaction(
        7, "ancient", [f"Program {ALPHA} invoke [1]", tick(1)], time=-30_000_000_001
    ),
    make_transaction(8, "failed binary", None, err="{}", encoding="base64"),
    make_transaction(9, "no lines", []),
    *(
        make_transaction(10 + n, f"error {n}", [], err=err)
        for n, err in enumerate(['{"a":1,"b":2}', "null", "7", "{", '"ok"'])
    ),
    (
        20,
        1,
        None,
        "json",
        [None, signature("second")],
        None,
        make_transaction(0, "", [])[-1],
    ),
    (21, 1, None, "json", [""], "", make_transaction(0, "", [tick(1)])[-1]),
]

SIGNATURE_EDGE_CASES = [
    bytes(64),
    bytes(63),
    bytes(65),
    b"\xff" * 64,
    b"\1" + bytes(64),
    b"\1" + bytes(63),
    b"\xff" * 63,
]
LISTINGS = [
    *(
        make_listing(program, "late")
        for program in (ALPHA, BETA, TOKEN_PROGRAM, COUNCIL_PROGRAM)
    ),
    *(
        make_listing(BETA, label, slot=0)
        for label in ("failed first", "slot zero", "ancient", "failed binary")
    ),
    *(
        make_listing(ALPHA, "heard", slot, time)
        for slot, time in [(7, 1), (8, None), (8, 10**15), (8, -86_401), (8, -90_000)]
    ),
    make_listing(ALPHA, "timeless", 9, 10**15),
    *(
        (ALPHA, to_base58(raw), 5, None, None, None)
        for raw in [*SIGNATURE_EDGE_CASES, b"\1" + bytes(300)]
    ),
    *(
        (ALPHA, text, 5, None, None, None)
        for text in ("", signature(1) + "\n", "é", "0" * 88)
    ),
]

NOTIFICATIONS = [
    make_notification(1, "late", [tick(1)], err="{}"),
    make_notification(2, "late", LOGS[::-1], at(microseconds=120_000)),
    make_notification(3, "heard", []),
    make_notification(4, "heard", [tick(1)], at(days=25)),
    make_notification(2**62, "heard", [tick(2), tick(3)], at(days=-9, microseconds=1)),
    make_notification(
        5, "slot zero", LOGS, datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    ),
    (6, NOON, SPECIAL_CHARS, None, [tick(1)]),
]

INVALID_JSON_OBJECTS = [
    "",
    "null",
    "7",
    "[{}]",
    '"text"',
    '{"from":"a"} x',
    '{"a":1}{"a":1}',
    "{'a':1}",
    '{"a":01}',
    '{"a":"\t"}',
]
ESCAPED_WALLET = f"\\u0048{WATCHED_WALLET[1:]}"


def make_transfer(label, sender, receiver, amount, **kwargs):
    return stored(
        label,
        {"from": sender, "to": receiver, "amount": amount},
        "amber_Transfer",
        **kwargs,
    )


def fallback(hex_text, event_name="Tick"):
    return {
        "hex": hex_text,
        "decode_error": "made up 12 times",
        "event_name": event_name,
    }


STORED_EVENT_ROWS = [
    *(
        stored(f"not an object {text}", text, "amber_Transfer")
        for text in [*INVALID_JSON_OBJECTS, '{"a":1.5.2}', '{"a":-}']
    ),
    *(
        make_transfer(f"amount {amount!r}", "a", "b", amount)
        for amount in (
            1001,
            -7,
            2.5,
            2**64 - 1,
            "9" * 20,
            "9" * 21,
            "0001001",
            "1001\n",
            "",
            "١٢٣٤",
            None,
            True,
            [5000],
        )
    ),
    make_transfer("number as sender", 7, "b", "1"),
    make_transfer("to oneself", "loner", "loner", "5"),
    make_transfer("no volume", "", "é", "0", program=BETA),
    *(
        make_transfer(
            f"chain {n}", f"hop {n}", f"hop {n + 1}", "1", time=at(minutes=n // 2)
        )
        for n in range(6)
    ),
    make_transfer("into the chain", WATCHED_WALLET, "hop 0", "1"),
    make_transfer("late short cut", WATCHED_WALLET, "hop 3", "1", time=at(days=1)),
    stored(
        "escaped",
        f'{{ "fro\\u006d" : "{ESCAPED_WALLET}", "x": [[], {{}}, [0, {{"y.z": "{WATCHED_WALLET}"}}]]}}',
    ),
    stored("only a key", {WATCHED_WALLET: f"{WATCHED_WALLET} "}),
    stored("twice", {"😀": SPECIAL_CHARS, "￮": 10**45, "a1: 2,": None}, slot=0),
    stored(
        "twice",
        json.dumps(
            {"a1: 2,": None, "￮": 10**45, "😀": SPECIAL_CHARS},
            indent=1,
            ensure_ascii=False,
        ),
        ordinal=1,
    ),
    stored(
        "twice", {"😀": SPECIAL_CHARS, "￮": 10**45, "a1: 2,": None}, slot=0, ordinal=2
    ),
    stored(
        "repeated key",
        '{"a": {"b": 1, "b": [true]}, "a": {"c": -0, "c": ""}}',
        time=at(microseconds=5),
    ),
    *(
        stored(f"fallback {text}", fallback(text))
        for text in ("ffFFffFF", "FFFFFFF", "FFFFFFFF\n", "", "zz")
    ),
    stored("fallback of nothing", fallback("00", 7), slot=0),
    stored("fallback of nothing", fallback("00", "Other"), ordinal=1),
    stored("no fallback", {"hex": 7, "decode_error": "made up"}),
    stored(
        "escaped fallback",
        '{"hex":"01000000","decode\\u005ferror":"","event_name":"Tick"}',
    ),
    *(stored(label, {}, slot=0) for label in ("heard", "timeless", "slot zero")),
    *(
        stored("renamed", {}, "cobalt_Tick_cobalt_", ordinal=ordinal)
        for ordinal in (0, 1, 2, 8, 999, 1000)
    ),
    stored("renamed", {}, "indigo_Tick_cobalt_", time=at(days=3)),
    stored("not renamed", {}, "cobaltXTick"),
    *(
        stored(
            f"swap {n}",
            {"pool": "p", "base_amount": base, "quote_amount": "9" * 20},
            "x_SwapExecuted",
            time=time,
        )
        for n, (base, time) in enumerate(
            [("0", NOON), ("1", at(seconds=-1)), ("3", NOON), ("7", NOON), (7, NOON)]
        )
    ),
    *(
        stored(
            f"price {price} {exponent}",
            {"pool": "p", "price": price, "exponent": exponent},
            "feeds_PriceUpdated",
        )
        for price, exponent in [
            ("5", -128),
            ("6", 127),
            ("7", 128),
            ("0", 1),
            ("-1", 1),
            ("8", "1"),
            ("9" * 20, 0),
        ]
    ),
    *(
        stored(
            f"status {n}",
            {"plan": "p", "status": status},
            "billing_PlanChanged",
            time=at(hours=n // 3),
        )
        for n, status in enumerate(
            [{"variant": name} for name in "AABABBA"] + ["A", {"variant": 7}]
        )
    ),
    *(
        stored(
            f"receipt {n}", {"plan": "p", "receipt_no": receipt}, "billing_InvoicePaid"
        )
        for n, receipt in enumerate([0, 1, 1, 3, -1, "2", 4.5, 2**32 - 1, 2**32])
    ),
]

RECORD = {
    "event_name": "x_Transfer",
    "signature": "s",
    "program_id": "p",
    "timestamp": "2025-03-01T00:00:00Z",
}
PAYMENT = {
    "from": "a",
    "to": "a",
    "amount": "007",
    "note": SPECIAL_CHARS,
    "large": 10**45,
}
TIMES = [
    "2024-02-29T23:59:59.999999999-23:59",
    "1969-12-31T23:59:59.9999999+00:30",
    "2025-02-29T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T00:00:60Z",
    "2025-03-01T00:00:00+24:00",
    "2025-03-01T00:00:00.Z",
    "2025-03-01T00:00:00.1234567890Z",
    "2025-03-01 00:00:00Z",
    "2025-03-01T00:00:00",
    "2025-03-01T00:00:00Z\n",
    "0000-01-01T00:00:00Z",
    "",
    7,
]
RECORD_VALUES = [
    None,
    *INVALID_JSON_OBJECTS,
    *(json.dumps(RECORD | {"data": PAYMENT, "timestamp": time}) for time in TIMES),
    *(
        json.dumps(RECORD | {"data": data})
        for data in ({}, [], "{}", None, PAYMENT | {"to": "b"})
    ),
    json.dumps(RECORD | {"data": PAYMENT, "signature": 7}),
]
MESSAGES = [
    ("made_up", 0, offset, at(days=offset), None, value)
    for offset, value in enumerate(RECORD_VALUES)
] * 2

RESULT = {
    "slot": 1,
    "blockTime": 2,
    "meta": {"err": None, "logMessages": []},
    "transaction": {"signatures": ["s"]},
}
RESULT_OVERRIDES = [
    {},
    {"slot": 2**63, "blockTime": -(2**63)},
    {"slot": "1", "blockTime": 2.0},
    {"slot": True, "meta": []},
    {"meta": {"err": {"z": SPECIAL_CHARS, "a": [10**45, None]}}},
    {"meta": {"err": False, "logMessages": [None, 7, "line"]}, "transaction": None},
    {"meta": {"logMessages": "line"}},
    {"transaction": ["AAAA", "base64"]},
    {"transaction": {"signatures": [7, "s"]}},
    {"transaction": {"signatures": "s"}},
]
RESPONSES = [
    *INVALID_JSON_OBJECTS,
    *(
        json.dumps({"result": RESULT | override, "error": None}, indent=1)
        for override in RESULT_OVERRIDES
    ),
    json.dumps({"result": RESULT, "error": 0}),
    json.dumps({"result": RESULT}) + "}",
    json.dumps({"Result": RESULT, "result": []}),
    f'{{"result": null, "result": {json.dumps(RESULT)}}}',
    '{"result": NaN}',
]

OPERATIONS = [
    *((n, 1, at(minutes=10 * n), "ws_reconnect", None, None, None) for n in range(21)),
    *(
        (30 + n, 2, at(hours=n), "rpc_call", None, failed, None)
        for n, failed in enumerate([True, None, True, False])
    ),
    *(
        (
            40 + n,
            3,
            at(minutes=minutes, microseconds=-micros),
            "rpc_call",
            "get_slot",
            True,
            "slot 14290\nRATE LIMIT",
        )
        for n, (minutes, micros) in enumerate(
            [(0, 0), (0, 0), (30, 0), (60, 1), (90, 2), (120, 2)]
        )
    ),
    (50, 4, NOON, "RPC_CALL", None, True, "429"),
    (51, 4, NOON, "db_insert", None, None, "duplicate"),
] * 2


def write_edge_case_dataset(base_dataset, output_dir) -> None:
    write_dataset(
        base_dataset,
        output_dir,
        idl_files=IDL_FILES,
        prefix_settings=[
            (0, f"{ALPHA}:early, {address('gamma')} :\n it's ${{x}} "),
            (9, f"{ALPHA}:default"),
        ],
        program_accounts=[
            (program, address("loader"), 1, False) for program in (ALPHA, BETA)
        ],
        chain_transactions=DOCUMENTS,
        signature_listings=LISTINGS,
        log_notifications=NOTIFICATIONS,
        stored_events=STORED_EVENT_ROWS,
        topic_messages=MESSAGES,
        rpc_responses=enumerate(RESPONSES),
        indexer_ops=OPERATIONS,
    )
