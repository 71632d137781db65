"""Edge case tests for the scalar functions."""

import json
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from slotmill.functions import base58, json_values, times
from slotmill.functions.binary import integer_sql
from slotmill.functions.ids import discriminator, event_id
from slotmill.functions.json_trees import (
    canonical_json,
    member_counts,
    find_value_paths,
)
from slotmill.functions.json_values import (
    as_amount,
    as_long,
    as_string,
    json_shape,
    canonicalize_variant,
    with_json,
)
from slotmill.functions.variants import parse_exact_variant
from slotmill.functions.logs import payloads_sql
from slotmill.functions.sql_text import literal
from slotmill.indexing.numbering import with_ordinal
from slotmill.operators.evaluation import create_local_dataframe
from tests import brute_force
from tests.awkward import SPECIAL_CHARS, INVALID_JSON_OBJECTS
from tests.comparing import assert_rows_equal, plain, rows
from tests.samples import number


def make_single_column_df(spark, values, data_type="string"):
    return create_local_dataframe(spark, zip(values), f"value {data_type}")


def evaluate(spark, values, expression, data_type="string") -> list:
    return [
        row[0]
        for row in rows(
            make_single_column_df(spark, values, data_type).select(expression)
        )
    ]


def test_to_address_encodes_one_digit_per_leading_zero_byte(spark):
    rng = random.Random(1)
    keys = [
        bytes(zeros) + rng.randbytes(32 - zeros)
        for zeros in range(33)
        for _ in range(20)
    ] + [b"\xff" * 32]
    encoded = evaluate(
        spark, [*keys, None, bytes(31)], base58.to_address("value"), "binary"
    )
    assert encoded == [*map(brute_force.to_base58, keys), None, None]


def test_base58_validity_depends_only_on_decoded_length(spark):
    byte_strings = [
        bytes(zeros) + first + rest * (size - zeros - 1)
        for size in (31, 32, 33, 63, 64, 65)
        for zeros in (0, 1, 2, size - 1)
        for first, rest in [(b"\0", b"\0"), (b"\1", b"\0"), (b"\xff", b"\xff")]
    ]
    texts = [
        *map(brute_force.to_base58, byte_strings),
        "",
        "not-a-valid-key",
        "z" * 44,
        "z" * 88,
        "2" * 500,
        "1" * 32 + "\n",
    ]
    checks = F.struct(
        base58.is_address("value"),
        base58.is_signature("value"),
        base58.byte_length("value"),
    )
    sizes = [*map(brute_force.base58_size, texts), None]
    assert evaluate(spark, [*texts, None], checks) == [
        (size == 32, size == 64, size) for size in sizes
    ]


def test_integers_of_every_width_decode_exactly(spark):
    rng = random.Random(2)
    byte_strings = [rng.randbytes(16) for _ in range(500)]
    byte_strings += [
        number(sign * (2**bits + offset), 16)
        for bits in range(127)
        for offset in (-1, 0)
        for sign in (1, -1)
    ]
    int_types = [
        (size, signed) for size in (1, 2, 4, 8, 16) for signed in (False, True)
    ]
    decode_expr = F.expr(
        f"array({', '.join(f'string({integer_sql('value', '1', *int_type)})' for int_type in int_types)})"
    )
    expected = [
        tuple(
            str(int.from_bytes(raw[:size], "little", signed=signed))
            for size, signed in int_types
        )
        for raw in byte_strings
    ]
    assert evaluate(spark, byte_strings, decode_expr, "binary") == expected


def test_discriminator_matches_known_value(spark):
    assert evaluate(spark, ["PaymentRecord"], discriminator("value")) == [
        "2a64fd7caabae7ba"
    ]


def test_with_ordinal_recovers_ordinal_from_event_id(spark):
    ordinals = [0, 1, 2, 7, 8, 11, 12, 127, 128, 199, 200]
    events_df = create_local_dataframe(
        spark,
        [("s", n, "a_B") for n in ordinals],
        "signature string, ordinal int, event_name string",
    )
    result_df = with_ordinal(
        events_df.withColumn("event_id", event_id()).drop("ordinal"), 200
    ).select("event_id", "ordinal")
    assert_rows_equal(
        result_df,
        [
            (brute_force.event_id("s", n, "a_B"), n if n < 200 else None)
            for n in ordinals
        ],
    )


def test_payloads_require_strict_base64_after_log_prefix(spark):
    rng = random.Random(3)
    suffixes = [
        "".join(rng.choices("AQBw8+=  é-", k=rng.randrange(6))) for _ in range(3000)
    ]
    lines = [
        f"Program data: {rng.choice(['', ' ', 'A'])}AAAAAAAAAA{suffix}"
        for suffix in suffixes
    ]
    lines += [
        "Program data: eyJldmVudCI6IlRyYW5zZmVyIn0=",
        "Program log: Some other log",
        None,
    ]
    expected = tuple(payload[:3] for payload in brute_force.parse_log(lines)[0])
    assert len(expected) > 100
    assert evaluate(
        spark, [lines, None], F.expr(payloads_sql("value")), "array<string>"
    ) == [expected, None]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    naive_timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 4, 0, 0, 120_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 1),
    ]
    timestamps = [ts.replace(tzinfo=timezone.utc) for ts in naive_timestamps]
    formatted_df = make_single_column_df(spark, timestamps, "timestamp").withColumn(
        "text", times.to_rfc3339("value")
    )
    hour_start = times.period_start("value", timedelta(hours=1))
    assert rows(
        formatted_df.select(
            "text", times.parse_rfc3339("text"), times.utc_day("value"), hour_start
        )
    ) == [
        plain(
            (
                brute_force.time_text(ts),
                ts,
                ts.date(),
                ts.replace(minute=0, second=0, microsecond=0),
            )
        )
        for ts in timestamps
    ]


def test_out_of_range_block_times_are_null(spark):
    seconds = [
        times.FIRST_SECOND - 1,
        times.FIRST_SECOND,
        times.LAST_SECOND,
        times.LAST_SECOND + 1,
        2**63 - 1,
        None,
    ]
    timestamps = evaluate(spark, seconds, times.block_timestamp("value"), "bigint")
    assert [ts and ts.date() for ts in timestamps] == [
        None,
        date.min,
        date.max,
        None,
        None,
        None,
    ]


def test_with_json_requires_single_complete_object(spark):
    texts = [
        ' {"a": 1}\n',
        *INVALID_JSON_OBJECTS,
        '{"a":1},{"a":1}',
        '{"a":1}]',
        '{"a":1},0]',
        None,
    ]
    parsed_df = with_json(make_single_column_df(spark, texts), "value", "struct<>")
    assert rows(parsed_df.filter("doc IS NOT NULL").select("value")) == [(texts[0],)]


def test_json_accessors_return_null_on_type_mismatch(spark):
    texts = [
        '{"a":"12"}',
        '{"a":12}',
        '{"a":12.0}',
        '{"a":null}',
        '{"A":"12"}',
        '{"a":1,"a":"x"}',
    ]
    parsed_df = with_json(
        make_single_column_df(spark, texts), "value", "struct<a: variant>"
    )
    null_row = (None, None, None)
    actual = rows(
        parsed_df.select(as_string("doc.a"), as_long("doc.a"), as_amount("doc.a"))
    )
    assert actual == [
        ("12", None, 12),
        (None, 12, None),
        null_row,
        null_row,
        null_row,
        ("x", None, None),
    ]


def test_canonical_json_sorts_keys_and_preserves_characters(spark):
    value = {
        "b": [SPECIAL_CHARS, 10**50, None, {}],
        "😀": 1,
        "￮": 2,
        "a": {"z": 1, "y": 2},
    }
    texts = [json.dumps(value, indent=2), r'"\ud800"', "NaN", "{", None]
    assert evaluate(spark, texts, canonical_json("value")) == [
        brute_force.dumps(value),
        r'"\ud800"',
        None,
        None,
        None,
    ]
    assert evaluate(spark, texts[:2], canonical_json("value", "a")) == [
        '{"y":2,"z":1}',
        None,
    ]


def test_json_traversal_has_no_depth_limit(spark):
    nested_json = '{"a":' * 30_000 + '"x"' + "}" * 30_000
    assert evaluate(spark, [nested_json], find_value_paths("value", "x")) == [
        (".".join("a" * 30_000),)
    ]
    assert evaluate(
        spark, ['{"a":' + "[" * 1500 + "]" * 1500 + "}"], F.size(member_counts("value"))
    ) == [1500]


def test_both_json_parsers_match_reference_on_validity_and_values(spark):
    # Synthetic JSON, deliberately corrupted with random edits.
    rng = random.Random(3)
    valid_json = json.dumps(
        {
            "a": [[1, {"long]key": [[-1234567.25]], "b": {}}], '"[long\\'],
            "c": [[[]], [[[0]]]],
            "k": "v",
        }
    )
    positions = [rng.randrange(len(valid_json) + 1) for _ in range(4000)]
    texts = [
        valid_json[:pos]
        + rng.choice('"\\:,{}[]0.-e \t')
        + valid_json[pos + rng.randrange(3) :]
        for pos in positions
    ]
    parsed_df = with_json(
        make_single_column_df(spark, [valid_json, *texts]), "value", "struct<k: string>"
    )
    docs_by_text = dict(rows(parsed_df.select("value", "doc")))
    assert docs_by_text[valid_json] == ("v",)
    assert [
        text
        for text in texts
        if (docs_by_text[text] is None) == isinstance(brute_force.loads(text), dict)
    ] == []
    wide_object = {
        f"{key}{n}": [n, 2**63 - n, -(10**37), True, False, None]
        for key in "aé😀￮"
        for n in range(10)
    }
    texts.append(json.dumps(wide_object))
    round_tripped = evaluate(spark, texts, F.to_json(parse_exact_variant("value")))
    assert list(map(brute_force.loads, round_tripped)) == list(
        map(brute_force.loads, texts)
    )
    field_exprs = [
        F.variant_get(parse_exact_variant("value"), f"$['{key}7'][0]", "int")
        for key in "aé😀￮"
    ]
    assert evaluate(spark, texts[-1:], F.array(*field_exprs)) == [(7,) * 4]


def test_canonicalize_variant_falls_back_to_python_only_for_edge_cases(
    spark, monkeypatch
):
    common_cases = [
        '{"b": [1, -20, null], "a": {"é": "12:00:00.5", "z": true}, "a": {"y": {}, "x": ""}}',
        '{"n":-0}',
    ]
    edge_cases = [
        r'{"a":"\u001f"}',
        '{"😀":1,"￮":2}',
        '{"a":[1.50]}',
        '{"a": 1E2 }',
        f'{{"a":{10**40}}}',
    ]
    parsed_df = with_json(
        make_single_column_df(spark, common_cases + edge_cases), "value"
    )
    expected = [
        (brute_force.dumps(json.loads(text)),) for text in common_cases + edge_cases
    ]
    assert rows(parsed_df.select(canonicalize_variant("doc", "value"))) == expected
    monkeypatch.setattr(
        json_values, "canonical_json", lambda text: F.when(text.isNotNull(), "Python")
    )
    assert (
        rows(parsed_df.select(canonicalize_variant("doc", "value")))
        == expected[:2] + [("Python",)] * 5
    )


def test_json_shape_preserves_validity_and_structure(spark):
    # Synthetic JSON, deliberately corrupted with random edits.
    rng = random.Random(4)
    valid_json = json.dumps(
        {"k1": [1, -2.5e3, 'a"b\\', None, True], "s: 2": {"é": "", "t": [[], {}]}}
    )
    positions = [rng.randrange(len(valid_json)) for _ in range(3000)]
    texts = [
        valid_json[:pos]
        + rng.choice('"\\:,{}[]0.-e \t')
        + valid_json[pos + rng.randrange(3) :]
        for pos in positions
    ]

    def get_path_types(text):
        return [
            (path, type(item) in (int, float) or type(item))
            for path, item in walk(brute_force.loads(text))
        ]

    def walk(value):
        return brute_force.walk_json(value, None, "{}.{}".format)

    assert list(
        map(get_path_types, evaluate(spark, texts, json_shape("value")))
    ) == list(map(get_path_types, texts))


def test_sql_literal_round_trips_special_characters(spark):
    text = SPECIAL_CHARS + "it's ${spark.app.name} \\"
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text
