"""Tests both decoders against known vectors, a brute-force reference on random layouts, and each other."""

import json
import random
import re

import pytest

from slotmill.catalog.layout import Layout
from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import (
    decode,
    match_definitions,
    with_event_data,
    with_decode_errors,
)
from slotmill.decoding.fold import with_decoded, with_decoded_fragments
from slotmill.decoding.leftovers import decode_in_python
from slotmill.functions.times import timestamp_literal
from slotmill.indexing.transactions import payloads as all_payloads
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.session import overridden
from slotmill.sinks.typed_tables import TypedTables
from slotmill.sources.tables import Dataset
from tests import brute_force
from tests.comparing import assert_rows_equal, rows
from tests.samples import (
    ALPHA,
    NOON,
    length_prefixed,
    defined,
    enum,
    fields,
    frame,
    number,
    stored,
    struct,
)

KEY = bytes(range(32))
TYPES = [
    enum("Simple", First=fields(value="u64"), Second=[]),
    enum("Side", Buy=None, Sell=None),
    struct("Spot", x="i16", tag={"option": "string"}, side=defined("Side")),
    enum(
        "Stage",
        Idle=None,
        Busy=fields(since="i64", spot=defined("Spot")),
        Done=fields(since="u8", by="pubkey"),
    ),
    enum(
        "Rule",
        Always=None,
        Not=fields(inner=defined("Rule")),
        Signer=fields(who="pubkey"),
    ),
    struct("Endless", inner=defined("Endless")),
]
PRIMITIVE_TYPES = [
    f"{sign}{bits}" for sign in "ui" for bits in (8, 16, 32, 64, 128)
] + ["bool", "pubkey", "string", "bytes"]


def make_payloads_df(spark, named_bodies):
    records = [
        ("s", index, 1, brute_force.event_discriminator(name), body)
        for index, (name, body) in enumerate(named_bodies)
    ]
    return create_local_dataframe(
        spark,
        records,
        "signature string, log_index int, slot bigint, discriminator string, body binary",
    )


def make_catalog(layouts: dict) -> Catalog:
    catalog = Catalog()
    for name, types in layouts.items():
        catalog = catalog.register(ALPHA, name, list(types.items()), TYPES)
    return catalog


def decode_cases(spark, cases, *columns, **options) -> list[tuple]:
    catalog = make_catalog(
        {f"E{index}": {"a": case[0]} for index, case in enumerate(cases)}
    )
    payloads_df = make_payloads_df(
        spark, [(f"E{index}", case[1]) for index, case in enumerate(cases)]
    )
    return rows(
        decode(match_definitions(payloads_df, catalog), catalog, **options)
        .orderBy("log_index")
        .select(*columns)
    )


def random_type(rng, depth=0):
    """Return a random IDL type and a function that generates encoded values of that type."""
    kind = rng.choice(
        ["plain"] * 3
        + ["option", "vec", "array"] * (depth < 2)
        + ["defined"] * 2 * (depth == 0)
    )
    if kind == "plain":
        name = rng.choice(PRIMITIVE_TYPES)
        if name in ("string", "bytes"):
            return name, lambda: length_prefixed(
                rng.choice(["", "a\n", "é😀"]).encode()
            )
        return name, lambda: rng.randbytes(
            {"bool": 1, "pubkey": 32}.get(name) or int(name[1:]) // 8
        )
    if kind == "defined":
        spot = number(-2, 2) + b"\1" + length_prefixed(b"tag") + b"\1"
        samples = {
            "Side": [b"\0", b"\1"],
            "Spot": [spot, bytes(4)],
            "Stage": [b"\0", b"\1" + KEY[:8] + spot, b"\2\7" + KEY],
        }
        name = rng.choice(list(samples))
        return defined(name), lambda: rng.choice(samples[name])
    item_type, make_item = random_type(rng, depth + 1)
    if kind == "option":
        return f"option<{item_type}>", lambda: rng.choice(
            [b"\0", b"\1" + make_item(), b"\xff" + make_item()]
        )
    if kind == "array" and ";" not in item_type:
        return f"[{item_type}; 2]", lambda: make_item() + make_item()
    return f"vec<{item_type}>", lambda: number(count := rng.randrange(3), 4) + b"".join(
        make_item() for _ in range(count)
    )


def random_event(seed):
    """Return random field types and sample bodies: valid ones, then truncated, oversized and corrupted ones."""
    rng = random.Random(seed)
    types, generators = zip(*(random_type(rng) for _ in range(rng.randrange(1, 6))))
    valid = [b"".join(generate() for generate in generators) for _ in range(8)]
    longest = max(valid, key=len)
    truncated = [longest[:size] for size in range(len(longest))]
    corrupted = [
        longest[:offset] + b"\xff" + longest[offset + 1 :]
        for offset in range(len(longest))
    ]
    return dict(zip("edcba", types)), [*valid, *truncated, longest + b"\0", *corrupted]


def test_known_vectors(spark):
    cases = [
        ("u64", number(42, 8), "42"),
        ("u32", number(2**32 - 1, 4), 2**32 - 1),
        ("i8", b"\xff", -1),
        ("i128", number(-(2**127), 16), str(-(2**127))),
        ("publicKey", KEY, brute_force.to_base58(KEY)),
        ("string", length_prefixed(b"Hello, World!"), "Hello, World!"),
        ("bytes", length_prefixed(b"\xab\xcd"), "abcd"),
        ("bool", b"\2", True),
        ("vec<u8>", length_prefixed(b"\1\2\3"), [1, 2, 3]),
        ("option<u64>", b"\1" + number(42, 8), "42"),
        ("option<f64>", b"\0", None),
        ({"option": "u32"}, b"\1" + number(42, 4), 42),
        ({"array": ["u8", 4]}, b"\1\2\3\4", [1, 2, 3, 4]),
        ("[f32; 0]", b"", []),
        (defined("Simple"), b"\0" + number(42, 8), {"variant": "First", "value": "42"}),
    ]
    assert [json.loads(text) for (text,) in decode_cases(spark, cases, "decoded")] == [
        {"a": case[2]} for case in cases
    ]


def test_each_decode_error_has_specific_message(spark):
    cases = [
        ("u16", b"\1", "Not enough data for integer"),
        ("i128", b"\1", "Not enough data for i128"),
        ("bool", b"", "Unexpected end of data for bool"),
        (
            "string",
            length_prefixed(b"ab\xff"),
            "Invalid UTF-8: bad sequence from index 2",
        ),
        ("vec<u64>", b"\xff" * 4, "Not enough data for integer"),
        ("vec<[u8; 0]>", b"\xff" * 4, "Decoded text too large: over 12884901882 bytes"),
        ("u8", b"\1\2", "Data length mismatch: decoded 1 bytes, but data is 2 bytes"),
        ("f32", b"", "Unsupported field type: f32. Consider using hex encoding."),
        ("[[u8; 3]; 3]", b"", "Invalid array type: [[u8; 3]; 3]"),
        ({"vec": "u16"}, b"", 'Unsupported complex type: {"vec": "u16"}'),
        (defined("Side"), b"\2", "Invalid discriminant: 2"),
        (defined("Pet"), b"", "Type 'Pet' not found in IDL"),
        (defined("Endless"), b"", "Type 'Endless' always contains itself"),
    ]
    assert decode_cases(spark, cases, "decoded", "fault_message") == [
        (None, case[2]) for case in cases
    ]


def test_compatibility_mode_rejects_negatives_up_to_64_bits(spark):
    cases = [
        ("i64", number(-1, 8)),
        ("vec<i8>", length_prefixed(b"\1\x80")),
        ("i128", number(-1, 16)),
        ("i8", b"\x7f"),
    ]
    actual = decode_cases(spark, cases, "decoded", refuse_negatives=True)
    assert actual == [(None,), (None,), ('{"a":"-1"}',), ('{"a":127}',)]


def test_recursive_types_have_no_depth_limit(spark):
    ((text,),) = decode_cases(
        spark, [(defined("Rule"), b"\1" * 20_000 + b"\0")], "decoded"
    )
    assert text.count('"Not"') == 20_000


def test_vectors_of_zero_sized_items_are_limited_only_by_output_size(spark):
    counts = (0, 1, 2, 2**20 + 1)
    cases = [
        *(("vec<[u8; 0]>", number(count, 4)) for count in counts),
        ("vec<[u8; 0]>", b"\xff" * 5),
    ]
    expected = [(brute_force.dumps({"a": [[]] * count}), None) for count in counts]
    assert decode_cases(spark, cases, "decoded", "fault_reason") == [
        *expected,
        (None, "Data length mismatch"),
    ]


@pytest.mark.parametrize("refuse_negatives", [False, True])
def test_native_decoder_matches_python_decoder_and_falls_back_only_on_errors(
    spark, refuse_negatives
):
    events = [random_event(seed) for seed in range(300)]
    layouts = {
        key: make_catalog({"E": types}).definitions[0].layout
        for key, (types, _) in enumerate(events)
    }
    records = [
        (None, b""),
        (0, None),
        *((key, body) for key, (_, samples) in enumerate(events) for body in samples),
    ]
    input_df = create_local_dataframe(spark, records, "layout_key bigint, body binary")
    expected = [
        row
        for (row,) in rows(
            input_df.select(
                decode_in_python(layouts, refuse_negatives, *input_df.columns)
            )
        )
    ]
    assert (
        rows(with_decoded(input_df, layouts, refuse_negatives).drop(*input_df.columns))
        == expected
    )
    needs_python = rows(
        with_decoded_fragments(input_df, layouts, refuse_negatives).selectExpr(
            "_left_over IS NOT NULL"
        )
    )
    assert needs_python == [(reason is not None,) for _, reason, _ in expected]


def test_escapes_long_vectors_and_name_collisions_decode_natively(spark):
    special_chars = "".join(map(chr, range(128))) + "é😀\\u001F"
    type_defs = [
        enum(
            "Clash",
            Plain=None,
            Own=fields(variant="u8", a="bool"),
            Next=fields(z=defined("Rule")),
        ),
        *TYPES,
    ]
    event_fields = [
        ("s", "u8"),
        ("many", "vec<option<string>>"),
        ("s", "string"),
        ('"${x}\\', defined("Clash")),
    ]
    (definition,) = Catalog().register(ALPHA, "E", event_fields, type_defs).definitions
    prefix = (
        b"\7"
        + number(10_000, 4)
        + (b"\0\1" + length_prefixed(b"ab")) * 5000
        + length_prefixed(special_chars.encode())
    )
    bodies = [prefix + suffix for suffix in (b"\0", b"\1\5\1", b"\2\0")]
    input_df = create_local_dataframe(
        spark, [(0, body) for body in bodies], "layout_key bigint, body binary"
    )
    reference_def = brute_force.Definition(
        ALPHA, "E", [{"name": n, "type": t} for n, t in event_fields], type_defs, None
    )
    expected = [brute_force.decode(reference_def, body)[:1] for body in bodies]
    assert (
        rows(
            with_decoded_fragments(input_df, {0: definition.layout}).selectExpr(
                "_pieces[0]"
            )
        )
        == expected
    )


def test_full_catalog_compiles_and_only_errors_and_recursive_types_fall_back_to_python(
    spark, data_root
):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    catalog = dataset.catalog()
    with overridden(
        spark,
        {
            "spark.sql.codegen.fallback": "false",
            "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
        },
    ):
        decoded_df = decode(
            match_definitions(
                all_payloads(dataset.read("chain_transactions")), catalog
            ),
            catalog,
        )
        python_decoded_df = with_decoded_fragments(decoded_df, catalog.layouts).filter(
            "_left_over IS NOT NULL AND fault_reason IS NULL"
        )
        layouts = [
            catalog.layouts[key]
            for (key,) in rows(python_decoded_df.select("layout_key"))
        ]
    assert all(any(map(layout.is_recursive, layout.types)) for layout in layouts)


def test_query_plan_does_not_grow_with_catalog_size(spark):
    def get_analyzed_plan(num_layouts: int) -> str:
        layouts = {
            n: Layout.from_idl(
                [(f"f{n}", f"[u16; {n}]"), ("g", PRIMITIVE_TYPES[n % 14])]
            )
            for n in range(num_layouts)
        }
        decoded_df = with_decoded_fragments(
            create_local_dataframe(spark, [], "layout_key bigint, body binary"), layouts
        )
        return re.sub(
            r"#\d+", "", decoded_df._jdf.queryExecution().analyzed().toString()
        )

    assert get_analyzed_plan(2000) == get_analyzed_plan(2)


def test_nested_fields_decode_within_and_beyond_native_depth_limit(spark):
    cases = [
        (
            "vec<" * depth + "string" + ">" * depth,
            number(1, 4) * depth + length_prefixed(b""),
        )
        for depth in (5, 6)
    ]
    cases += [("option<option<u8>>", b"\1\0"), ("option<option<u8>>", b"\1\1\7")]
    cases += [("vec<option<[u8; 0]>>", length_prefixed(b"\1"))]
    expected = ["[" * depth + '""' + "]" * depth for depth in (5, 6)] + [
        "null",
        "7",
        "[[]]",
    ]
    assert decode_cases(spark, cases, "decoded") == [
        (f'{{"a":{text}}}',) for text in expected
    ]


def test_fallback_event_preserves_raw_bytes_and_decode_error(spark):
    catalog = make_catalog({"Tick": {"value": "u32"}})
    events_df = with_event_data(
        match_definitions(make_payloads_df(spark, [("Tick", b"\xab")]), catalog),
        catalog,
        timestamp_literal(NOON),
    )
    assert json.loads(events_df.first().event_data) == {
        "hex": "AB",
        "length": 1,
        "decode_error": "Event decoding error: Not enough data for integer",
        "event_name": "Tick",
        "field_count": 1,
        "timestamp": "2025-03-10T12:00:00+00:00",
    }


def test_decoding_random_layouts_matches_brute_force(spark):
    events = {f"E{seed}": random_event(seed) for seed in range(300)}
    catalog = make_catalog({name: types for name, (types, _) in events.items()})
    bodies = [(name, body) for name, (_, samples) in events.items() for body in samples]
    expected = [
        (
            index,
            *brute_force.decode(
                brute_force.Definition(
                    ALPHA, name, fields(**events[name][0]), TYPES, None
                ),
                body,
            ),
        )
        for index, (name, body) in enumerate(bodies)
    ]
    decoded_df = decode(
        match_definitions(make_payloads_df(spark, bodies), catalog), catalog
    )
    assert_rows_equal(
        decoded_df.select("log_index", "decoded", "fault_reason"), expected
    )
    validated_df = with_decode_errors(
        match_definitions(make_payloads_df(spark, bodies), catalog), catalog
    )
    assert_rows_equal(
        validated_df.select("log_index", "fault_reason"), [row[::2] for row in expected]
    )


def test_typed_tables_preserve_values_and_write_fallbacks_separately(spark, tmp_path):
    layout = {
        "slot": "u64",
        "wide": "i128",
        "raw": "bytes",
        "stage": defined("Stage"),
        "rule": defined("Rule"),
    }
    catalog = make_catalog({"Full": layout, "Empty": {}, "Unseen": {"a": "u8"}})
    body = (
        number(2**64 - 1, 8)
        + number(-5, 16)
        + length_prefixed(b"\0\xff")
        + b"\2\7"
        + KEY
        + b"\1\2"
        + KEY
    )
    payloads_df = make_payloads_df(
        spark, [("Full", body), ("Full", b"\1"), ("Empty", b"")]
    )
    table_paths = {
        table.definition.name: table.path
        for table in TypedTables.write(payloads_df, catalog, str(tmp_path)).tables
    }
    pubkey = brute_force.to_base58(KEY)
    rule_json = brute_force.dumps(
        {"variant": "Not", "inner": {"variant": "Signer", "who": pubkey}}
    )
    full_df = spark.read.parquet(table_paths["Full"])
    assert full_df.columns == [
        "signature",
        "log_index",
        "slot",
        "slot_2",
        "wide",
        "raw",
        "stage",
        "rule",
    ]
    assert rows(full_df) == [
        (
            "s",
            0,
            1,
            2**64 - 1,
            "-5",
            b"\0\xff",
            ("Done", None, None, 7, pubkey),
            rule_json,
        )
    ]
    assert (
        rows(spark.read.parquet(table_paths["Empty"])) == [("s", 2, 1)]
        and "Unseen" not in table_paths
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/fallbacks").select("log_index", "body")
    ) == [(1, b"\1")]
    with pytest.raises(FileExistsError):
        TypedTables.write(payloads_df, catalog, str(tmp_path))
