"""Tests for SimHash fingerprints, near-duplicate pairs and connected components against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from slotmill.llm import plans
from slotmill.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.session import with_settings
from tests.comparing import assert_rows_equal, get_final_plan, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    prose,
    with_conflicting_columns,
    write_table,
)


def fingerprint(text) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_component_ids(fingerprints: list[int]) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def test_near_copy_groups_plan_matches_brute_force_components(spark, texts, tmp_path):
    # Each text is shifted by one word from the previous one, so the connected components form long chains.
    words = prose("drift", 1200).split()
    texts = texts + [" ".join(words[start : start + 1000]) for start in range(120)]
    fingerprints = [fingerprint(text) for text in texts]
    component_ids = expected_component_ids(fingerprints)
    assert (
        max(
            (value ^ fingerprints[component_id]).bit_count()
            for value, component_id in zip(fingerprints, component_ids)
        )
        > 2
    )
    result = plans.near_copy_groups(
        spark, write_table(with_conflicting_columns(documents(spark, texts)), tmp_path)
    )
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    assert_rows_equal(
        result,
        zip(
            range(len(texts)),
            (f"{value:016x}" for value in fingerprints),
            component_ids,
        ),
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHash(tile_size=2),
        SimHash(max_distance=1, segment_bits=4),
        SimHash(max_distance=3, segment_bits=16, tile_size=8),
    ],
)
def test_finds_each_near_duplicate_pair_once_in_skewed_buckets(spark, method):
    rng, fingerprints = random.Random(1), set()
    for centre in (0, 2**64 - 1, 2**63, 0x5555555555555555, rng.getrandbits(64)):
        for _ in range(120):
            flipped_bits = rng.sample(
                [0, 1, 2, 3, 15, 16, 17, 60, 61, 62, 63], rng.randint(0, 4)
            )
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    df = create_local_dataframe(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints] * 2,
        "fingerprint long",
    )
    actual = sorted(
        tuple(sorted(value % 2**64 for value in pair))
        for pair in rows(find_near_duplicate_pairs(df, method))
    )
    assert actual == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= method.max_distance
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 300) for seed in range(3))
    expected = [
        (2, text_a, "en", None),
        (2, text_b, None, "b"),
        (None, text_c, "de", "c"),
        (5, None, "en", "a"),
    ]
    duplicates = [
        expected[0],
        expected[2],
        (None, text_a, "en", "a"),
        (3, text_a.replace("a", "A"), "en", "a"),
        (6, " ", "en", "a"),
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, duplicates + expected, DOCUMENTS_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    plan = get_final_plan(
        with_settings(deduplicated_df, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    )
    assert (
        plan.count("Exchange hashpartitioning") == 3
    ), "one for the rows, and two for the narrow table"
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "lang", "source"), expected
    )


def test_empty_input_produces_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
