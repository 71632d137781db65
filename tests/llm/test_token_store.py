"""Tests for token stores, covering round trips through the API and the raw on-disk format."""

import hashlib
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
import zstandard

from slotmill.llm import plans
from slotmill.llm.token_store import MAGIC, SHORT_TEXT_BYTES, TokenStore
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.session import overridden
from tests.comparing import assert_rows_equal, rows
from tests.llm.corpus import documents, load_corpus_texts


def encode_token_ids(tokenizer, text, end_id=1) -> tuple[int, ...]:
    return *tokenizer.library.encode(text or "", add_special_tokens=False).ids, end_id


@pytest.fixture(scope="module")
def short_texts(data_root):
    return [text for text in load_corpus_texts(data_root, "sf0.01") if len(text) < 1500]


@pytest.fixture(scope="module")
def store(spark, tokenizer, short_texts, tmp_path_factory):
    three_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with overridden(spark, three_partition_conf):
        empty_store = TokenStore(
            spark, str(tmp_path_factory.mktemp("tokens") / "a store")
        )
        return empty_store.write(documents(spark, short_texts), tokenizer, end_id=1)


def test_stored_token_ids_plan_matches_reference_tokenizer(
    spark, folder, texts, tokenizer
):
    encoded = [encode_token_ids(tokenizer, text) for text in texts]
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in encoded]
    result = plans.stored_token_ids(spark, folder)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_rows_equal(
        result,
        zip(
            range(len(texts)),
            accumulate(map(len, encoded), initial=0),
            map(len, encoded),
            checksums,
        ),
    )


def test_trains_dictionary_when_corpus_has_no_short_texts(
    spark, tokenizer, data_root, tmp_path
):
    long_texts = [
        text
        for text in load_corpus_texts(data_root, "sf0.01")
        if len(text) > SHORT_TEXT_BYTES
    ]
    TokenStore(spark, str(tmp_path)).write(
        documents(spark, long_texts).coalesce(1), tokenizer, end_id=1
    )
    assert (tmp_path / "dictionary.zstd").read_bytes()


def test_writes_one_frame_per_document_in_order_and_dictionary_improves_compression(
    store, short_texts, tokenizer
):
    dictionary = Path(store.folder, "dictionary.zstd").read_bytes()
    header = MAGIC + hashlib.sha256(dictionary).digest()
    parts = [
        path.read_bytes() for path in sorted(Path(store.folder, "frames").glob("*.bin"))
    ]
    assert len(parts) == 3 and all(part.startswith(header) for part in parts)
    remaining = b"".join(part.removeprefix(header) for part in parts)
    size_without_dict = 0
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for ids in (encode_token_ids(tokenizer, text) for text in short_texts):
        frame_decoder = decompressor.decompressobj()
        expected = struct.pack(f"<{len(ids)}H", *ids)
        assert frame_decoder.decompress(remaining) == expected
        remaining = frame_decoder.unused_data
        size_without_dict = size_without_dict + len(zstandard.compress(expected))
    assert remaining == b"" and sum(map(len, parts)) < 0.95 * size_without_dict


def test_reads_documents_by_key(store, short_texts, tokenizer):
    result = store.read("key IN (5, 7, 400)").select("key", "token_ids")
    assert_rows_equal(
        result,
        [(key, encode_token_ids(tokenizer, short_texts[key])) for key in (5, 7, 400)],
    )


def test_write_raises_if_store_exists(spark, store, tokenizer):
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ["more"]), tokenizer, end_id=1)


def test_handles_edge_case_keys_and_large_token_ids_and_rejects_mismatched_dictionary(
    spark, tokenizer, tmp_path
):
    df = create_local_dataframe(
        spark,
        [(2, "b"), (None, None), (2, "b"), (-1, "a c")],
        "doc_id long, text string",
    )
    store = TokenStore(spark, str(tmp_path)).write(df, tokenizer, end_id=70_000)
    actual = sorted(rows(store.read()), key=lambda row: row[1])
    assert [row[:3] for row in actual] == [
        (None, 0, 1),
        (-1, 1, 3),
        (2, 4, 2),
        (2, 6, 2),
    ]
    assert actual[1][3] == encode_token_ids(tokenizer, "a c", 70_000)
    (tmp_path / "dictionary.zstd").write_bytes(b"another")
    (tmp_path / ".dictionary.zstd.crc").unlink(missing_ok=True)
    with pytest.raises(ValueError, match="not the one"):
        store.read()


def test_empty_input_produces_empty_store(spark, tokenizer, tmp_path):
    assert (
        rows(
            TokenStore(spark, str(tmp_path))
            .write(documents(spark, []), tokenizer, end_id=1)
            .read()
        )
        == []
    )
