"""Binary storage for token ids, with random access to any document in a single seek.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all frames share one
dictionary trained on serialized ids. A store is a folder containing:

- ``dictionary.zstd``: the compression dictionary, empty if there was too little training data
- ``frames/part-*.bin``: ``MAGIC``, the dictionary's SHA-256, then frames in ascending order of document key.
  A frame holds little-endian unsigned ids of two bytes, or four if the vocabulary needs them.
- ``index/``: Parquet with each document's ``key``, ``part``, byte ``offset`` and ``length``, ``n_tokens``, and
  ``part_start``, its token offset within the part
- ``manifest.json``: the dictionary's hash, the id width, and each part's file name and starting token offset

Each task attempt writes a uniquely named file, and only committed attempts are indexed, so executor loss and
speculative execution are safe. The manifest is written last and marks the store as complete. Tasks open the files
through ``pyarrow.fs``, which supports mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill import files
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_values, share, slice_batches
from slotmill.llm.columns import utf8_column, named
from slotmill.llm.tokenizer_files import (
    SLICE_BYTES,
    TextEncoder,
    TokenizerFile,
    build_id_lists,
    pack_ids,
)

pickle_module_by_value(__name__)

MAGIC = b"SLOTTOK1"
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 4096
SHORT_TEXT_BYTES = 4096
_INDEX_SCHEMA = "part int, file string, offset bigint, length bigint, n_tokens bigint, part_start bigint"


@dataclass
class _Serializer:
    """Tokenizes texts and serializes their ids as uncompressed frame payloads."""

    encoder: TextEncoder
    end_id: int
    id_type: str

    def __call__(self, texts: pa.BinaryArray) -> list[bytes]:
        terminator = np.array(self.end_id, self.id_type).tobytes()
        return [
            ids + terminator
            for ids in pack_ids(self.encoder(texts), self.id_type).to_pylist()
        ]


@dataclass
class _FrameFiles:
    """Executor-side reader and writer for a store's frame files."""

    folder: str
    dictionary: bytes
    id_type: str

    @cached_property
    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def write(
        self, batches: Iterator[pa.RecordBatch], serializer: _Serializer
    ) -> Iterator[pa.RecordBatch]:
        """Write a task's texts to one new file and yield their index entries."""
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            self._prepared(),
            write_checksum=True,
            write_dict_id=False,
        )
        filesystem, folder = self._locate()
        stream, tokens_written = None, 0
        with ExitStack() as stack:
            for chunk in slice_batches(
                batches, lambda batch: pc.binary_length(batch["text"]), SLICE_BYTES
            ):
                if stream is None:
                    name = f"part-{chunk['part'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
                    stream = stack.enter_context(
                        filesystem.open_output_stream(f"{folder}/{name}")
                    )
                    stream.write(self.header)
                payloads = serializer(chunk["text"])
                frames = [*map(compressor.compress, payloads)]
                lengths = np.array([*map(len, frames)])
                token_counts = (
                    np.array([*map(len, payloads)]) // np.dtype(self.id_type).itemsize
                )
                entries = {
                    "key": chunk["key"],
                    "part": chunk["part"],
                    "file": [name] * len(frames),
                    "offset": stream.tell() + lengths.cumsum() - lengths,
                    "length": lengths,
                    "n_tokens": token_counts,
                    "part_start": tokens_written + token_counts.cumsum() - token_counts,
                }
                stream.write(b"".join(frames))
                tokens_written += token_counts.sum()
                yield pa.record_batch(entries)

    def read(self, entries: list[dict]) -> pa.ListArray:
        """Read the token ids for the given index entries."""
        decompressor = zstandard.ZstdDecompressor(self._prepared())
        filesystem, folder = self._locate()
        sequences = []
        for name, file_entries in groupby(entries, lambda entry: entry["file"]):
            with filesystem.open_input_file(f"{folder}/{name}") as stream:
                if stream.read(len(self.header)) != self.header:
                    raise ValueError(
                        f"{name} was not written with this store's dictionary."
                    )
                for offset, lengths in _coalesce_frame_ranges(file_entries):
                    buffer = io.BytesIO(stream.read_at(sum(lengths), offset))
                    payloads = (
                        decompressor.decompress(buffer.read(length))
                        for length in lengths
                    )
                    sequences += [np.frombuffer(ids, self.id_type) for ids in payloads]
        return build_id_lists([*map(len, sequences)], np.concatenate(sequences))

    def _prepared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def _locate(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(
            quote(self.folder, safe="/:@").replace("s3a://", "s3://", 1)
        )


@dataclass(frozen=True)
class TokenStore:
    """A store of token ids in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer: TokenizerFile,
        end_id: int,
        key: str = "doc_id",
        text: str = "text",
        sample_documents: int = SAMPLE_DOCUMENTS,
    ) -> TokenStore:
        """Encode each text in full with the ``tokenizers`` library, append ``end_id``, and write a new store.

        A null or empty text is stored as just ``end_id``. Null keys sort first. Rows with duplicate keys are all
        stored, ordered by a hash of their texts. Other columns are ignored, and an empty table gives an empty store.

        The dictionary is trained on at most ``sample_documents`` distinct texts. Short texts are preferred; if there
        are too few, the truncated ids of long texts are added. Sampling only affects file size. One part is written
        per partition of the sorted data.
        """
        if files.has_data(self.spark, self.folder):
            raise FileExistsError(self.folder)
        files.make_folder(self.spark, f"{self.folder}/frames")
        rows = documents.select(
            named(key).alias("key"), utf8_column(text).alias("text")
        )
        id_type = (
            "<u2"
            if max(end_id, *tokenizer.library.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        serializer = share(
            self.spark, _Serializer(tokenizer.text_encoder(), end_id, id_type)
        )

        dictionary = _train_dictionary(
            _collect_samples(rows, serializer, sample_documents)
        )
        files.publish_bytes(self.spark, f"{self.folder}/dictionary.zstd", dictionary)

        frames = self._frames(dictionary, id_type)
        sort_keys = ("key", F.xxhash64("text"))
        sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_rows.withColumn("part", F.spark_partition_id()).mapInArrow(
            lambda batches: frames.write(batches, serializer.value),
            f"key {rows.schema['key'].dataType.simpleString()}, {_INDEX_SCHEMA}",
        ).write.parquet(f"{self.folder}/index")

        manifest = {
            "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
            "id_type": id_type,
            **self._parts(),
        }
        files.publish_bytes(
            self.spark,
            f"{self.folder}/manifest.json",
            json.dumps(manifest, indent=1).encode(),
        )
        return self

    def index(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/index")

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Read documents from the frames as ``key``, ``start``, ``n_tokens`` and ``token_ids``.

        ``start`` is the document's global token offset. ``where`` filters the index, for example on ``key``, and
        only the matching frames are read. ``token_ids`` is an array, or little-endian unsigned 32-bit integers if
        ``packed`` is set. A mismatched dictionary or a corrupt frame raises an error.
        """
        manifest = json.loads(
            files.read_bytes(self.spark, f"{self.folder}/manifest.json")
        )
        dictionary = files.read_bytes(self.spark, f"{self.folder}/dictionary.zstd")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {self.folder} is not the one that the store was written with."
            )
        broadcast = share(
            self.spark,
            (self._frames(dictionary, manifest["id_type"]), manifest["starts"]),
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frames, starts = broadcast.value
            for chunk in slice_batches(batches, lambda batch: batch["n_tokens"]):
                entries = chunk.to_pylist()
                sequences = frames.read(entries)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "start": [
                            starts[entry["file"]] + entry["part_start"]
                            for entry in entries
                        ],
                        "n_tokens": sequences.value_lengths().cast(pa.int64()),
                        "token_ids": pack_ids(sequences) if packed else sequences,
                    }
                )

        index = self.index().filter(where)
        key_type = index.schema["key"].dataType.simpleString()
        ids_type = "binary" if packed else "array<int>"
        return index.mapInArrow(
            read_partition,
            f"key {key_type}, start bigint, n_tokens bigint, token_ids {ids_type}",
        )

    def _frames(self, dictionary: bytes, id_type: str) -> _FrameFiles:
        return _FrameFiles(
            files.qualify_path(self.spark, f"{self.folder}/frames"), dictionary, id_type
        )

    def _parts(self) -> dict:
        """Return the total token count and each file's starting token offset. Collects one row per part file."""
        parts = sorted(
            self.index()
            .groupBy("part", "file")
            .agg(F.sum("n_tokens").alias("ids"))
            .collect()
        )
        *starts, total = accumulate((part.ids for part in parts), initial=0)
        return {
            "n_tokens": total,
            "starts": {part.file: start for part, start in zip(parts, starts)},
        }


def _coalesce_frame_ranges(entries: Iterable[dict]) -> list[tuple[int, list[int]]]:
    """Merge contiguous frames into ``(offset, lengths)`` ranges that can each be fetched in one request."""
    ranges, end = [], None
    for entry in entries:
        if entry["offset"] != end:
            ranges.append((entry["offset"], []))
        ranges[-1][1].append(entry["length"])
        end = entry["offset"] + entry["length"]
    return ranges


def _collect_samples(
    rows: DataFrame, serializer: Broadcast, max_samples: int
) -> list[bytes]:
    """Collect a deterministic sample of size-bounded payloads. Rows are downsampled by hash to keep the shuffle small."""

    def serialize(texts: DataFrame) -> DataFrame:
        payloads = map_values(
            texts,
            F.col("text"),
            (),
            lambda batch: [serializer.value(batch)],
            "content binary",
        )
        return payloads.select(
            F.substring("content", 1, 2 * SHORT_TEXT_BYTES).alias("text")
        )

    text_hash = F.xxhash64("text")
    is_short = F.length("text") <= SHORT_TEXT_BYTES
    downsampled = rows.filter(
        F.pmod(text_hash, F.lit(max(1, rows.count() // (2 * max_samples)))) == 0
    ).select("text")
    samples = (
        serialize(
            downsampled.filter(is_short)
            .distinct()
            .orderBy(text_hash)
            .limit(max_samples)
        )
        .toArrow()["text"]
        .to_pylist()
    )
    if num_missing := max_samples - len(samples):
        truncated = serialize(downsampled.filter(~is_short).distinct())
        samples += (
            truncated.orderBy(text_hash)
            .limit(num_missing)
            .toArrow()["text"]
            .to_pylist()
        )
    return samples


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a zstandard dictionary, or return empty bytes if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""
