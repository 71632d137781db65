"""Load Hugging Face ``tokenizers`` JSON files and encode text as token ID sequences."""

from __future__ import annotations

import json
import operator
import os
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from itertools import batched, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

ID_LIST_TYPE = pa.list_(pa.int32())
PACKED_DTYPE = "<u4"
MAX_CACHED_WORDS = 2_000_000
MAX_CACHED_BYTES = 64 << 20
# Word lookups are deduplicated per slice of texts, so slices should not be much smaller than this.
SLICE_BYTES = 4 << 20
_CACHE_SLOTS = 1 << 23
_TEXTS_PER_CALL = 1024
_PUNCTUATION = '.,;:!?)"#$%&*'

# Normalizers and pre-tokenizers that never cross a whitespace boundary. The pre-tokenizers also drop whitespace.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class TokenizerFile:
    """A tokenizer loaded on the driver, with truncation and padding disabled. Executors do not need the file."""

    def __init__(self, path: str | os.PathLike):
        self.library = Tokenizer.from_file(str(path))
        self.library.no_truncation()
        self.library.no_padding()
        self.settings = json.loads(self.library.to_str())

    @classmethod
    def named(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name))

    @property
    def splitters(self) -> list[dict]:
        """The pre-tokenizer steps that split normalized text into words."""
        return _steps(self.settings["pre_tokenizer"], "pretokenizers")

    @property
    def encodes_words_alone(self) -> bool:
        """Whether encoding whitespace-separated words independently is known to match encoding the full text."""
        first, *rest = self.splitters or [None]
        return (
            first in _WORD_SPLITTERS
            and all(step["type"] == "ByteLevel" for step in rest)
            and all(
                step in _WORD_NORMALIZERS
                for step in _steps(self.settings["normalizer"], "normalizers")
            )
            and all(
                token["content"].split() == [token["content"]]
                for token in self.settings["added_tokens"]
            )
            and not self.settings["model"].get("dropout")
        )

    def text_encoder(
        self, encode: Callable[[list[str]], pa.ListArray] | None = None
    ) -> TextEncoder:
        """Create a text encoder that handles cache misses with ``encode``, defaulting to the ``tokenizers`` library."""
        return TextEncoder(encode or self._library_encoder(), self.encodes_words_alone)

    def _library_encoder(self) -> Callable[[list[str]], pa.ListArray]:
        suffix = self.settings["model"].get("end_of_word_suffix")
        splits_punct = self.encodes_words_alone and [
            step["type"] for step in self.splitters
        ] == ["Split", "ByteLevel"]
        if (
            suffix
            and splits_punct
            and all(
                token["content"][0] in "<[" for token in self.settings["added_tokens"]
            )
        ):
            tokens = map(
                self.library.id_to_token,
                range(max(self.library.get_vocab().values()) + 1),
            )
            ends_word = np.array([(token or "").endswith(suffix) for token in tokens])
            return partial(_encode_plain_words, self.library, ends_word)
        return partial(_encode_pretokenized, self.library)


class TextEncoder:
    """Encode UTF-8 texts as token ID lists, caching per word when that cannot change the result.

    The cache stores words and their IDs in two bounded Arrow arrays, using a fraction of the memory of a dict. A hash
    table points to the latest word in each slot, and an equality check guards against collisions.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], by_word: bool):
        self.encode = encode
        self.by_word = by_word
        self.words = pa.array([b""])
        self.ids = pa.array([[]], ID_LIST_TYPE)

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        if not self.by_word:
            return self._encode_anew(texts)
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        dict_encoded = words.flatten().view(pa.binary()).dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return np.zeros(_CACHE_SLOTS, np.int32)

    def _look_up(self, words: pa.BinaryArray) -> pa.ListArray:
        slots = (
            np.fromiter(
                map(hash, words.to_numpy(zero_copy_only=False)), np.int64, len(words)
            )
            % _CACHE_SLOTS
        )
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self.words.take(indices), words))
        indices[misses] = self._places[slots[misses]] = len(self.words) + np.arange(
            len(misses)
        )
        self.words = pa.concat_arrays([self.words, words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, self._encode_anew(words.take(misses))])
        token_ids = self.ids.take(indices)
        fill_ratio = max(
            len(self.words) / MAX_CACHED_WORDS,
            (self.words.nbytes + self.ids.nbytes) / MAX_CACHED_BYTES,
        )
        if fill_ratio > 1:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            num_retained = 1 + int(len(self.words) / fill_ratio * 0.75)
            self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
            self._places[self._places >= num_retained] = 0
        # The arrays grow slightly on each call, so the allocator would otherwise retain freed buffers it cannot reuse.
        pa.default_memory_pool().release_unused()
        return token_ids

    def _encode_anew(self, texts: pa.BinaryArray) -> pa.ListArray:
        decoded = (
            text.decode(errors="replace")
            for text in texts.to_numpy(zero_copy_only=False)
        )
        encoded = [
            self.encode(list(batch)) for batch in batched(decoded, _TEXTS_PER_CALL)
        ]
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *encoded])


def pack_ids(id_lists: pa.ListArray, dtype: str = PACKED_DTYPE) -> pa.BinaryArray:
    """Serialize each token ID list to bytes using the given NumPy integer dtype."""
    ids = id_lists.flatten().to_numpy().astype(dtype)
    offsets = id_lists.offsets.to_numpy()
    buffers = [
        None,
        pa.py_buffer((offsets - offsets[0]) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def build_id_lists(lengths: Sequence[int], ids: Sequence[int]) -> pa.ListArray:
    """Split a flat sequence of token IDs into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths, dtype=int)), pa.array(ids, pa.int32())
    )


def _encode_pretokenized(library: Tokenizer, texts: list[str]) -> pa.ListArray:
    """Encode texts independently in one pre-tokenized call, then group the token IDs by text using ``word_ids``."""
    encoding = library.encode(texts, is_pretokenized=True, add_special_tokens=False)
    return build_id_lists(
        np.bincount(np.array(encoding.word_ids, int), minlength=len(texts)),
        encoding.ids,
    )


def _encode_plain_words(
    library: Tokenizer, ends_word: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Encode plain words as a single string, which is twice as fast, and split the result on end-of-word tokens.

    A plain word is alphabetic with optional trailing punctuation. The letters yield at least one end-of-word token and
    the punctuation another. These are lower bounds, so if the total count matches, every per-word count does too.
    """
    stripped = [word.rstrip(_PUNCTUATION) for word in words]
    is_plain = np.array([*map(str.isalpha, stripped)])
    expected_counts = (1 + np.array([*map(operator.ne, stripped, words)]))[is_plain]
    (encoding,) = library.encode_batch_fast(
        [" ".join(compress(words, is_plain))], add_special_tokens=False
    )
    ids = np.array(encoding.ids, np.int32)
    end_indices = np.flatnonzero(ends_word[ids])
    if len(end_indices) != expected_counts.sum():
        return _encode_pretokenized(library, words)
    plain_ids = build_id_lists(
        np.diff(end_indices[expected_counts.cumsum() - 1], prepend=-1), ids
    )
    combined_ids = pa.concat_arrays(
        [plain_ids, _encode_pretokenized(library, [*compress(words, ~is_plain)])]
    )
    return combined_ids.take(np.argsort(np.argsort(~is_plain, kind="stable")))


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []
