"""Encode the same texts with a byte-level BPE tokenizer and a SentencePiece model, tracking token byte offsets."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.tokenizer_files import (
    ID_LIST_TYPE,
    TextEncoder,
    TokenizerFile,
    build_id_lists,
)

pickle_module_by_value(__name__)

_WORDS_PER_CALL = 4096
# SentencePiece represents a space with this character.
_SPACE_MARKER = "▁"
# Byte-level vocabularies map these bytes to themselves and the rest to consecutive code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
)
# In UTF-8, only these bytes can begin a whitespace character.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TokenBatch(NamedTuple):
    """The concatenated tokens of a batch of texts. ``offsets`` and ``firsts`` each include a trailing end offset."""

    ids: np.ndarray
    offsets: np.ndarray
    """The starting byte offset of each token."""
    firsts: np.ndarray
    """The index of each text's first token."""


class TokenizerPair:
    """A byte-level BPE (``a``) and a SentencePiece (``b``) tokenizer. Only the driver needs their files."""

    def __init__(self, bpe_path: str | os.PathLike, spm_path: str | os.PathLike):
        bpe_file = TokenizerFile(bpe_path)
        self.b = SentencePieceProcessor(model_file=str(spm_path))
        self.a = bpe_file.library
        tokens = map(self.a.id_to_token, range(max(self.a.get_vocab().values()) + 1))
        bytes_a = [
            (token or "").translate(_CODEPOINT_TO_BYTE).encode("latin-1", "replace")
            for token in tokens
        ]
        pieces = self.b.id_to_piece([*range(len(self.b))])
        bytes_b = [
            (
                bytes.fromhex(piece[3:5])
                if self.b.is_byte(piece_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        self.vocabularies = pa.array(bytes_a), pa.array(bytes_b)
        self.encodes_words_alone = (
            [(step["type"], step.get("use_regex")) for step in bpe_file.splitters]
            == [("ByteLevel", True)]
            and not (
                bpe_file.settings["normalizer"]
                or bpe_file.settings["model"].get("dropout")
            )
            and all(token["special"] for token in bpe_file.settings["added_tokens"])
            and not any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
            )
        )

    @classmethod
    def named(
        cls, bpe_name: str, spm_name: str, folder: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizer files from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = Path(folder or os.environ["TOKENIZER_DIR"])
        return cls(folder / bpe_name, folder / spm_name)

    @property
    def ids(self) -> int:
        """The size of the larger vocabulary."""
        return max(map(len, self.vocabularies))

    def encode(self, texts: pa.BinaryArray) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text with both tokenizers after prepending a space.

        A text yields no tokens if it is empty or fails to round-trip through either tokenizer.
        """
        prefixed_texts = pc.binary_join_element_wise(b"", texts, b" ")
        words = self._words(prefixed_texts)
        ids_by_word = self._memory(words.values)
        encoded = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )
        starts = words.offsets.to_numpy()[:-1]
        is_lossless = (
            np.minimum.reduceat(ids_by_word.value_lengths().to_numpy(), starts) > 0
        )
        valid = pc.if_else(
            is_lossless & (pc.binary_length(texts).to_numpy() > 0),
            encoded,
            pa.scalar([], encoded.type),
        )
        ids = valid.values.to_numpy()
        text_offsets = valid.offsets.to_numpy()

        def to_batch(
            indices: np.ndarray, token_ids: np.ndarray, vocabulary: pa.BinaryArray
        ) -> TokenBatch:
            byte_lengths = pc.binary_length(vocabulary).to_numpy()[token_ids]
            return TokenBatch(
                token_ids,
                np.append(0, np.cumsum(byte_lengths)),
                np.searchsorted(indices, text_offsets),
            )

        idx_a = np.flatnonzero(ids >= 0)
        idx_b = np.flatnonzero(ids < 0)
        return to_batch(idx_a, ids[idx_a], self.vocabularies[0]), to_batch(
            idx_b, ~ids[idx_b], self.vocabularies[1]
        )

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache(self._encode_words, by_word=True)

    def _words(self, prefixed_texts: pa.BinaryArray) -> pa.ListArray:
        """Split each text before single spaces, provided neither tokenizer merges across them."""
        _, offsets_buffer, data_buffer = prefixed_texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int32, len(prefixed_texts) + 1)
        data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
        is_boundary = np.zeros(text_offsets[-1] + 1, bool)
        if self.encodes_words_alone:
            spaces = np.flatnonzero(data[1:-1] == ord(" ")) + 1
            is_boundary[spaces] = (data[spaces - 1] != ord(" ")) & ~_MAY_BE_SPACE[
                data[spaces + 1]
            ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), data_buffer],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), words
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each space-prefixed word as its IDs from ``a``, then the bitwise complements of its IDs from ``b``.

        Words that fail to round-trip through either tokenizer get an empty list.
        """
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        self.a.encode_special_tokens = True
        encoding = self.a.encode(texts, is_pretokenized=True, add_special_tokens=False)
        piece_ids = self.b.encode([text[1:] for text in texts], num_threads=1)
        ids_a = build_id_lists(
            np.bincount(np.array(encoding.word_ids, int), minlength=len(words)),
            encoding.ids,
        )
        ids_b = build_id_lists(
            [*map(len, piece_ids)], [*chain.from_iterable(piece_ids)]
        )
        is_lossless = np.ones(len(words), bool)
        for ids, vocabulary in zip((ids_a, ids_b), self.vocabularies):
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)), b""
            )
            is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)
        word_indices = np.concatenate(
            [ids_a.value_parent_indices(), ids_b.value_parent_indices()]
        )
        order = np.argsort(word_indices, kind="stable")
        order = order[is_lossless[word_indices[order]]]
        combined_ids = np.concatenate([ids_a.values, ~ids_b.values.to_numpy()])
        return build_id_lists(
            np.bincount(word_indices[order], minlength=len(words)), combined_ids[order]
        )


class _WordCache(TextEncoder):
    """The bounded :class:`TextEncoder` cache, adapted for pre-split words that are passed on as raw bytes."""

    def __call__(self, words: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = words.dictionary_encode()
        return self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)

    def _encode_anew(self, words: pa.BinaryArray) -> pa.ListArray:
        encoded = [
            self.encode(words.slice(i, _WORDS_PER_CALL))
            for i in range(0, len(words), _WORDS_PER_CALL)
        ]
        return pa.concat_arrays([pa.array([], ID_LIST_TYPE), *encoded])
