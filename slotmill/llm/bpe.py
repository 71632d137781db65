"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is a word's BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's text
on its own yields the same two tokens. The encoder therefore does not replay merges. At each position it takes the
longest token matched by an Aho-Corasick automaton, checks it against the previous token, and backtracks to shorter
ones as needed. Each position is abandoned at most once, so the running time is linear in the word length (van
Antwerpen and Neubeck, "So many tokens, so little time", 2024).

Texts are split into words by the tokenizer file's own normalizer and pre-tokenizer, so Unicode handling matches
training.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_values, share
from slotmill.llm.columns import utf8_column, named
from slotmill.llm.tokenizer_files import (
    ID_LIST_TYPE,
    SLICE_BYTES,
    TokenizerFile,
    pack_ids,
)

pickle_module_by_value(__name__)

MAX_CACHED_PAIRS = 250_000
# Byte-level vocabularies map these bytes to the same code points, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# Code point offset that distinguishes a word's last symbol in vocabularies with an end-of-word suffix.
_WORD_END_OFFSET = 0x200


def encode(
    documents_df: DataFrame,
    tokenizer: TokenizerFile,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each text in full, without adding special tokens, and return the ``keep`` columns and ``token_ids``.

    Each input row produces one output row, including duplicates and rows with a null id. Null or empty text produces no
    ids. A special token string in the text is encoded as that token. ``token_ids`` replaces any ``keep`` column with
    the same name.
    """
    encoder_bc = share(
        documents_df.sparkSession, tokenizer.text_encoder(Encoder(tokenizer))
    )
    schema = "token_ids array<int>"
    return map_values(
        documents_df,
        utf8_column(text_col),
        keep,
        lambda texts: [encoder_bc.value(texts)],
        schema,
        SLICE_BYTES,
    )


def decode(
    rows: DataFrame,
    tokenizer: TokenizerFile,
    ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each id array to text, including special tokens, and return the ``keep`` columns and ``decoded``.

    Null and unknown ids are skipped, and a null array is treated as empty. Invalid UTF-8 is replaced with U+FFFD. If
    the tokenizer file specifies no decoder, the raw token strings are joined with spaces.
    """
    decoder_bc = share(rows.sparkSession, Decoder(tokenizer))
    return map_values(
        rows,
        named(ids).cast("array<bigint>"),
        keep,
        lambda ids: [decoder_bc.value(ids)],
        "decoded string",
    )


def round_trip(
    documents_df: DataFrame,
    tokenizer: TokenizerFile,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one pass, returning ``keep``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    models_bc = share(
        documents_df.sparkSession,
        (tokenizer.text_encoder(Encoder(tokenizer)), Decoder(tokenizer)),
    )

    def encode_and_decode(texts: pa.BinaryArray) -> tuple:
        encoder, decoder = models_bc.value
        ids = encoder(texts)
        return pack_ids(ids), decoder(ids)

    return map_values(
        documents_df,
        utf8_column(text_col),
        keep,
        encode_and_decode,
        "packed_ids binary, decoded string",
        SLICE_BYTES,
    )


def digest_columns() -> list[Column]:
    """Return ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` to compare a :func:`round_trip` across runs and tools."""
    return [
        F.expr("octet_length(packed_ids) DIV 4 AS n_tokens"),
        F.expr("sha2(packed_ids, 256) AS ids_sha256"),
        F.expr("sha2(decoded, 256) AS decoded_sha256"),
    ]


class PairTable:
    """Compatibility lookup for adjacent tokens. Base symbols are indexed first, then merged tokens by merge rank."""

    def __init__(self, num_symbols: int):
        self.halves: list[tuple[int, int] | None] = [None] * num_symbols
        self.merged: dict[tuple[int, int], int] = {}
        self.known: dict[int, bool] = {}

    def add_merge(self, left: int, right: int) -> int:
        self.merged[left, right] = len(self.halves)
        self.halves.append((left, right))
        return self.merged[left, right]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent. Cached lazily, as the full table would have billions of entries."""
        key = left << 32 | right
        if (is_compatible := self.known.get(key)) is None:
            if len(self.known) >= MAX_CACHED_PAIRS:
                self.known.clear()
            is_compatible = self.known[key] = self.stay_apart(left, right)
        return is_compatible

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge across the token boundary takes priority, undoing adjacent merges latest first."""
        rank_limit = no_merge_rank = len(self.halves)
        while self.merged.get((left, right), no_merge_rank) >= rank_limit:
            if self.halves[max(left, right)] is None:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Equal-rank merges apply left to right, so one across the boundary precedes the same one on the right.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False


class Encoder:
    """Encode texts as token ids from a byte-level BPE vocabulary."""

    def __init__(self, tokenizer: TokenizerFile):
        _require_plain_bpe(tokenizer)
        model = tokenizer.settings["model"]
        self.normalizer = tokenizer.library.normalizer
        self.splitter = tokenizer.library.pre_tokenizer
        self.special = {
            added["content"]: added["id"]
            for added in tokenizer.settings["added_tokens"]
        }
        special_regex = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self.special_pattern = re.compile(f"({special_regex or '(?!)'})")
        self.suffix = model["end_of_word_suffix"]

        token_symbols, self.pairs = _find_reachable_tokens(model["merges"], self.suffix)
        self.ids = [model["vocab"][token] for token in token_symbols]
        self.lengths = [*map(len, token_symbols.values())]
        # Matching in reverse makes the automaton report the tokens that start at each position, longest first.
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, symbols in enumerate(token_symbols.values()):
            self.automaton.add_word(symbols[::-1], index)
        self.automaton.make_automaton()
        self.next_shorter = [
            self._longest_tokens(symbols[:-1])[0] for symbols in token_symbols.values()
        ]

    def __call__(self, texts: list[str]) -> pa.ListArray:
        return pa.array([*map(self._encode_text, texts)], ID_LIST_TYPE)

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for i, part in enumerate(self.special_pattern.split(text)):
            if i % 2:
                ids.append(self.special[part])
            elif part:
                normalized = (
                    self.normalizer.normalize_str(part)
                    if self.normalizer is not None
                    else part
                )
                for word, _ in self.splitter.pre_tokenize_str(normalized):
                    ids += self._encode_word(
                        _mark_word_end(word) if self.suffix else word
                    )
        return ids

    def _longest_tokens(self, word: str) -> list[int | None]:
        """Return the longest token starting at each position in ``word``, with ``None`` for the end position."""
        longest_matches: list[int | None] = [None] * (len(word) + 1)
        for reverse_pos, token in self.automaton.iter(word[::-1]):
            if longest_matches[-2 - reverse_pos] is None:
                longest_matches[-2 - reverse_pos] = token
        return longest_matches

    def _encode_word(self, word: str) -> list[int]:
        longest_matches = self._longest_tokens(word)
        is_dead_end = bytearray(len(word) + 1)
        tokens, pos, token = [], 0, longest_matches[0]
        while pos < len(word):
            if token is None:
                is_dead_end[pos] = True
                pos -= self.lengths[tokens[-1]]
                token = self.next_shorter[tokens.pop()]
            elif is_dead_end[pos + self.lengths[token]] or (
                tokens and not self.pairs.compatible(tokens[-1], token)
            ):
                token = self.next_shorter[token]
            else:
                tokens.append(token)
                pos += self.lengths[token]
                token = longest_matches[pos]
        return [self.ids[token] for token in tokens]


class Decoder:
    """Decode id lists to text. Token bytes are stored in one contiguous buffer and looked up by offset."""

    def __init__(self, tokenizer: TokenizerFile):
        decoder_type = (tokenizer.settings["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"Decoders of type {decoder_type} are not supported.")
        tokens = [
            *map(
                tokenizer.library.id_to_token,
                range(max(tokenizer.library.get_vocab().values()) + 1),
            )
        ]
        token_bytes = [
            _token_to_bytes(token or "") if decoder_type else (token or "").encode()
            for token in tokens
        ]
        self.separator = b"" if decoder_type else b" "
        self.is_known = np.array([token is not None for token in tokens] + [False])
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        self.table = pa.Array.from_buffers(pa.binary(), len(token_bytes), buffers)

    def __call__(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        in_vocab = self.is_known[ids.clip(-1, len(self.table))]
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = np.append(0, in_vocab.cumsum())[offsets]
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.table.take(ids)), self.separator
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def _find_reachable_tokens(
    merges: Sequence[Sequence[str]], suffix: str | None
) -> tuple[dict[str, str], PairTable]:
    """Return each reachable token's symbols and the pair table, skipping merges always preempted by an earlier one."""
    token_symbols = {symbol: symbol for symbol in _SYMBOL_TO_BYTE}
    if suffix:
        token_symbols |= {
            symbol + suffix: _mark_word_end(symbol) for symbol in _SYMBOL_TO_BYTE
        }
    token_to_index = {token: index for index, token in enumerate(token_symbols)}
    pair_table = PairTable(len(token_symbols))
    missing_tokens = set()
    for left, right in merges:
        if left not in token_to_index or right not in token_to_index:
            missing_tokens.update(
                token for token in (left, right) if token not in token_to_index
            )
        elif pair_table.stay_apart(token_to_index[left], token_to_index[right]):
            if left + right in missing_tokens or left + right in token_to_index:
                raise ValueError(
                    f"The merges use {left + right!r} before they make it, or make it twice."
                )
            token_to_index[left + right] = pair_table.add_merge(
                token_to_index[left], token_to_index[right]
            )
            token_symbols[left + right] = token_symbols[left] + token_symbols[right]
    return token_symbols, pair_table


def _require_plain_bpe(tokenizer: TokenizerFile) -> None:
    model = tokenizer.settings["model"]
    added_tokens = tokenizer.settings["added_tokens"]
    if model["type"] != "BPE" or [
        step["type"] for step in tokenizer.splitters[-1:]
    ] != ["ByteLevel"]:
        raise ValueError("Only byte-level BPE tokenizers are supported.")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += [
        name
        for name in ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[name] for token in added_tokens)
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that are not supported: {', '.join(unsupported)}."
        )


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_OFFSET)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if _SYMBOL_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
