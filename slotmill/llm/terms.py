"""Term features for comparing texts: hashed words, word shapes, repetition and length.

Words are split on ASCII whitespace, and every word in a text is counted. Each feature family has a fixed range of
term ids, so the feature space does not grow with the corpus.
"""

from __future__ import annotations

import string
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Character classes for word shape features. Any other byte is treated as a lowercase letter.
_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()[]{}-",
    "|/\\<>=_+~^`@",
    "#$%&*",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WORD_BITS, _OCTAVES = 18, 32
_HASH_COEFFICIENTS = np.random.default_rng(0).integers(
    1 << 63, size=(2, 256), dtype=np.uint64
) * np.uint64(2) + np.uint64(1)

_FAMILY_SIZES = {
    "word": 1 << _WORD_BITS,
    "shape": 256 * 8 * 8,
    "repeat": 2 * _OCTAVES,
    "length": _OCTAVES,
}
FAMILIES = dict(
    zip(
        _FAMILY_SIZES,
        (
            range(*bounds)
            for bounds in pairwise(accumulate(_FAMILY_SIZES.values(), initial=0))
        ),
    )
)
NUM_TERMS = sum(_FAMILY_SIZES.values())


def count_terms(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse document-term matrix as rows, terms and counts. Even an empty text has a length term."""
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.view(pa.binary()).filter(non_empty).dictionary_encode()
    rows = tokens.value_parent_indices().to_numpy()[non_empty]
    word_ids = encoded.indices.to_numpy()
    hashes, shapes = _hashes_and_shapes(encoded.dictionary)
    features = {
        "word": (rows, hashes[word_ids]),
        "shape": (rows, shapes[word_ids]),
        "repeat": (rows, _repetition_features(rows, word_ids)),
        "length": (
            np.arange(len(texts)),
            _log2_bucket(np.bincount(rows, minlength=len(texts))),
        ),
    }
    flat_idx = np.concatenate(
        [
            row_idx * NUM_TERMS + FAMILIES[name].start + terms
            for name, (row_idx, terms) in features.items()
        ]
    )
    flat_idx, counts = np.unique(flat_idx, return_counts=True)
    return *np.divmod(flat_idx, NUM_TERMS), counts


def _hashes_and_shapes(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash (ignoring ASCII case) and shape (character classes present, first class, last class)."""
    lengths = pc.binary_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
    positions = (np.arange(len(data)) - np.repeat(starts, lengths)).astype(np.uint8)
    hashes = np.add.reduceat(
        _HASH_COEFFICIENTS[0, _LOWER][data] * _HASH_COEFFICIENTS[1][positions], starts
    ) >> np.uint64(64 - _WORD_BITS)
    classes = _BYTE_TO_CLASS[data]
    class_masks = np.bitwise_or.reduceat(1 << classes, starts)
    return (
        hashes.astype(np.int64),
        class_masks << 6 | classes[starts] << 3 | classes[starts + lengths - 1],
    )


def _repetition_features(rows: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Encode each word's log2 distance to its previous occurrence in the text, and whether the preceding word repeats too."""
    order = (
        np.sort(word_ids.astype(np.int64) << 32 | np.arange(len(word_ids))) & 0xFFFFFFFF
    )
    earlier, later = order[:-1], order[1:]
    distances = np.zeros(len(word_ids), np.int64)
    distances[later] = (later - earlier) * (
        (word_ids[earlier] == word_ids[later]) & (rows[earlier] == rows[later])
    )
    return 2 * _log2_bucket(distances) + (
        (np.diff(distances, prepend=0) == 0) & (distances > 0)
    )


def _log2_bucket(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]
