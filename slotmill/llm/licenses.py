"""License detection using a positional inverted index of rare words.

Words are weighted by their inverse document frequency (IDF) in the corpus. A template's *anchors* are the rarest words
in its key phrases. Only anchors are indexed, each with its offset in the template. For each document, anchors are
looked up rarest first and each template's postings are intersected: all of its anchors must agree on the start
position (position minus offset). Key phrases are verified and scores computed only at those candidate positions. This
pruning causes no false negatives, because a match must contain every key phrase.

The scan makes two passes over the text, one to compute IDF and one to match. Only the document frequencies of
template words are shuffled.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_texts, share
from slotmill.llm.license_notices import TEMPLATES, Template

pickle_module_by_value(__name__)

MIN_SCORE = 0.8
MENTION_SCORE = 0.5
NUM_ANCHORS = 3
# Maximum distance, in words, from a word's expected position. Numbering and inserted names shift the text after them.
MAX_OFFSET_DRIFT = 8

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "matches array<struct<label: string, start: long, end: long, score: double, base: boolean, mention: boolean>>"
)


class Match(NamedTuple):
    """A template match over word positions ``[start, end)``, scored by the fraction of template weight matched."""

    label: str
    start: int
    end: int
    score: float
    base: bool
    mention: bool


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per input row, with the ``keep`` columns and the licenses detected in the full text.

    Text is split on non-alphanumeric ASCII characters, A-Z is lowercased, and word positions are zero-based.
    ``matches`` lists every match, and ``labels`` holds their licenses as a sorted, comma-separated string. ``score``
    is the highest match score, or 0 if there are no matches. A name-only mention scores ``MENTION_SCORE`` and adds no
    label if the text also contains a notice, because licenses reference each other. ``n_base``, ``first_word``,
    ``last_word`` and ``base_labels`` give the count, first and last start positions, and labels of the base template
    matches. Base matches are always retained; any other match nested in a longer one is dropped.

    Null or empty text yields no words and no matches. Duplicate rows and null ids are preserved. A result column
    replaces a ``keep`` column of the same name. Empty input returns no rows.
    """
    weights = compute_idf_weights(documents, templates, text_col)
    index = share(documents.sparkSession, LicenseIndex(templates, weights, min_score))
    return map_texts(
        documents,
        text_col,
        keep,
        lambda texts: zip(*map(index.value.report, texts)),
        _RESULT_SCHEMA,
    )


def compute_idf_weights(
    documents: DataFrame, templates: Sequence[Template], text_col: str = "text"
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = {
        word
        for template in templates
        for word in split_words(template.wording.encode())
    }

    def extract_vocabulary_words(texts: list[bytes]) -> list:
        # Emit an empty-string sentinel per document to get the document count in the same pass.
        return [[["", *vocabulary.intersection(split_words(text))] for text in texts]]

    words_df = map_texts(
        documents, text_col, (), extract_vocabulary_words, "words array<string>"
    )
    counts = dict(
        words_df.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log(1 + (1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def split_words(text: bytes) -> list[str]:
    return [
        *filter(
            None,
            text.translate(_NORMALIZATION_TABLE).decode(errors="replace").split(" "),
        )
    ]


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized template with normalized word weights and key phrases indexed by offset."""

    template: Template
    words: list[str]
    shares: list[float]
    phrases: dict[int, list[str]]

    @classmethod
    def of(cls, template: Template, weights: Mapping[str, float]) -> _CompiledTemplate:
        words, phrases = [], {}
        for i, segment in enumerate(re.split(r"\{\{|\}\}", template.wording)):
            segment_words = split_words(segment.encode())
            if i % 2 and segment_words:
                phrases[len(words)] = segment_words
            words += segment_words
        if not phrases:
            raise ValueError(f"A template of {template.label} has no key phrase.")
        total = sum(weights[word] for word in words)
        return cls(template, words, [weights[word] / total for word in words], phrases)

    def anchors(self) -> list[int]:
        """Return the offsets of the rarest key phrase words, rarest first."""
        offsets = [
            start + i
            for start, phrase in self.phrases.items()
            for i in range(len(phrase))
        ]
        return sorted(offsets, key=lambda offset: -self.shares[offset])[:NUM_ANCHORS]

    def verify(
        self, words: list[str], positions: Mapping[str, list[int]], start: int
    ) -> Match | None:
        """Match the template at ``start``. The first key phrase must align exactly; the others may drift."""
        first_offset = min(self.phrases)
        last_offset = max(self.phrases)
        for offset, phrase in self.phrases.items():
            candidates = _find_nearby_positions(
                positions[phrase[0]],
                start + offset,
                MAX_OFFSET_DRIFT * (offset != first_offset),
            )
            if not (
                phrase_starts := [
                    pos
                    for pos in candidates
                    if words[pos : pos + len(phrase)] == phrase
                ]
            ):
                return None
        word_hits = (
            _find_nearby_positions(positions[word], start + offset)
            for offset, word in enumerate(self.words)
        )
        score = round(
            sum(weight for weight, hits in zip(self.shares, word_hits) if hits), 6
        )
        end = min(len(words), phrase_starts[0] + len(self.words) - last_offset)
        return Match(
            self.template.label,
            max(0, start),
            end,
            score,
            self.template.base,
            self.template.mention,
        )


class LicenseIndex:
    """An inverted index from anchor words to (template, offset) postings. Its size depends only on the templates."""

    def __init__(
        self,
        templates: Sequence[Template],
        weights: Mapping[str, float],
        min_score: float = MIN_SCORE,
    ):
        self.min_score = min_score
        self.patterns = [
            _CompiledTemplate.of(template, weights) for template in templates
        ]
        self.vocabulary = {word for pattern in self.patterns for word in pattern.words}
        self.anchor_counts = [len(pattern.anchors()) for pattern in self.patterns]
        postings = defaultdict(list)
        for pattern_id, pattern in enumerate(self.patterns):
            for offset in pattern.anchors():
                postings[pattern.words[offset]].append((pattern_id, offset))
        self.postings = dict(
            sorted(postings.items(), key=lambda entry: -weights[entry[0]])
        )

    def find(self, words: list[str]) -> list[Match]:
        """Return all matches in a tokenized text, ordered by position."""
        known_words, hits = self.vocabulary.intersection(words), defaultdict(list)
        for anchor in filter(known_words.__contains__, self.postings):
            for pattern_id, offset in self.postings[anchor]:
                hits[pattern_id].append((anchor, offset))
        hits = {
            pattern_id: anchors
            for pattern_id, anchors in hits.items()
            if len(anchors) == self.anchor_counts[pattern_id]
        }
        positions = defaultdict(list)
        for pos, word in enumerate(words if hits else ()):
            if word in known_words:
                positions[word].append(pos)
        candidates = (
            self.patterns[pattern_id].verify(words, positions, start)
            for pattern_id, anchors in hits.items()
            for start in self._agreed_origins(
                self.patterns[pattern_id], anchors, positions
            )
        )
        matches = (
            match for match in candidates if match and match.score >= self.min_score
        )
        return _drop_nested_matches(
            [
                match._replace(score=MENTION_SCORE) if match.mention else match
                for match in matches
            ]
        )

    @staticmethod
    def _agreed_origins(
        pattern: _CompiledTemplate,
        hits: list[tuple[str, int]],
        positions: Mapping[str, list[int]],
    ) -> set[int]:
        """Intersect the anchors' candidate start positions, then align them to the first key phrase."""
        (rarest_anchor, offset), *other_hits = hits
        starts = [pos - offset for pos in positions[rarest_anchor]]
        drift = 2 * MAX_OFFSET_DRIFT * (len(pattern.phrases) > 1)
        for anchor, offset in other_hits:
            starts = [
                start
                for start in starts
                if _find_nearby_positions(positions[anchor], start + offset, drift)
            ]
        first_offset = min(pattern.phrases)
        return {
            pos - first_offset
            for start in starts
            for pos in _find_nearby_positions(
                positions[pattern.words[first_offset]], start + first_offset, drift
            )
        }

    def report(self, text: bytes) -> tuple:
        """Build the :func:`scan_licenses` result row for one text."""
        words = split_words(text)
        matches = self.find(words)
        base_matches = [match for match in matches if match.base]
        first_word, last_word = (
            (base_matches[0].start, base_matches[-1].start)
            if base_matches
            else (None, None)
        )
        score = max((match.score for match in matches), default=0.0)
        notices = [match for match in matches if not match.mention]
        return (
            len(words),
            len(base_matches),
            first_word,
            last_word,
            _format_labels(base_matches),
            _format_labels(base_matches + (notices or matches)),
            score,
            matches,
        )


def _find_nearby_positions(
    positions: Sequence[int], expected: int, drift: int = MAX_OFFSET_DRIFT
) -> Sequence[int]:
    return positions[
        bisect_left(positions, expected - drift) : bisect_right(
            positions, expected + drift
        )
    ]


def _drop_nested_matches(matches: list[Match]) -> list[Match]:
    filtered_matches, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, -match.score, match.label)
    ):
        if match.base or match.end > max_end:
            filtered_matches.append(match)
        max_end = max(max_end, match.end)
    return filtered_matches


def _format_labels(matches: list[Match]) -> str:
    return ",".join(sorted({match.label for match in matches}))
