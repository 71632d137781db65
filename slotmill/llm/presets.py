"""Production settings shared by the predefined plans and the corpus pipeline."""

from __future__ import annotations

from slotmill.llm.mixing import OTHER, Domain, Recipe
from slotmill.llm.simhash import SimHash

TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_ID = 1
SHARD_BYTES = 64 << 20
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, max_distance=2, seed=42)

_LANGUAGE_WEIGHTS = {"en": 50, "de": 16, "fr": 16, "es": 16, OTHER: 2}


def _uniform_source_weights(first: int, last: int) -> dict[str, float]:
    return {f"src{source_id}": 1 for source_id in range(first, last + 1)}


# Downsample the large src0 crawl, and upsample curated sources and lower-resource languages for up to two epochs.
RECIPE = Recipe(
    {
        "web": Domain(
            45,
            _LANGUAGE_WEIGHTS,
            {"src0": 3, **_uniform_source_weights(1, 9), OTHER: 1},
        ),
        "curated": Domain(35, _LANGUAGE_WEIGHTS, _uniform_source_weights(10, 14)),
        "community": Domain(20, _LANGUAGE_WEIGHTS, _uniform_source_weights(15, 19)),
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)
