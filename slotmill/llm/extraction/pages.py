"""Train the main-text extractor on labelled pages and apply it to a DataFrame of pages."""

from __future__ import annotations

from collections.abc import Sequence
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_texts, share
from slotmill.llm.columns import text_column
from slotmill.llm.extraction.dom import Node, parse
from slotmill.llm.extraction.forest import Forest
from slotmill.llm.extraction.tree_model import TreeModel

pickle_module_by_value(__name__)

TRAINING_PAGES = 1500
TRAINING_PAGE_BYTES = 256 << 10


def train_extractor(
    labelled_df: DataFrame,
    html_col: str = "html",
    main_text_col: str = "main_text",
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
) -> TreeModel:
    """Fit a model to labelled pages. ``main_text_col`` holds the expected text, one block per line.

    Training uses a bounded, deterministic sample: the first ``max_pages`` distinct pages by hash, among those of at
    most ``max_page_bytes``. A null label means the page has no main text. Raises ``ValueError`` if no page qualifies.
    """
    pages_df = labelled_df.select(
        text_column(html_col).alias("html"),
        text_column(main_text_col).alias("main_text"),
    )
    eligible_df = pages_df.filter(
        F.octet_length("html") + F.octet_length("main_text") <= max_page_bytes
    )
    hashed_df = eligible_df.withColumn("draw", F.xxhash64("html", "main_text"))
    hash_rows = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(max_pages).collect()
    )
    if not hash_rows:
        raise ValueError("There is no labelled page to train on.")
    sample = sorted(
        hashed_df.filter(F.col("draw") <= hash_rows[-1].draw).distinct().collect()
    )
    trees = [parse(page.html) for page in sample]
    labels = [
        _label_content_blocks(tree, page.main_text) for tree, page in zip(trees, sample)
    ]
    return TreeModel.fit(Forest(trees), np.concatenate(labels))


def extract_main_text(
    df: DataFrame,
    model: TreeModel,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main text without a shuffle. Return the ``keep`` columns, ``text`` and ``confidence`` for each page.

    ``text`` contains the blocks with a content probability above 0.5, in page order, one per line. A page with a
    headline is assumed to have content, so its threshold is half the highest block probability. ``confidence`` is the
    probability of each block's more likely class, averaged over all blocks and weighted by character count.

    Pages are parsed in full, however long, deeply nested or malformed. A null or empty page yields an empty string
    with confidence 1. Duplicate rows and nulls in other columns are preserved. An output column replaces a ``keep``
    column of the same name, and an empty DataFrame yields no rows.
    """
    model_bc = share(df.sparkSession, model)
    return map_texts(
        df,
        html_col,
        keep,
        lambda batch: _extract_batch(batch, model_bc.value),
        "text string, confidence double",
    )


def _extract_batch(
    pages: list[bytes], model: TreeModel
) -> tuple[list[str], np.ndarray]:
    forest = Forest([parse(page.decode("utf-8-sig", "replace")) for page in pages])
    probs = model.content_marginals(forest)
    blocks = [[] for _ in pages]
    page_max_probs = np.maximum.reduceat(
        probs * forest.is_text, np.flatnonzero(forest.is_root)
    )[forest.page]
    for node in np.flatnonzero(
        forest.is_text
        & (probs > 0.5 * np.where(forest.has_headline(), page_max_probs, 1))
    ):
        blocks[forest.page[node]].append(forest.texts[node])
    chars = np.array([*map(len, forest.texts)])
    expected_errors = np.bincount(forest.page, chars * np.minimum(probs, 1 - probs))
    return [*map("\n".join, blocks)], np.round(
        1 - expected_errors / np.maximum(1, np.bincount(forest.page, chars)), 6
    )


def _label_content_blocks(tree: list[Node], main_text: str) -> np.ndarray:
    """Label blocks by aligning them with the lines of ``main_text``, so a title repeated in a menu is labelled once."""
    leaves = [index for index, node in enumerate(tree) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n") if line.strip()]
    is_content = np.zeros(len(tree), bool)
    alignment = SequenceMatcher(
        None, [tree[leaf].text for leaf in leaves], lines, autojunk=False
    )
    for start, _, length in alignment.get_matching_blocks():
        is_content[leaves[start : start + length]] = True
    return is_content
