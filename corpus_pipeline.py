"""Convert raw documents to token ids: quality filtering, near-duplicate removal, source mixing and BPE encoding.

Each stage takes a SparkSession, the previous stage's full output, and the input table directory. All but the last
preserve their input columns, regardless of column names. Every stage returns an empty DataFrame for empty input and
processes texts of any length without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from slotmill.files import temporary_folder
from slotmill.llm import bpe, presets, quality
from slotmill.llm.columns import unique_column_name
from slotmill.llm.mixing import plan_mixture
from slotmill.llm.simhash import drop_near_duplicates
from slotmill.llm.tokenizer_files import TokenizerFile
from slotmill.operators.evaluation import materialize
from slotmill.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy.

    Null and empty texts are dropped. Duplicate rows and rows with null ids are evaluated like any other row.
    """
    return quality.filter_by_policy(docs, quality.STANDARD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the smallest id (nulls last) in each near-duplicate group.

    Texts without words form a single group.
    """
    return drop_near_duplicates(docs, presets.NEAR_DUPLICATE_SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and repeat rows according to the preset mixture recipe.

    Null languages and sources are treated as unlisted values. Null or empty texts have zero tokens and are selected
    by their position in the sampling order, like any other text. Rows with the same id and text tie in that order
    and are selected together.
    """
    epoch_col = unique_column_name(docs, "epoch")
    return plan_mixture(docs, presets.RECIPE).select(docs, epoch_col).drop(epoch_col)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as packed BPE token ids, with digests of the token ids and the decoded text.

    Null or empty texts produce no token ids. Duplicate rows and null document ids are preserved.
    """
    encoded = bpe.round_trip(
        docs, TokenizerFile.named(presets.TOKENIZER), keep=("doc_id", "lang", "source")
    )
    return encoded.select(
        "doc_id", *bpe.digest_columns(), "lang", "source", "packed_ids"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as staging_dir:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir)
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the encoded corpus")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder).write.parquet(
        arguments.output
    )
