"""Predefined plans that run each operator on a full table, read from ``<table>.parquet`` in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.llm import alignment, bpe, presets, quality
from slotmill.llm.chats import format_chats
from slotmill.llm.extraction.layouts import generate_synthetic_pages
from slotmill.llm.extraction.pages import extract_main_text, train_extractor
from slotmill.llm.licenses import scan_licenses
from slotmill.llm.mixing import plan_mixture
from slotmill.llm.neighbours import score_texts, train_knn_model
from slotmill.llm.search import top_k
from slotmill.llm.sharding import write_shards
from slotmill.llm.simhash import near_duplicate_groups
from slotmill.llm.token_store import TokenStore
from slotmill.llm.tokenizer_files import TokenizerFile
from slotmill.llm.tokenizer_pairs import TokenizerPair
from slotmill.operators.evaluation import materialize
from slotmill.session import scratch_folder


def _table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic page layouts."""
    texts_df = extract_main_text(
        _table(spark, input_dir, "pages"),
        train_extractor(generate_synthetic_pages(spark)),
    )
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "confidence"
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licenses mentioned or quoted in each document, with their positions."""
    return scan_licenses(_table(spark, input_dir, "documents"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = _table(spark, input_dir, "embeddings")
    return top_k(
        embeddings.filter("vec_id % 100 = 0"), embeddings, 10, 1024
    ).withColumnRenamed("candidate_id", "vec_id")


def chat_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of another."""
    return format_chats(_table(spark, input_dir, "conversations"))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the quality metrics and filter decision for each document.

    For documents rejected by exactly one rule, ``sole_rule`` names that rule and ``recovered_documents`` is the number
    of documents that would pass if it were removed.
    """
    metrics_df = materialize(
        quality.compute_quality_metrics(_table(spark, input_dir, "documents"))
    )
    failure_bits = F.col("failure_bits")
    decisions_df = quality.apply_policy(
        metrics_df.withColumn("base_failed", quality.BASE.violations(failure_bits) != 0)
    )
    ablations_df = quality.compute_rule_ablations(metrics_df).selectExpr(
        "mask", "rule AS sole_rule", "recovered_documents"
    )
    # Safe to broadcast: one row per rule, so at most 63 rows.
    joined_df = decisions_df.join(
        F.broadcast(ablations_df),
        quality.STANDARD.violations(failure_bits) == F.col("mask"),
        "left",
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return joined_df.select(
        *leading_cols, *joined_df.drop("mask", *leading_cols).columns
    )


def mixed_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample documents using the preset mixture recipe, returning one row per sampled document and epoch."""
    documents = _table(spark, input_dir, "documents")
    mixture = plan_mixture(documents, presets.RECIPE)
    annotated_df = documents.withColumns(
        {"domain": mixture.domain(), "n_tokens": mixture.fields.token_count()}
    )
    return mixture.select(annotated_df).select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens"
    )


def stored_token_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write token ids to a token store, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, scratch_folder(spark, "token-store"))
    store.write(
        _table(spark, input_dir, "documents"),
        TokenizerFile.named(presets.TOKENIZER),
        presets.END_ID,
    )
    return store.read(packed=True).selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def token_round_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    encoded_df = bpe.round_trip(
        _table(spark, input_dir, "documents"), TokenizerFile.named(presets.TOKENIZER)
    )
    return encoded_df.select("doc_id", *bpe.digest_columns())


def near_copy_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        _table(spark, input_dir, "documents"), presets.NEAR_DUPLICATE_SIMHASH
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write documents to shards of bounded text size and return each document's shard assignment."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    documents = _table(spark, input_dir, "documents")
    sharded_df = write_shards(
        documents,
        scratch_folder(spark, "shards"),
        "doc_id",
        text_bytes,
        presets.SHARD_BYTES,
    )
    return sharded_df.select("doc_id", "shard", text_bytes.alias("n_bytes"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with a k-NN model, holding out a third of the ids from training."""
    documents = _table(spark, input_dir, "documents")
    holdout_predicate = "crc32(binary(string(doc_id))) % 3 = 1"
    model = train_knn_model(
        documents,
        _table(spark, input_dir, "labels").filter(f"NOT {holdout_predicate}"),
        "quality",
    )
    prediction_exprs = ("score", "int(score >= 0.5) AS predicted", "similarity")
    return score_texts(documents, model).selectExpr(
        "doc_id", f"{holdout_predicate} AS held_out", *prediction_exprs
    )


def token_alignments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document and score the alignment links by corpus frequency."""
    tokenizers = TokenizerPair.named(*presets.ALIGNED_TOKENIZERS)
    aligned_df = alignment.align(
        _table(spark, input_dir, "documents"), tokenizers, spelled=True
    )
    with temporary_folder(spark, "alignment") as temp_dir:
        aligned_df = materialize(
            aligned_df.withColumn(
                "groups", F.expr("if(n_a = 0, '', sha2(groups, 256))")
            ),
            temp_dir,
        )
        scored_df = alignment.score_links(aligned_df, alignment.count_links(aligned_df))
        return materialize(
            scored_df.selectExpr("* EXCEPT (groups)", "groups AS groups_sha256")
        )
