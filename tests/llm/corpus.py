"""Small tables of documents. All texts here are made up for the tests, the garbled ones included."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from slotmill.operators.evaluation import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' output or intermediate columns, plus some that need quoting in SQL.
CONFLICTING_COLUMNS = (
    "entry identity row hash prefix depth slot leaf rank tokens part place key id vector fingerprint component "
    "N_WORDS Score decoded token_ids failure_bits kept Epoch a.b `quoted`"
).split()


def prose(seed, num_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("etaoinshrdluéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "".join(
        word + (".\n" if index % 13 == 12 else " ") for index, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÀÉÎ ΟΔΟΣ İstanbul ǅ é J̌ ﬁ ½ 漢字かな 😀👩‍👩‍👧 \U0001e030",
    "no break em\u0085next\x1cfile​zero ́mark\x00nul�",
    "It's they'RE 'll 12345 <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w> a</w>",
    "x" * 20_000,
    prose("long", 70_000),
]


def documents(spark, texts):
    return create_local_dataframe(
        spark,
        [(doc_id, text, "en", "src1") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def load_corpus_texts(data_root, scale="sf0.001") -> list[str]:
    return pq.read_table(data_root / scale / "documents.parquet")["text"].to_pylist()


def write_table(df, output_dir, name="documents") -> str:
    df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
