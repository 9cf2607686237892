"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartwheel.sources.tables import small_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru", "na", "shi", "yo", "ke"],
    "bb": ["str", "berg", "und", "lich", "wel", "pf", "öd", "sch"],
    "cc": ["да", "ни", "ско", "ве", "ло", "жу", "пра", "ть"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size count row key group shingle words ids position word score kept rank shard block "
    "cluster n_tokens bin_id component_id payload digest data headers conv order json part place"
).split()


def prose(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def make_document(doc_id, text, lang="aa", source="web") -> tuple:
    return (doc_id, text, lang, source, None if text is None else len(text))


def create_documents_df(spark: SparkSession, records) -> DataFrame:
    return small_table(
        spark, [make_document(*record) for record in records], DOCUMENT_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def apply_to_texts(spark: SparkSession, column_fn, texts) -> list:
    """Apply a column function to `texts` and return the results in input order."""
    df = with_conflicting_columns(
        small_table(spark, enumerate(texts), "n int, text string")
    )
    return [row[1] for row in sorted(df.select("n", column_fn("text")).collect())]
