"""Turn raw documents into packed training sequences: filter, deduplicate, redact PII and pack.

Each stage takes the session, the previous stage's output documents, and the corpus directory.
All but the last preserve the input schema, including extra columns, and all of them accept an empty
DataFrame. Usage: spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from cartwheel.llm.jaccard import drop_near_duplicates
from cartwheel.llm.language import identified_language, train_filters
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.personal_data import redacted
from cartwheel.llm.quality import fit_log_ratios, quality_verdict, trusted_documents
from cartwheel.session import build_session
from cartwheel.sources.scratch import create_scratch_folder, scratch_scope
from cartwheel.sources.tables import read_table

# Minimum fraction of a text's n-grams found in its language. Mixed-language text passes; gibberish fails.
MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike the trusted documents in `labels`."""
    trusted_df = trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(
        quality_verdict("text", fit_log_ratios(trusted_df, docs))["kept"]
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match none of the corpus languages, regardless of their `lang` label.

    If no document has a `lang` there is no training data, so only texts without letters are dropped.
    """
    filters = train_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        identified_language(spark, filters, "text")["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts linked by 5-word shingle Jaccard similarity >= 0.8, keeping the lowest ID.

    Rows with a null ID or no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    masked_df = docs.withColumn("text", redacted("text"))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a training sequence; documents with no words stay unassigned."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the sequence assignments.

    Each stage is written as Parquet to `<output_dir>/<stage>`, which must not exist, and read back for
    the next; the assignments refer to the texts in `personal_data`. Without `output_dir`, outputs go to
    the shared checkpoint directory and are kept for the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(build_session("corpus-pipeline"), corpus_folder, output_folder)
