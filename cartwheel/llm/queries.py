"""Queries that apply each operator to a full table in a corpus folder.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding) as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
    when,
)

from cartwheel.llm import warc
from cartwheel.llm.bpe import decode_ids, encode_documents, load_tokenizer
from cartwheel.llm.html_text import main_text
from cartwheel.llm.jaccard import similarity_groups
from cartwheel.llm.language import identified_language, train_filters
from cartwheel.llm.neighbours import build_index, nearest_neighbours
from cartwheel.llm.packing import pack_documents
from cartwheel.llm.personal_data import PII_TYPES, personal_spans
from cartwheel.llm.quality import fit_log_ratios, quality_verdict, trusted_documents
from cartwheel.sources.scratch import create_scratch_folder
from cartwheel.sources.tables import read_table


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences of 2,048 words and return each piece's placement."""
    return pack_documents(read_table(spark, folder, "documents"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.9 over 3-word shingles."""
    return similarity_groups(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds and flagging the rest `held_out`."""
    documents = read_table(spark, folder, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    prediction = identified_language(
        spark, train_filters(documents.filter(~is_holdout)), "text"
    )
    return documents.select(
        "doc_id", is_holdout.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_tokenizer("word_bpe_49k.json")
    return encode_documents(read_table(spark, folder, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids(spark, tokenizer, "ids"), 256).alias("decoded_sha256"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and compute its length."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, score and verdict, scored against the trusted documents."""
    documents = read_table(spark, folder, "documents")
    trusted_df = trusted_documents(documents, read_table(spark, folder, "labels"))
    verdict = quality_verdict("text", fit_log_ratios(trusted_df, documents))
    return documents.select("doc_id", inline(array(verdict)))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each record.

    Size and digest are computed for response records and read from the headers for revisit records.
    """
    chunks = warc.page_chunks(read_table(spark, folder, "pages"))
    records = warc.read_archives(
        warc.write_archives(chunks, create_scratch_folder(spark, "warc"))
    )
    headers = col("headers")
    is_revisit = headers["WARC-Type"] == "revisit"
    declared_size = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    declared_digest = substring_index(headers["WARC-Payload-Digest"], ":", -1)
    return records.filter("is_last").select(
        headers[warc.PAGE_ID].cast("long").alias("page_id"),
        when(is_revisit, declared_size.cast("long"))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(col("sha1_so_far"))
        .alias("payload_digest"),
        headers["WARC-Type"].alias("record_type"),
        headers[warc.REFERS_TO_PAGE_ID].cast("long").alias("refers_to"),
        (col("chunk_no") + 1).alias("n_chunks"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plain PII counts and digest, and all spans including obfuscated ones."""
    documents = read_table(spark, folder, "documents")
    plain_spans = F.filter("found", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return size(F.filter(plain_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return documents.select("doc_id", personal_spans("text").alias("found")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_TYPES],
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )
