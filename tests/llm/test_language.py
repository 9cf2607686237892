"""Test language identification on holdout documents and synthetic languages."""

import random
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cartwheel.llm import language, queries
from cartwheel.llm.language import identified_language, train_filters
from tests.llm.corpus import (
    SYLLABLES,
    apply_to_texts,
    create_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def filters(spark):
    records = [(n, prose(n, 400, lang), lang) for n in range(10) for lang in SYLLABLES]
    records += [
        (90, None, "aa"),
        (91, "123", "dd"),
        (None, "zzz qqq", None),
        records[0],
    ]
    return train_filters(with_conflicting_columns(create_documents_df(spark, records)))


def predict_languages(spark, filters, texts):
    return apply_to_texts(spark, partial(identified_language, spark, filters), texts)


def test_classifies_holdout_documents_without_label_leakage(spark, usual, tmp_path):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(usual, "documents")
    }
    predictions = rows(queries.language_id(spark, usual))
    assert [row[:2] for row in predictions] == [
        (n, zlib.crc32(b"%d" % n) % 3 == 1) for n in sorted(labels)
    ]
    assert (
        np.mean(
            [labels[n] == lang for n, is_holdout, lang, _ in predictions if is_holdout]
        )
        > 0.98
    )

    is_holdout = col("doc_id").isin([row[0] for row in predictions if row[1]])
    docs_df = spark.read.parquet(f"{usual}/documents.parquet")
    relabelled_df = docs_df.withColumn(
        "lang", when(is_holdout, "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(queries.language_id(spark, str(tmp_path))) == predictions


def test_handles_edge_case_texts(spark, filters):
    mixed_text = prose(1, 2000, "aa") + " " + prose(2, 400_000, "cc")
    texts = [None, "", " 12 !? ", "ΩΩΩ", prose(77, 3, "bb").upper(), mixed_text]
    predictions = predict_languages(spark, filters, texts)
    assert [pred.lang for pred in predictions] == [
        "und",
        "und",
        "und",
        filters.languages[0],
        "bb",
        "cc",
    ]
    assert [round(pred.score, 1) for pred in predictions] == [0, 0, 0, 0, 1, 1]
    assert predict_languages(spark, filters, []) == []


def test_score_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    noise = (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(
        np.uint8
    )
    rates = np.array([0.9**3, *filters.false_positive_rates[1:]])
    saturated_filters = filters._replace(
        masks=filters.masks | noise, false_positive_rates=rates
    )
    unknown_text = "".join(random.Random(0).choices("αβγδεζηθικλμνξοπ ", k=6000))
    (pred,) = predict_languages(
        spark,
        saturated_filters,
        [f"{unknown_text} {prose(5, 500, filters.languages[1])}"],
    )
    assert pred.lang == filters.languages[1] and 0.2 < pred.score < 0.6


def test_supports_more_languages_than_bits_in_a_byte(spark):
    texts = ["".join(chr(0x4E00 + 50 * n + k) for k in range(50)) for n in range(20)]
    language_filters = train_filters(
        create_documents_df(spark, [(n, text, f"l{n}") for n, text in enumerate(texts)])
    )
    assert [
        pred.lang for pred in predict_languages(spark, language_filters, texts)
    ] == [f"l{n}" for n in range(20)]


def test_returns_undetermined_without_labels_and_rejects_too_many_languages(
    spark, monkeypatch
):
    assert predict_languages(
        spark, train_filters(create_documents_df(spark, [])), ["text"]
    ) == [("und", 0)]
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different values"):
        train_filters(create_documents_df(spark, [(1, "a", "aa"), (2, "b", "bb")]))
