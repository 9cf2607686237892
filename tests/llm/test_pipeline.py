"""Test the corpus pipeline on hand-crafted cases. All documents and addresses are synthetic."""

import random

import corpus_pipeline
from cartwheel.sources.tables import small_table
from tests.llm.corpus import create_documents_df, prose, with_conflicting_columns
from tests.support import rows


def write_corpus(spark, output_dir, records, trusted_ids):
    docs_df = with_conflicting_columns(create_documents_df(spark, records))
    labels_df = small_table(
        spark, [(n, 1, 0) for n in trusted_ids], "doc_id bigint, quality int, toxic int"
    )
    docs_df.write.parquet(str(output_dir / "documents.parquet"))
    labels_df.write.parquet(str(output_dir / "labels.parquet"))
    return docs_df.columns


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    def generate_text(seed, lang="aa"):
        return prose(seed, 1000, lang)

    valid = [
        (n, generate_text(n, lang), lang, f"s{n % 5}")
        for n, lang in enumerate(["aa", "bb"] * 60)
    ]
    valid += [
        (200, generate_text(200) + " write to jo [at] example.com"),
        (None, generate_text(201), None, None),
    ]
    valid += [(202, generate_text(202, "bb"), "aa"), (203, prose(203, 6000))]
    low_quality = [(300, None), (301, ""), (302, "spam and eggs " * 50)]
    low_quality += [(n, generate_text(n).replace(" ", "!!! ")) for n in range(303, 320)]
    unknown_language = [
        (400, "".join(random.Random(0).choices("αβγδεζηθικ  ", k=500)), None)
    ]
    duplicates = [valid[0], (500, valid[1][1], "bb"), (501, valid[2][1] + " one more")]
    columns = write_corpus(
        spark, tmp_path, valid + low_quality + unknown_language + duplicates, range(100)
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected_by_stage = [
        valid + unknown_language + duplicates,
        valid + duplicates,
        valid,
        valid,
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.columns == columns
        assert rows(stage_df, "doc_id") == rows(
            create_documents_df(spark, expected), "doc_id"
        ), name

    masked = [
        (n, text.replace("jo [at] example.com", "[EMAIL]"), *rest)
        for n, text, *rest in valid
    ]
    assert rows(stage_df, *columns[:5]) == rows(create_documents_df(spark, masked))
    tokens_per_doc = dict(rows(packed_df.groupBy("doc_id").sum("n_tokens")))
    assert tokens_per_doc == {n: len(text.split()) for n, text, *_ in masked}


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs_df = create_documents_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)]
    )
    assert rows(corpus_pipeline.keep_known_languages(spark, docs_df, ""), "doc_id") == [
        (1,)
    ]
