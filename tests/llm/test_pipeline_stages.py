"""Stages of the corpus pipeline on small tables with odd rows.  All texts are made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{k}" for k in range(60))


def stage(spark, name, texts):
    docs = spark.createDataFrame([(k, t, "aa", "web", len(t or "")) for k, t in enumerate(texts)], SCHEMA)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert found.columns == docs.columns
    return {row.doc_id: (row.text, row.n_chars) for row in found.collect()}


def test_documents_without_a_word_left_go(spark):
    texts = ["one two three", "one two three", "four five six\none two three", "\n \t\n", "", None, "seven"]
    assert stage(spark, "line_dedup", texts) == {0: (texts[0], 13), 2: ("four five six", 13), 6: ("seven", 5)}


def test_one_near_copy_stays(spark):
    texts = [LONG, LONG + " more", "another text of a few words", None, LONG]
    assert set(stage(spark, "near_dedup", texts)) == {0, 2, 3}


def test_quality_rules_drop_repetition_and_empty_texts(spark):
    texts = [None, "", "too short", "again and " * 50]
    assert stage(spark, "quality_rules", texts) == {}
