"""Language identification on made-up languages."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "ne"], "bb": ["sch", "ein", "ung", "ver", "lich"], "cc": ["ção", "ñu", "éa", "ou", "ka"]}


def text(language, seed, n=40):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[language], draw.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def predicted(spark):
    rows = [(i, text(language, i), language, "x") for i, language in enumerate(list(SYLLABLES) * 60)]
    rows += [(1000, None, "aa", "x"), (1001, "", "bb", "x"), (1002, "12 34 !?", "cc", "x"), (1003, text("bb", 9), None, "x")]
    rows += [(1004, text("cc", 8, 20_000), "cc", "x"), (1005, text("aa", 7, 1), "aa", "x"), (None, text("aa", 6), "aa", "x"), (7, text("bb", 5), "bb", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string").repartition(4)
    found = language_id.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()
    assert len(found) == len(rows)
    return rows, found


def test_held_out_documents(predicted):
    rows, found = predicted
    language = {i: name for i, _, name, _ in rows[:180]}
    held_out = [row for row in found if row.held_out and row.doc_id in language]
    assert len(held_out) == 45
    assert all(row.lang_pred == language[row.doc_id] for row in held_out)


def test_odd_texts(predicted):
    by_id = {row.doc_id: row for row in predicted[1]}
    for i in (1000, 1001, 1002):
        assert (by_id[i].lang_pred, by_id[i].score) == ("und", 0)
    assert [by_id[i].lang_pred for i in (1003, 1004, 1005, None)] == ["bb", "cc", "aa", "aa"]
    assert all(0 <= row.score <= 1 for row in predicted[1])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "aa")], "doc_id long, text string, lang string")
    assert {row.lang_pred for row in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language_id.identify_languages(docs.where("false"), F.lit(False)).collect() == []


def test_chances_of_all_next_bytes_add_up():
    """Only then is a code length exact."""
    tree = language_id.context_tree([text("bb", i).encode() for i in range(20)])
    for context in (b"    ", b" sch", b"inun", b"zzzz", b"zzei"):
        windows = np.array([int.from_bytes(context + bytes([last]), "big") for last in range(256)])
        assert np.exp2(-language_id.code_lengths(windows, tree)).sum() == pytest.approx(1, abs=1e-6)


def test_pieces_do_not_change_code_lengths(monkeypatch):
    trees = [language_id.context_tree([text(name, 1).encode()]) for name in SYLLABLES]
    texts = [text("aa", 2).encode(), b"", text("cc", 3, 400).encode()]
    whole = language_id.text_bits(texts, trees)
    monkeypatch.setattr(language_id, "PIECE", 50)
    assert np.allclose(language_id.text_bits(texts, trees), whole)
