"""The corpus operators against plain Python on small tables with odd rows.  All texts are made up for the tests."""

import base64
import bisect
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    sharding,
    similar_vectors,
    warc,
)

WORDS = [f"w{k}" for k in range(400)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 70)
    near = prose(2, 120).split()
    changed = [w if k != 60 else "other" for k, w in enumerate(near)]
    return {
        1: None,
        2: "",
        3: " \n\t ",
        4: "one two",
        5: "One TWO",
        6: prose(3, 30) + " " + shared + " " + prose(4, 30),
        7: prose(5, 10) + "\n" + shared + "\n" + prose(6, 90),
        8: " ".join(near),
        9: " ".join(changed),
        10: " ".join(changed),
        11: "a b c d e a b c d e a b c d e x y",
        12: prose(7, 5000),
        13: "A LINE that is here twice over\nsomething else entirely goes here now\nA LINE that is here twice over",
        14: "Ünïcode façade ß 汉字 don't stop!! <|endoftext|> 12,5 %",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 3}", "en" if k % 4 else None, "clash") for k, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string").cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_duplicates_match_full_sets(docs, empty, texts):
    sets = {}
    for k, t in texts.items():
        w = words(lowered(t))
        sets[k] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    first = {k: min([k] + [j for j in sets if sets[j] and 100 * len(sets[j] & s) >= 75 * len(sets[j] | s)]) for k, s in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == first
    assert first[5] == 4 and first[9] == first[10] == 8
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_repeated_passages_cover_all_repeats(docs, empty, texts):
    found = defaultdict(set)
    for r in repeated_passages.repeated_passages(docs).collect():
        found[r.doc_id].update(range(r.start, r.start + r.n_words))
        assert r.first_doc_id <= r.doc_id and r.removed == (r.first_doc_id < r.doc_id)
    runs = Counter(tuple(words(lowered(t))[i : i + 50]) for t in texts.values() for i in range(len(words(t)) - 49))
    for k, t in texts.items():
        w = words(lowered(t))
        wanted = {j for i in range(len(w) - 49) if runs[tuple(w[i : i + 50])] > 1 for j in range(i, i + 50)}
        assert found[k] == wanted
    assert found[6] and found[7] and not found[12]
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_every_repeated_run_stays_in_one_document(spark):
    a, b, c = (prose(seed, 120).split() for seed in (21, 22, 23))
    texts = {1: a, 2: a + b, 3: b, 4: c[:80], 5: c, 6: c[20:] + b[:60], 7: c, 8: a[:70] + c[30:]}
    table = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()] + [(3, " ".join(b))], "doc_id long, text string")
    stays, left = Counter(), {k: list(w) for k, w in texts.items()}
    for r in repeated_passages.repeated_passages(table).collect():
        end = r.start + r.n_words
        if r.removed:
            left[r.doc_id][r.start : end] = [None] * r.n_words
        else:
            stays.update(tuple(texts[r.doc_id][i : i + 50]) for i in range(r.start, end - 49))
    runs = Counter(tuple(w[i : i + 50]) for w in texts.values() for i in range(len(w) - 49))
    repeated = {run for run, n in runs.items() if n > 1}
    assert stays == Counter(repeated)
    after = Counter(tuple(w[i : i + 50]) for w in left.values() for i in range(len(w) - 49))
    assert {run: after[run] for run in repeated} == dict.fromkeys(repeated, 1)


def test_packing_is_gapless_and_exact(docs, empty, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {}
    for k, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        for at in range(0, len(ids), 2048):
            expected[k, at // 2048] = (at, len(ids[at : at + 2048]), zlib.crc32(ids[at : at + 2048].tobytes()))
    rows = packing.pack_documents(docs).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected and len(rows) == len(expected)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_slots_hold_every_length_once():
    counts = {int(k): int(n) for k, n in enumerate(np.random.default_rng(3).integers(0, 50, 2048), 1) if n}
    fill, seen = Counter(), Counter()
    for length, first, last, sequence, each, offset in packing.plan_slots(counts):
        for k in range(last - first + 1):
            fill[sequence + k // each] += length
        assert first == seen[length]
        seen[length] = last + 1
    assert dict(seen) == counts and max(fill.values()) <= 2048
    free: list[int] = []  # best fit piece by piece
    for length in sorted(Counter(counts).elements(), reverse=True):
        at = bisect.bisect_left(free, length)
        bisect.insort(free, (free.pop(at) if at < len(free) else 2048) - length)
    assert len(fill) == len(free)


def test_line_dedup_against_all_pairs(docs, empty, texts):
    lines = [(k, i, set(words(line))) for k, t in texts.items() if t is not None for i, line in enumerate(t.split("\n"))]
    lines = [x for x in lines if x[2]]
    wanted = {
        (k, i) for n, (k, i, w) in enumerate(lines) if any(10 * len(w & v) >= 9 * len(w | v) for _, _, v in lines[:n])
    }
    assert {(r.doc_id, r.line) for r in line_dedup.later_lines(docs).collect()} == wanted
    cleaned = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert cleaned[13].text.count("A LINE") == 1 and cleaned[13].n_removed == 1
    assert cleaned[1].text is None and cleaned[12].text == texts[12] and cleaned[12].size == "clash"
    assert line_dedup.without_repeated_lines(empty).count() == 0


def test_short_lines_repeat_only_once(spark):
    rows = [(1, "All rights reserved.\n\nHome"), (2, "home\n\nAll rights reserved."), (3, "Home\nAll rights\n  All rights reserved.")]
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: rows[0][1], 2: "home\n", 3: "All rights"}


def test_any_blank_parts_the_words_of_a_line(spark):
    rows = [(1, "one two three"), (2, "\tone\x0btwo\x0c \r three\r\nonetwo three"), (3, "one\u00a0two three\n\t\x0b\r")]
    cleaned = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: rows[0][1], 2: "onetwo three", 3: rows[2][1]}


def test_language_model_base_score_and_probabilities(docs, empty, texts):
    got = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in texts}
    tokens = {k: words(lowered(t)) + [" "] for k, t in texts.items()}
    counts = Counter(w for k, ws in tokens.items() if not held[k] for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        r = got[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[k], len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert language_model.score_documents(empty).count() == 0


def test_forward_recursion_sums_over_all_paths():
    random = np.random.default_rng(2)
    share = lambda *size: (lambda x: x / x.sum(axis=-1, keepdims=True))(random.random(size))
    model = language_model.Model(share(2), share(2, 2), share(2, 3).T)
    sequences = [np.array(s, np.uint16) for s in ([0, 2, 1], [1], [2, 2, 0, 1])]
    for sequence, found in zip(sequences, language_model.log_likelihoods(model, sequences)):
        state = model.start * model.emit[sequence[0]]
        for c in sequence[1:]:
            state = (state @ model.move) * model.emit[c]
        assert found == pytest.approx(math.log10(state.sum()))
    start, moves, emissions, likelihood = language_model.expected_counts(model, sequences)
    assert likelihood == pytest.approx(language_model.log_likelihoods(model, sequences).sum())
    assert start.sum() == pytest.approx(3) and moves.sum() == pytest.approx(5) and emissions.sum() == pytest.approx(8)


def test_language_model_is_fitted_until_likelihood_stops_rising(spark):
    random = np.random.default_rng(4)
    runs = [np.repeat(random.integers(0, 2, n // 20), 20) * 10 + random.integers(0, 10, n // 20 * 20) for n in (40, 400, 6000)]
    training = spark.createDataFrame([(k, bytearray(x.astype(np.uint16).tobytes())) for k, x in enumerate(runs)], "doc_id long, classes binary").cache()
    sample = language_model.starting_sample(training)
    assert sorted(map(len, sample)) == sorted([80, 800, *[1024] * 11, 736])
    model = language_model.fitted(language_model.first_model(sample[:0], 20), training)
    better, now = language_model.gathered(model, training)
    assert language_model.gathered(better, training)[1] - now <= language_model.LEAST_RISE * abs(now)


def test_quality_counts_and_verdicts(docs, empty, texts):
    for r in quality.quality_report(docs).collect():
        w, text = words(texts[r.doc_id]), texts[r.doc_id] or ""
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {j for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)
    assert quality.quality_report(empty).count() == 0


def test_every_language_has_its_own_reference(spark):
    rows = [(k, prose(k, 300), f"l{k}") for k in range(70)] + [(70, " ".join(WORDS[:120]).upper().translate(str.maketrans("0123456789", "ABCDEFGHIJ")), "small")]
    got = {r.doc_id: r for r in quality.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == 71 and all(r.kept and r.class_distance == pytest.approx(0, abs=1e-6) for r in got.values())


def test_long_texts_without_common_words_are_rejected(spark):
    usual = WORDS[:340] + ["the", "of", "and", "to", "in", "that"] * 10
    texts = {k: " ".join(np.random.default_rng(k).choice(usual, 400)) for k in range(40)} | {40: prose(40, 400), 41: prose(41, 400)}
    table = spark.createDataFrame([(k, t, None if k in (0, 41) else "en") for k, t in texts.items()], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.quality_report(table).collect() if not r.kept} == {40, 41}


def test_common_words_are_learned_in_any_language(spark):
    """Made-up language whose common words no list could hold, and texts of it without a label."""
    common = ["zub", "orr", "ilk", "ven", "tas", "mo"]
    texts = {k: " ".join(np.random.default_rng(k).choice(WORDS[:340] + common * 10, 400)) for k in range(30)} | {30: prose(40, 400), 31: prose(41, 400)}
    table = spark.createDataFrame([(k, t, None if k in (0, 31) else "xx") for k, t in texts.items()], "doc_id long, text string, lang string")
    assert set(common) <= set(quality.common_words(table, ["xx"]))
    assert {r.doc_id for r in quality.quality_report(table).collect() if not r.kept} == {30, 31}


def test_word_distance_equals_plain_sum(spark):
    a, b = {"x": 3, "y": 1, "": 6}, {"x": 0.5, "z": 0.2, "": 0.3}
    table = spark.createDataFrame([(a, b)], "a map<string,int>, b map<string,double>")
    found = table.select(quality.word_distance(F.col("a"), F.lit(10), F.col("b"))).first()[0]
    pairs = [(a.get(w, 0) / 10, b.get(w, 0)) for w in {*a, *b}]
    expected = sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    assert found == pytest.approx(math.sqrt(expected))


def test_archives_round_trip(spark, scratch):
    pages = {1: None, 2: "", 3: "x\r\n\r\r\n" * 60_000 + "é" * 150_001, 4: "same", 5: "same", 6: "WARC/1.1\r\n\r\n", 7: "\r"}
    table = spark.createDataFrame([(k, "http://a/\r\n" if k % 2 else None, t) for k, t in pages.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(table, f"{scratch}/archives").collect()}
    last = {t or "": max(k for k in pages if (pages[k] or "") == (t or "")) for t in pages.values()}
    for k, t in pages.items():
        data, first = (t or "").encode(), last[t or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected = (len(data), digest, "response" if first == k else "revisit", None if first == k else first)
        assert (got[k].payload_bytes, got[k].payload_digest, got[k].record_type, got[k].refers_to) == expected and got[k].intact
    chunks = warc.read_warc(spark, f"{scratch}/archives").where("page_id = 3").orderBy("chunk_no").collect()
    assert len(chunks) > 1 and b"".join(c.data for c in chunks).decode() == pages[3]
    assert warc.archive_pages(table.where("false"), f"{scratch}/none").count() == 0


def test_mixing_meets_targets(spark, empty):
    random = np.random.default_rng(4)
    sizes = random.integers(0, 40, 3000)
    rows = [(k, "w " * int(n), [None, "a", "b", "c", "d"][k % 5 if k % 7 else 1]) for k, n in enumerate(sizes)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_report(table).toPandas().merge(table.select("doc_id", "source").toPandas(), on="doc_id")
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(1.5 * sizes.sum()) and (by.target <= 2 * by["size"]).all()
    assert (abs(by.taken - by.target) <= 80).all() and (got.taken <= 2 * got["size"]).all()
    again = mixing.mix_report(table).toPandas().sort_values("doc_id").taken.tolist()
    assert again == got.sort_values("doc_id").taken.tolist()
    assert mixing.mix_documents(table).count() == (got.taken[got["size"] > 0] / got["size"][got["size"] > 0]).sum() + mixing.mix_documents(table).where("text = ''").count()
    assert mixing.mix_report(empty).count() == 0


def test_sharding_moves_rows_only_into_a_new_shard(spark, empty):
    table = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") > 5, F.lit("é")).alias("text"))
    got = sharding.shard_documents(table).toPandas()
    assert ((got.grown_shard == got["shard"]) | (got.grown_shard == 16)).all() and (got.grown_shard == 16).any()
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots))) and 150 < len(slots) < 350
    assert set(got["size"]) == {1, 3} and set(got.text_crc32) == {0, zlib.crc32("é".encode())}
    assert sharding.shard_documents(empty).count() == 0


def test_vectors_link_as_in_brute_force(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(40, 16))
    vectors = [centres[k % 40] + random.normal(size=16) * 0.12 for k in range(1200)]
    rows = [(k, [float(x) for x in v], k % 3) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(2000 + k, v, 1) for k, v in enumerate(odd)] + [(3000, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in similar_vectors.vector_groups(table).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.arange(1200) % 3
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(1200, dtype=bool)
    found = sum(got[k].n_links for k in range(1200))
    assert all(got[k].n_links <= linked[k].sum() for k in range(1200)) and found >= 0.9 * linked.sum() > 0
    assert all(got[k].n_links == 0 and got[k].kept for k in [*range(2000, 2006), 3000])
    assert similar_vectors.vector_groups(table.where("false")).count() == 0


def test_equal_vectors_are_compared_once(spark):
    near, far = [1.0, 0.1], [0.0, 1.0]
    rows = [(k, [1.0, 0.0], 1) for k in range(10, 10_010)] + [(5, near, 1), (6, near, 1), (7, far, 1), (8, near, 2), (8, near, 2)]
    got = {r.vec_id: r for r in similar_vectors.vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert {(r.n_links, r.component_id) for k, r in got.items() if k >= 10} == {(10_001, 5)}
    assert [(got[k].n_links, got[k].component_id) for k in (5, 6, 7, 8)] == [(10_001, 5), (10_001, 5), (0, 7), (0, 8)]


def test_lines_that_differ_in_one_word_stay(spark):
    """Made-up template lines whose last words share a 32-bit hash."""
    texts = ["posted on the forum by n67621", "posted on the forum by n76301", "posted on the forum by n67621"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert docs.selectExpr("shiftright(xxhash64(split(text, ' ')[5]), 32) AS h").distinct().count() == 1
    kept = {row.doc_id: row.text for row in line_dedup.without_repeated_lines(docs).collect()}
    assert kept == {0: texts[0], 1: texts[1], 2: ""}


def test_a_crowd_of_similar_lines_forms_few_pairs(spark, monkeypatch):
    """Made-up lines that differ in one word, after an unlike line whose rarest words are theirs."""
    common = [f"c{k}" for k in range(40)]
    crowd = [" ".join([*common[:20], f"name{k}", *common[20:]]) for k in range(30)]
    ends_changed = " ".join(["other", *common[1:39], "end"])
    frequent = [f"more{k}" for k in range(40)]
    texts = [" ".join(common[::-1] + frequent), *crowd, ends_changed, *[" ".join(frequent)] * 100]
    compared = []
    matches = line_dedup.matches

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return matches(pairs, *rest)

    monkeypatch.setattr(line_dedup, "matches", counted)
    gone = line_dedup.later_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    lines = [set(words(t)) for t in texts]
    wanted = {k for k, w in enumerate(lines) if any(10 * len(w & v) >= 9 * len(w | v) for v in lines[:k])}
    assert {r.doc_id for r in gone.collect()} == wanted
    assert len(wanted) >= 128 and sum(compared) < 100
