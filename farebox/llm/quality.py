"""Quality rules for documents: repetition limits and distance from the language's usual distribution.

The most common words of each language are learned from all its texts.  Each
text is then reduced to counts: characters by class, common words by word,
repetitions.  Summed over all documents of a language, the same counts say
what is usual there; a document's own shares are compared with them by
Jensen-Shannon distance.  How far a text may be from the usual
common words follows from how far texts of its language are.  Short texts are not judged by
distance, as their shares say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import BLANKS, bound, stored, words_of

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Character classes; what none of them takes is a class of its own.
CLASSES = (r"\p{Ll}+", BLANKS, r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()\-]+", r"[\p{L}\p{M}]+")
BLANK_CLASS = 1

# So many words of each language count as common.  They are found by a sketch that keeps this many words per language
# and task, and so misses a count by at most about 0.02% of the language's words.
COMMON_WORDS = 8
TRACKED_WORDS = 16384
# Languages with less than this share of all text learn their common words together.
LEAST_LANGUAGE_SHARE = 0.001

# Texts below these sizes are not judged by the shares of classes or of common words.
LEAST_CHARS_FOR_CLASSES = 200
LEAST_WORDS_FOR_COMMON = 100
MOST_CLASS_DISTANCE = 0.33
# Distance of common words: the median of the language plus so many times its gap to the lower quartile, which junk
# hardly moves.  Up to the least limit a text always passes, as in languages with few or very even texts.
WORD_SPREADS = 5
LEAST_WORD_LIMIT = 0.2


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of WINDOW words that occurs twice or more in the text."""
    pair = lambda a, b: F.xxhash64(a, b)
    ahead = lambda x, n: F.slice(x, n + 1, F.greatest(F.size(x) - n, F.lit(0)))

    def runs(hashes: Column) -> Column:
        """Hashes of all runs of five, joined from pairs and fours."""
        twos = F.zip_with(hashes, ahead(hashes, 1), pair)
        fours = bound(twos, lambda x: F.zip_with(x, ahead(x, 2), pair))
        return F.slice(F.zip_with(fours, ahead(hashes, 4), pair), 1, F.size(hashes) - (WINDOW - 1))

    def covered(runs: Column) -> Column:
        # Equal runs are neighbours once sorted.
        order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, k, h: F.coalesce(F.get(rows, k)["h"] == h, F.lit(False))
        again = lambda rows: F.filter(rows, lambda x, k: same(rows, k - 1, x["h"]) | same(rows, k + 1, x["h"]))
        places = F.sort_array(F.transform(bound(order, again), lambda x: x["i"]))
        step = lambda at: F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(bound(places, step), F.lit(0), lambda total, n: total + n)

    counted = lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(bound(bound(hashes, runs), counted)).cast("long")


def large_languages(docs: DataFrame) -> list[str]:
    """Languages with LEAST_LANGUAGE_SHARE of all text or more: a thousand at most."""
    sizes = docs.where("lang is not null").groupBy("lang").agg(F.sum(F.octet_length("text")).alias("size"))
    total = sizes.agg(F.sum("size").alias("total"))  # one row
    large = sizes.crossJoin(F.broadcast(total)).where(F.col("size") >= LEAST_LANGUAGE_SHARE * F.col("total"))
    return sorted(r.lang for r in large.select("lang").collect())


def common_words(docs: DataFrame, languages: list[str]) -> list[str]:
    """The most common words made of letters in each of the languages, and in all others together."""
    words = docs.where("lang is not null").select(F.when(F.col("lang").isin(languages), F.col("lang")).alias("lang"), F.explode(words_of(F.col("text"))).alias("word"))
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {4 * COMMON_WORDS}, {TRACKED_WORDS})").alias("top"))
    letters = F.filter(F.col("top.item"), lambda w: w.rlike(r"^[\p{L}\p{M}]+$"))
    return sorted({word for r in top.select(F.slice(letters, 1, COMMON_WORDS).alias("words")).collect() for word in r.words})


def text_counts(docs: DataFrame, common: list[str]) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, classes and common.

    `classes` counts characters by class, `common` maps each common word of the text to its count, and "" to that of all other words.
    """
    docs = docs.withColumns({"_words": words_of(F.col("text")), "_rest0": F.coalesce("text", F.lit(""))})
    for k, pattern in enumerate(CLASSES):  # each step leaves less to look through
        docs = docs.withColumn(f"_rest{k + 1}", F.regexp_replace(f"_rest{k}", pattern, ""))
    sizes = [F.char_length(f"_rest{k}") for k in range(len(CLASSES) + 1)]
    lines = F.filter(F.split("_rest0", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": (sizes[0] - (sizes[BLANK_CLASS] - sizes[BLANK_CLASS + 1])).cast("long"),
            "n_symbols": F.regexp_count(f"_rest{len(CLASSES)}", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "classes": F.array(*[a - b for a, b in zip(sizes, sizes[1:])], sizes[-1]),
            "_common": F.filter("_words", lambda w: w.isin(common)),
        }
    )
    entry = lambda word, n: F.struct(word.alias("word"), n.alias("n"))
    found = F.transform(F.array_distinct("_common"), lambda w: entry(w, F.size("_common") - F.size(F.array_remove("_common", w))))
    others = F.array(entry(F.lit(""), F.size("_words") - F.size("_common")))
    return docs.withColumn("common", F.map_from_entries(F.concat(found, others))).drop("_words", "_common", *[f"_rest{k}" for k in range(len(CLASSES) + 1)])


def language_references(counts: DataFrame) -> DataFrame:
    """Over all texts of each language: lang, classes (character counts) and common (shares of common words)."""
    known = counts.where("lang is not null and n_words > 0")
    classes = known.groupBy("lang").agg(F.array(*[F.sum(F.col("classes")[k]).cast("double") for k in range(len(CLASSES) + 1)]).alias("classes"), F.sum("n_words").alias("_total"))
    words = known.select("lang", F.explode("common").alias("word", "n")).groupBy("lang", "word").agg(F.sum("n").alias("n"))
    entries = words.groupBy("lang").agg(F.collect_list(F.struct("word", "n")).alias("_entries"))  # common words only
    shares = F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["word"], e["n"] / F.col("_total"))))
    return classes.join(entries, "lang").select("lang", "classes", shares.alias("common"))


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between the shares in two arrays of counts."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def distance(sums: Column) -> Column:
        term = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
        both = F.zip_with(counts, reference, lambda a, b: term(a / sums[0], b / sums[1]) + term(b / sums[1], a / sums[0]))
        return F.sqrt(F.greatest(F.lit(0.0), total(both) / 2))

    return bound(F.array(total(counts), total(reference)), distance)


def word_distance(common: Column, n_words: Column, usual: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between the common words of a text and the usual shares.

    Words that only one side has add nothing to the sum, which is 0 if all are such and -2 if the shares are equal.
    """
    term = lambda p, q: F.when((p > 0) & (q > 0), p * F.log2(p / (p + q)) + q * F.log2(q / (p + q))).otherwise(0.0)
    both = F.aggregate(F.map_entries(common), F.lit(0.0), lambda total, e: total + term(e["value"] / n_words, usual[e["key"]]))
    return F.sqrt(F.greatest(F.lit(0.0), 1 + both / 2))


def word_limits(counts: DataFrame, references: DataFrame) -> DataFrame:
    """Add `most`, the largest distance of common words that passes, to the references."""
    usual = references.select(F.col("lang").alias("_lang"), F.col("common").alias("_common"))
    long_texts = counts.where(F.col("n_words") >= LEAST_WORDS_FOR_COMMON).select("lang", "n_words", "common")
    # Rounded, so that a language has few different distances however many texts it has.
    distance = F.round(word_distance(F.col("common"), F.col("n_words"), F.col("_common")), 3)
    spread = long_texts.join(usual, F.col("lang") == F.col("_lang")).groupBy("_lang").agg(F.percentile(distance, F.array(F.lit(0.25), F.lit(0.5))).alias("_at"))
    low, middle = F.col("_at")[0], F.col("_at")[1]
    most = F.greatest(F.lit(LEAST_WORD_LIMIT), middle + WORD_SPREADS * (middle - low))  # the least limit where there are no long texts
    return references.join(spread, F.col("lang") == F.col("_lang"), "left").select("lang", "classes", "common", most.alias("most"))


ADDED = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]


def judge_documents(docs: DataFrame) -> DataFrame:
    """Add the rules' counts, distances and verdict (see ADDED) to every row.

    Null texts count as empty and fail, as does any text of fewer than
    LEAST_WORDS words.  Repeated rows are judged alike; an empty table gives no
    rows.  Documents without a language are held against the nearest reference
    among the languages with a thousandth of all text or more.  Columns of `docs` keep their values, but for those named like an added one.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    languages = large_languages(docs)
    counts = stored(text_counts(docs.select(row, "text", "lang"), common_words(docs, languages)).drop("text"), "counts")
    references = stored(word_limits(counts, stored(language_references(counts), "references")), "limits")
    reference = F.struct("classes", "common", "most")
    own = references.select(F.col("lang").alias("_lang"), F.array(reference).alias("_own"))
    every = references.where(F.col("lang").isin(languages)).agg(F.collect_list(reference).alias("_every"))  # one row
    against = F.coalesce("_own", "_every")
    nearest = lambda distance: F.array_min(F.transform(against, lambda r: F.struct(distance(r).alias("distance"), r["most"].alias("most"))))
    chars = F.aggregate("classes", F.lit(0), lambda a, b: a + b)
    distances = {
        "class_distance": F.when(chars >= LEAST_CHARS_FOR_CLASSES, nearest(lambda r: js_distance(F.col("classes"), r["classes"]))["distance"]),
        "_nearest": F.when(F.col("n_words") >= LEAST_WORDS_FOR_COMMON, nearest(lambda r: word_distance(F.col("common"), F.col("n_words"), r["common"]))),
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    far = (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > F.col("_nearest")["most"])
    compared = counts.join(own, F.col("lang") == F.col("_lang"), "left").join(F.broadcast(every), F.col("lang").isNull(), "left")
    judged = (
        compared.withColumns(distances | {"base_failed": failed})
        .withColumn("word_distance", F.col("_nearest")["distance"])
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
    )
    return judged.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ADDED], *ADDED)


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and what judge_documents adds."""
    text_and_key = docs.select("doc_id", "lang", "text")
    return judge_documents(text_and_key).drop("text", "lang")
