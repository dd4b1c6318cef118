"""Remove lines that repeat or nearly repeat an earlier line of the corpus.

An exact set-similarity join over the words of lines.  The words of a line
are ordered from rare to common; two lines alike enough must share one of the
first few.  Pairs found that way are dropped again where the lengths differ
too much, where the shared word stands too far back in either line, or where
bitmaps of the two word sets differ in too many bits, all of which rule out a
match.  The rest is compared in full.

Lines with equal word sets are one line from the start.  Each line is first
held against the earliest lines that begin or end with the same words; only
lines without a match there are joined with all others, so a crowd of similar
lines forms few pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import EARLY_FILTER, passing, stored, words_of

# Share of the words of two lines together that both must have.
LEAST_SIMILARITY = 0.9
# Lines of fewer different words go only if an earlier line has the same words; at the usual similarity no others could match.
LEAST_WORDS = 5
# Similar lines mostly begin or end with the same words; this many show it.
END_WORDS = 5
# Words are counted by hash in this many counters; counts only order words, so sharing one does no harm.
COUNTERS = 1 << 18
# Blanks that may stand between the words of a line, besides the space.
OTHER_BLANKS = "\t\v\f\r"
# Hashes of words seldom repeat, so a dictionary of them costs time and saves no room.
PLAIN_VALUES = {"parquet.enable.dictionary": "false"}


def lines_of(docs: DataFrame) -> DataFrame:
    """doc_id, line (from 0) and content of every line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def line_words(docs: DataFrame) -> DataFrame:
    """doc_id, line, a hash of the set of words of each line, and a hash of each word.

    Hashes of words only find and order candidates.  Whether lines are alike is decided on the set or on the words themselves.
    """
    # With one kind of blank, lines are split at a plain character, which is much faster than at a pattern.
    spaced = reduce(lambda text, blank: F.replace(text, F.lit(blank), F.lit(" ")), OTHER_BLANKS, F.col("text"))
    hashes = F.array_distinct(F.transform(F.split("content", " "), lambda w: F.xxhash64(w)))
    hashes = F.array_remove(hashes, F.xxhash64(F.lit("")))  # what stands between two blanks
    lines = lines_of(docs.select("doc_id", spaced.alias("text"))).select("doc_id", "line", hashes.alias("words"))
    return lines.select("doc_id", "line", F.xxhash64(F.sort_array("words")).alias("set"), "words")


def by_rarity(lines: DataFrame) -> DataFrame:
    """Add `order`: the words from rare to common as numbers, made of the magnitude of their count and their hash."""
    counter = lambda w: w.bitwiseAND(COUNTERS - 1)
    counts = lines.select(F.explode("words").alias("w")).groupBy(counter(F.col("w")).alias("counter")).agg(F.count(F.lit(1)).alias("n"))
    found = dict(counts.select("counter", F.floor(F.log2("n") * 2)).collect())  # at most COUNTERS small numbers
    magnitudes = F.split(F.lit(",".join(str(found.get(k, 0)) for k in range(COUNTERS))), ",").cast("array<long>")  # folded to a constant
    # Never null, which lets Spark sort plain numbers.
    place = lambda w: F.coalesce(F.shiftleft(F.get(magnitudes, counter(w)), 56).bitwiseOR(F.shiftrightunsigned(w, 8)), F.lit(0).cast("long"))
    return lines.withColumn("order", F.sort_array(F.transform("words", place)))


def least_shared(n: Column, m: Column, similarity: float) -> Column:
    """Words that lines of n and m words must share; rounded down a little so that no match is lost."""
    return F.ceil((n + m) * (similarity / (1 + similarity)) - 1e-9)


def matches(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Compare the words of candidate pairs: those where the later line (doc_id, line) matches the earlier one."""
    both = stored(pairs.distinct(), "pairs")
    ends = stored(both.select("doc_id", "line").union(both.select("first_doc", "first_line")).distinct(), "ends")
    place = F.xxhash64("doc_id", "line").alias("place")
    # Few lines have a candidate: by the hash of their place, Spark leaves out most others before the shuffle.
    wanted = ends.where("line >= 0").select(place, F.col("doc_id").alias("_doc"), F.col("line").alias("_line"))
    held = lines_of(docs).select(place, "doc_id", "line", "content")
    met = (held["place"] == wanted["place"]) & (F.col("doc_id") == F.col("_doc")) & (F.col("line") == F.col("_line"))
    found = held.join(wanted, met, "left_semi").dropDuplicates(["doc_id", "line"])
    sets = stored(found.select("doc_id", "line", F.array_distinct(words_of(F.col("content"))).alias("words")), "sets", EARLY_FILTER)
    earlier = sets.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
    shared = F.size(F.array_intersect("words", "first_words"))
    enough = shared >= least_shared(F.size("words"), F.size("first_words"), similarity)
    return both.join(sets, ["doc_id", "line"]).join(earlier, ["first_doc", "first_line"]).where(enough).select("doc_id", "line").distinct()


def later_lines(docs: DataFrame, similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """doc_id and line (from 0) of every line that an earlier one, by doc_id and line, equals or nearly equals."""
    size = F.size("words")
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(w, 58).cast("int"))
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda seen, w: seen.bitwiseXOR(bit(w)))
    last = F.greatest(size - END_WORDS + 1, F.lit(1))  # where the last words begin
    with passing(line_words(docs), "line-words", PLAIN_VALUES) as words:
        # Blank lines go after the table is stored: a filter on the sets would make Spark build each of them twice.
        prefix = stored(
            by_rarity(words.where(F.size("words") > 0)).select(
                "doc_id",
                "line",
                "set",
                size.alias("n"),
                bits.alias("bits"),
                F.array(*[F.xxhash64(F.slice("words", start, END_WORDS)) for start in (F.lit(1), last)]).alias("ends"),
                F.slice("order", F.lit(1), (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")).alias("rare"),
            ),
            "prefixes",
        )
    place = F.struct("doc_id", "line")
    # Copies have the same bits and words, so the least row of a set is its earliest line.
    least = F.min(F.struct("doc_id", "line", "bits", "ends", "rare")).alias("first")
    firsts = stored(prefix.groupBy("set", "n").agg(least, F.count(F.lit(1)).alias("copies")), "firsts")
    copied = firsts.where("copies > 1").select(F.col("set").alias("_set"), F.col("n").alias("_n"), F.struct("first.doc_id", "first.line").alias("first"))
    equal = (
        prefix.join(copied, (F.col("set") == F.col("_set")) & (F.col("n") == F.col("_n"))).where(place > F.col("first")).select("doc_id", "line")
    )
    # A line matches no other unless it could match one of a word more.
    able = (F.col("n") >= LEAST_WORDS) & (F.col("n") >= (F.col("n") + 1) * similarity - 1e-9)
    alone = firsts.where(able).select("first.*", "n")
    needed = least_shared(F.col("n"), F.col("first_n"), similarity)
    # The test that rules out most pairs comes first.
    possible = (
        (F.bit_count(F.col("bits").bitwiseXOR(F.col("first_bits"))) <= (F.col("n") + F.col("first_n")) * ((1 - similarity) / (1 + similarity)) + 1e-6)
        & ((F.col("first_doc") < F.col("doc_id")) | ((F.col("first_doc") == F.col("doc_id")) & (F.col("first_line") < F.col("line"))))
        & (F.least("n", "first_n") >= F.greatest("n", "first_n") * similarity - 1e-9)
    )
    near_enough = F.least(F.col("n") - F.col("at"), F.col("first_n") - F.col("first_at")) >= needed
    pair = ["doc_id", "line", "first_doc", "first_line"]
    line = ["doc_id", "line", "n", "bits"]

    ends = alone.select(*line, F.explode("ends").alias("end"))
    leads = ends.groupBy("end").agg(F.min(F.struct(*line)).alias("lead"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    leads = leads.select("end", *[F.col(f"lead.{c}").alias(f"first_{c}") for c in line]).withColumnRenamed("first_doc_id", "first_doc")
    near_lead = stored(matches(ends.join(leads, "end").where(possible).select(*pair), docs, similarity), "near-leads")

    postings = alone.select(*line, F.posexplode("rare").alias("at", "word"))
    every = postings.select("word", *[F.col(c).alias(f"first_{c}") for c in ("line", "n", "bits", "at")], F.col("doc_id").alias("first_doc"))
    open_lines = postings.join(near_lead, ["doc_id", "line"], "left_anti")
    near_other = matches(open_lines.join(every, "word").where(possible & near_enough).select(*pair), docs, similarity)
    # Lines equal to a line go with it only because that line is earlier still; the near matches of a set's first line
    # are matches of all its copies, which are gone already.
    return equal.union(near_lead).union(near_other).distinct()


def without_repeated_lines(docs: DataFrame, similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Rows of `docs` with repeated lines taken out of `text`, and n_lines and n_removed added.

    Of lines alike, the earliest by doc_id and line stays.  Null texts stay
    null, blank lines stay; rows with the same doc_id and text lose
    the same lines; an empty table gives no rows.
    """
    gone = later_lines(docs.select("doc_id", "text"), similarity).groupBy("doc_id").agg(F.collect_set("line").alias("_gone"))
    gone = stored(gone, "gone")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, k: ~F.array_contains("_gone", k))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    # The table of lines grows with the corpus, so it is never sent to all tasks.
    joined = docs.join(gone.withColumnRenamed("doc_id", "_doc").hint("merge"), F.col("doc_id") == F.col("_doc"), "left")
    return joined.select(
        *columns,
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("_gone"), F.lit(0)).alias("n_removed"),
    )
