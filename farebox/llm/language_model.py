"""Score documents with a hidden Markov language model.

Latent states emit word classes.  The most frequent words are classes of their
own; all others are grouped by their ending, and within a class words follow
their counts, so every word has a probability and all of them sum to one.
Baum-Welch counts are gathered over all training documents by Spark; a scaled
forward recursion gives the exact likelihood of each whole text.

Counts of frequent words travel to the tasks.  Rare words are joined to their
counts by Spark, since there is no limit to how many there are.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import LOWER, UPPER, stored

SMOOTHING = 0.1
END = b" "  # no word holds a blank
STATES = 8
# Words whose counts travel to the tasks, and those of them that are classes of their own.
KNOWN_WORDS = 100_000
OWN_CLASSES = 4_000
ENDINGS = 1_024
ENDING_LETTERS = 3
# After a start on a bounded sample, passes over the whole corpus go on until its log likelihood rises by no more than this share.
LEAST_RISE = 1e-4
SAMPLE_PASSES = 12
SAMPLE_STRETCHES = 2_000
# Counts are gathered over stretches of this length; scores over whole texts.
STRETCH = 512
COUNTED_AT_ONCE = 400_000
# Stretches whose states are held in memory together.
STRETCHES_AT_ONCE = 512

TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def words_with_end(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text; bytes split at the six ASCII blanks alone."""
    return [*(text or b"").translate(TO_LOWER).split(), END]


def training_counts(training: DataFrame) -> DataFrame:
    """Word and how often it occurs; each task sums up before anything is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(words_with_end(text))
                if len(seen) >= COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values())}, columns=["word", "n"]).astype({"n": "int64"})

    parts = training.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    return parts.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def fields_of(record) -> tuple:
    """A record's values, to be broadcast: unlike tasks, broadcasts do not carry the record's class."""
    return tuple(vars(record).values())


@dataclass
class Vocabulary:
    """Frequent words with their counts, and the weight of each ending's words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    ending_weights: np.ndarray

    @property
    def classes(self) -> int:
        return min(OWN_CLASSES, len(self.words)) + ENDINGS


def ending_of(word: bytes) -> int:
    if not word.isascii():  # a letter has four bytes at most; one that the cut splits is left out
        word = word[-4 * ENDING_LETTERS :].decode("utf-8", "ignore")[-ENDING_LETTERS:].encode()
    return zlib.crc32(word[-ENDING_LETTERS:] if word.isascii() else word) % ENDINGS


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Collects at most KNOWN_WORDS words, and one number for each ending."""
    by_count = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    tokens, distinct = by_count.agg(F.sum(F.col("n") * F.col("words")), F.sum("words")).first()
    # The lowest count at which the words from there on are few enough: frequent counts are rare, so this is short.
    least, total = None, 0
    for row in by_count.orderBy(F.desc("n")).limit(KNOWN_WORDS).collect():
        total += row["words"]
        if total > KNOWN_WORDS:
            break
        least = row["n"]
    frequent = counts.where(F.col("n") >= least).collect() if least is not None else []
    frequent.sort(key=lambda r: (-r["n"], r["word"]))
    words = [r["word"].encode() for r in frequent]
    ending = F.pmod(F.crc32(F.right("word", F.lit(ENDING_LETTERS)).cast("binary")), F.lit(ENDINGS)).alias("ending")
    weights = np.full(ENDINGS, SMOOTHING)  # each ending has room for a word not seen in training
    for e, weight in counts.select(ending, "n").groupBy("ending").agg(F.sum(F.col("n") + SMOOTHING)).collect():
        weights[e] += weight
    for word, r in zip(words[:OWN_CLASSES], frequent):
        weights[ending_of(word)] -= r["n"] + SMOOTHING
    return Vocabulary(words, np.array([r["n"] for r in frequent], float), int(tokens or 0), int(distinct or 0), np.maximum(weights, SMOOTHING))


ENCODED = (
    "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double, log_shared double, "
    "classes binary, rare array<binary>"
)


def encode_documents(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Texts as word classes (16-bit), with what frequent words add to the scores and the rare words to look up."""
    shared = docs.sparkSession.sparkContext.broadcast(fields_of(known))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Vocabulary(*shared.value)
        number = {w: k for k, w in enumerate(known.words)}
        own = min(OWN_CLASSES, len(known.words))
        classes = np.array([k if k < own else own + ending_of(w) for k, w in enumerate(known.words)] or [0], np.uint16)
        logs = np.log10(known.counts + SMOOTHING) if len(known.words) else np.zeros(1)
        weights = np.log10(known.ending_weights)
        for batch in batches:
            rows = []
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                words = words_with_end(text)
                at = np.fromiter(map(number.get, words, repeat(-1)), np.int64, len(words))
                found = at >= 0
                rare = [words[k] for k in np.flatnonzero(~found)]
                own_class = np.empty(len(words), np.uint16)
                own_class[found] = classes[at[found]]
                own_class[~found] = [own + ending_of(w) for w in rare]
                grouped = own_class >= own
                rows.append(
                    (
                        doc_id, held_out, len(words), int(found.sum()), logs[at[found]].sum(),
                        logs[at[found & grouped]].sum() - weights[own_class[grouped].astype(int) - own].sum(),
                        own_class.tobytes(), rare,
                    )
                )  # what a grouped word adds besides its class: its count over the weight of its ending
            yield pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_frequent", "log_counts", "log_shared", "classes", "rare"])

    return docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text")).mapInPandas(encode, ENCODED)


@dataclass
class Model:
    """Start and transition probabilities, and emissions as one row per class."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def laid_out(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences side by side, longest first: all classes by step, how many sequences reach each step, and the order."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    alive = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
    ends = np.concatenate([[0], np.cumsum(alive)])
    classes = np.empty(ends[-1], np.uint16)
    for place, k in enumerate(order):
        classes[ends[: lengths[k]] + place] = sequences[k]
    return classes, alive, order


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence by the scaled forward recursion."""
    classes, alive, order = laid_out(sequences)
    total = np.zeros(len(sequences))
    at, state = 0, None
    for n in alive.tolist():
        state = (model.start if state is None else state[:n] @ model.move) * model.emit[classes[at : at + n]]
        scale = state.sum(axis=1)
        state = state / scale[:, None]
        total[:n] += np.log10(scale)
        at += n
    result = np.empty(len(sequences))
    result[order] = total
    return result


def expected_counts(model: Model, sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Baum-Welch counts of starts, transitions and emissions over sequences, and the log10 of their probability."""
    classes, alive, _ = laid_out(sequences)
    ends = np.concatenate([[0], np.cumsum(alive)])
    emitted = model.emit[classes]
    forward, scales = np.empty_like(emitted), np.empty(len(classes))
    state = None
    for t, n in enumerate(alive.tolist()):
        here = slice(ends[t], ends[t] + n)
        state = (model.start if state is None else state[:n] @ model.move) * emitted[here]
        scales[here] = scale = state.sum(axis=1)
        forward[here] = state = state / scale[:, None]
    seen = np.empty_like(forward)
    moves = np.zeros_like(model.move)
    behind = np.ones((0, len(model.start)))
    for t in range(len(alive) - 1, -1, -1):
        here = slice(ends[t], ends[t + 1])
        back = np.ones((alive[t], len(model.start)))
        back[: len(behind)] = behind @ model.move.T
        seen[here] = forward[here] * back
        behind = back * emitted[here] / scales[here, None]
        if t:
            moves += forward[ends[t - 1] : ends[t - 1] + alive[t]].T @ behind
    size = len(model.emit)
    emissions = np.stack([np.bincount(classes, weights=seen[:, s], minlength=size) for s in range(len(model.start))], axis=1)
    return seen[: alive[0]].sum(axis=0), moves * model.move, emissions, np.log10(scales).sum()


def summed_counts(model: Model, data: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What expected_counts gives for whole documents, worked out for a bounded number of stretches at a time."""
    sums = np.zeros(STATES), np.zeros_like(model.move), np.zeros_like(model.emit), np.zeros(1)
    found = stretches(data)
    while some := list(islice(found, STRETCHES_AT_ONCE)):
        for total, part in zip(sums, expected_counts(model, some)):
            total += part
    return sums


def updated(start: np.ndarray, moves: np.ndarray, emissions: np.ndarray) -> Model:
    """Probabilities from counts; every class keeps a little of its overall share in every state."""
    overall = emissions.sum(axis=1) + SMOOTHING
    emissions = emissions + 10 * (overall / overall.sum())[:, None]
    return Model((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), emissions / emissions.sum(axis=0))


def stretches(batch: pd.Series) -> Iterator[np.ndarray]:
    whole = (np.frombuffer(data, np.uint16) for data in batch)
    return (s[at : at + STRETCH] for s in whole for at in range(0, len(s), STRETCH))


def first_model(sample: pd.Series, classes: int) -> Model:
    """Start from states that each lean to a random part of the classes and tend to stay, trained on the sample."""
    random = np.random.default_rng(11)
    counts = np.bincount(np.frombuffer(b"".join(sample), np.uint16), minlength=classes) if len(sample) else np.ones(classes)
    lean = counts[:, None] * random.gamma(1.0, size=(classes, STATES))
    model = updated(np.ones(STATES), 100 * np.eye(STATES) + 1, lean)
    for _ in range(SAMPLE_PASSES if len(sample) else 0):
        model = updated(*summed_counts(model, sample)[:3])
    return model


def starting_sample(training: DataFrame) -> pd.Series:
    """Classes of a bounded number of stretches, drawn from all training documents.

    Only about four times as many stretches as wanted leave their documents, however many tasks there are.
    """
    size = 2 * STRETCH  # bytes
    last = F.floor((F.octet_length("classes") - 1) / size).cast("int")
    count = training.agg(F.sum(last + 1)).first()[0] or 0
    chance = int(min(1.0, 4 * SAMPLE_STRETCHES / max(1, count)) * (1 << 30))
    draw = lambda k: F.pmod(F.xxhash64("doc_id", k), F.lit(1 << 30))
    drawn = F.filter(F.sequence(F.lit(0), last), lambda k: draw(k) <= chance)
    cut = lambda k: F.struct(draw(k).alias("draw"), k.alias("k"), F.substring("classes", k * size + 1, F.lit(size)).alias("classes"))
    pieces = training.select("doc_id", F.explode(F.transform(drawn, cut)).alias("piece")).select("doc_id", "piece.*")
    return pieces.orderBy("draw", "doc_id", "k").select("classes").limit(SAMPLE_STRETCHES).toPandas()["classes"]


def gathered(model: Model, training: DataFrame) -> tuple[Model, float]:
    """One Baum-Welch pass over all training documents: each task returns its sums, Spark adds them up.

    Returns the next model and the log likelihood of the documents under the given one.
    """
    shared = training.sparkSession.sparkContext.broadcast(fields_of(model))
    size = STATES + 2 + len(model.emit)  # starts, transitions, emissions and likelihood as rows of one table

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, sums = Model(*shared.value), np.zeros((size, STATES))
        for batch in batches:
            if len(batch):
                start, moves, emissions, likelihood = summed_counts(model, batch["classes"])
                sums += np.concatenate([start[None], moves, emissions, np.full((1, STATES), likelihood)])
        rows = np.flatnonzero(sums.any(axis=1))
        yield pd.DataFrame({"row": rows} | {f"s{k}": sums[rows, k] for k in range(STATES)})

    columns = [f"s{k}" for k in range(STATES)]
    parts = training.select("classes").mapInPandas(expect, ", ".join(["row long", *[f"{c} double" for c in columns]]))
    sums = np.zeros((size, STATES))
    for row in parts.groupBy("row").agg(*[F.sum(c) for c in columns]).collect():  # as many rows as classes and states
        sums[row[0]] = row[1:]
    return updated(sums[0], sums[1 : STATES + 1], sums[STATES + 1 : -1]), float(sums[-1, 0])


def fitted(model: Model, training: DataFrame) -> Model:
    """Passes over all training documents until their likelihood stops rising."""
    before = -math.inf
    while True:
        better, likelihood = gathered(model, training)
        if likelihood - before <= LEAST_RISE * abs(likelihood):
            return model
        model, before = better, likelihood


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its scores under single-word counts (base_score) and under the model (score).

    Training leaves out documents whose doc_id has a CRC-32 divisible by 10.
    Null texts count as empty: one token, the end.  Repeated rows are scored
    each; an empty table gives no rows; columns other than doc_id and text are ignored.
    """
    split = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    texts = docs.select("doc_id", "text", split.alias("held_out"))
    counts = stored(training_counts(texts.where("not held_out")), "word-counts")
    known = vocabulary(counts)
    encoded = stored(encode_documents(texts, known).withColumn("row", F.monotonically_increasing_id()), "encoded")

    training = encoded.where("not held_out")
    model = fitted(first_model(starting_sample(training), known.classes), training)

    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .withColumn("word", F.col("word").cast("string"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("log_rare"), F.count("n").alias("n_rare"))
    )
    shared = docs.sparkSession.sparkContext.broadcast(fields_of(model))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = Model(*shared.value)
        for batch in batches:
            if len(batch):
                found = log_likelihoods(model, [np.frombuffer(data, np.uint16) for data in batch["classes"]])
                yield batch.drop(columns="classes").assign(log_classes=found)

    fields = "doc_id long, held_out boolean, n_tokens long, n_frequent long, log_counts double, log_shared double, row long"
    scored = encoded.select(*[f.split()[0] for f in fields.split(", ")], "classes").mapInPandas(score, f"{fields}, log_classes double")
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(known.tokens + SMOOTHING * (known.distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("log_classes") + F.col("log_shared") + log_rare).alias("score"),
    )
