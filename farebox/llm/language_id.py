"""Tell the language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes, with the counts
of what followed them.  A byte is predicted from the longest known context;
where the context never saw it, an escape leads to the next shorter one, with
the bytes that the longer one knows left out.  The probabilities of all bytes
after a context add up to 1, so a text has an exact code length in bits under
every language.  The shortest wins.  The counts are frozen after training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored

LONGEST_CONTEXT = 4
# Trees are grown from about this many stretches of so many characters, shared equally between the languages.
STRETCHES = 8192
STRETCH = 512
# Bytes that are looked up together.
PIECE = 1 << 20

UNKNOWN = "und"
SPACE = 32
MODEL = "language string, grams binary, code binary, contexts binary, escapes binary"


def letters(text: Column) -> Column:
    """The text in lower case, with one space for each run of anything but letters and marks."""
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{M}]+", " ")))


def padded(texts: list[bytes]) -> np.ndarray:
    """Texts in a row, each after as many spaces as the longest context has bytes."""
    return np.frombuffer(b"".join(b" " * LONGEST_CONTEXT + t for t in texts), np.uint8)


def windows(data: np.ndarray, length: int) -> np.ndarray:
    """Number of the `length` bytes that end at each position from the end of the first context on."""
    out = np.zeros(len(data) - LONGEST_CONTEXT, np.int64)
    for back in range(length - 1, -1, -1):
        out = out << 8 | data[LONGEST_CONTEXT - back : len(data) - back]
    return out


def tagged(numbers: np.ndarray, length: int) -> np.ndarray:
    """Numbers of byte strings, made different from those of other lengths."""
    return numbers | 1 << 8 * length


def found_at(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in the sorted keys, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def context_tree(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Byte strings with the code length of their last byte, and contexts with what an escape from them costs, in bits."""
    data = padded(texts)
    inside = windows(data, 2) != SPACE << 8 | SPACE  # two spaces only stand between texts
    grams, code, contexts, escapes = [], [], [], []
    shorter, likely = np.arange(256), np.full(256, 1 / 256)
    for length in range(1, LONGEST_CONTEXT + 2):
        numbers, counts = np.unique(windows(data, length)[inside], return_counts=True)
        context, first = np.unique(numbers >> 8, return_index=True)
        of = np.repeat(np.arange(len(context)), np.diff([*first, len(numbers)]))
        total = np.add.reduceat(counts, first) + np.diff([*first, len(numbers)])
        escape = np.diff([*first, len(numbers)]) / total
        below = likely[np.searchsorted(shorter, numbers & (1 << 8 * max(1, length - 1)) - 1)]
        # What the shorter context says of the bytes that this one lacks, raised so that all of them share the escape.
        left = 1 - np.add.reduceat(below, first)
        full = left < 1e-9
        chance = counts / np.where(full, total - total * escape, total)[of]
        grams.append(tagged(numbers, length))
        code.append(-np.log2(chance))
        contexts.append(tagged(context, length - 1))
        escapes.append(-np.log2(np.where(full, 1e-9, escape / np.where(full, 1, left))))
        shorter, likely = numbers, chance
    return tuple(np.concatenate(part) for part in (grams, code, contexts, escapes))


def code_lengths(numbers: np.ndarray, tree: tuple[np.ndarray, ...]) -> np.ndarray:
    """Bits that the last byte of each longest window takes after the bytes before it."""
    grams, code, contexts, escapes = tree
    bits, open_ = np.zeros(len(numbers)), np.arange(len(numbers))
    for length in range(LONGEST_CONTEXT + 1, 0, -1):
        ends = numbers[open_] & (1 << 8 * length) - 1
        at, there = found_at(grams, tagged(ends, length))
        bits[open_[there]] += code[at[there]]
        open_, ends = open_[~there], ends[~there]
        at, there = found_at(contexts, tagged(ends >> 8, length - 1))
        bits[open_[there]] += escapes[at[there]]
    bits[open_] += 8
    return bits


def text_bits(texts: list[bytes], trees: list[tuple[np.ndarray, ...]]) -> np.ndarray:
    """Code length of every text (row) under every tree (column).  Texts are looked up in pieces of bounded size."""
    bits = np.zeros((len(texts), len(trees)))
    held: list[tuple[int, bytes, int]] = []
    size = 0

    def add_up() -> None:
        numbers, of = np.unique(windows(padded([piece for _, piece, _ in held]), LONGEST_CONTEXT + 1), return_inverse=True)
        ends = np.cumsum([len(piece) + LONGEST_CONTEXT for _, piece, _ in held])
        for k, tree in enumerate(trees):
            sums = np.concatenate([[0], code_lengths(numbers, tree)[of].cumsum()])
            for (text, piece, known), end in zip(held, ends - LONGEST_CONTEXT):
                bits[text, k] += sums[end] - sums[end - len(piece) + known]
        held.clear()

    for text, whole in enumerate(texts):
        for start in range(0, len(whole), PIECE):
            known = min(start, LONGEST_CONTEXT)  # bytes of the piece before, as context
            held.append((text, whole[start - known : start + PIECE], known))
            size += len(held[-1][1])
            if size >= PIECE:
                add_up()
                size = 0
    if held:
        add_up()
    return bits


def language_trees(docs: DataFrame) -> list[tuple[str, tuple[np.ndarray, ...]]]:
    """A context tree for each language of `docs`, from a sample whose size does not depend on theirs."""
    parts = F.ceil(F.char_length("text") / STRETCH)
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = stored(known.groupBy("lang").agg(F.sum(parts).alias("parts")), "language-sizes")
    share = STRETCHES / max(1, sizes.count())
    wanted = sizes.select(F.col("lang").alias("_lang"), (F.lit(share) / F.col("parts") * (1 << 30)).alias("_chance"))
    draw = lambda part: F.pmod(F.xxhash64("doc_id", part), F.lit(1 << 30))
    drawn = F.filter(F.sequence(F.lit(0), parts.cast("int") - 1), lambda part: draw(part) < F.col("_chance"))
    chosen = known.where("text <> ''").join(wanted, F.col("lang") == F.col("_lang")).select("lang", "text", F.explode(drawn).alias("part"))
    stretches = chosen.select("lang", letters(F.substring("text", F.col("part") * STRETCH + 1, F.lit(STRETCH))).alias("text"))

    def grow(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        tree = context_tree(sorted(text.encode() for text in rows["text"]))
        return pd.DataFrame([[key[0], *[part.tobytes() for part in tree]]], columns=["language", "grams", "code", "contexts", "escapes"])

    grown = stretches.where("text <> ''").groupBy("lang").applyInPandas(grow, MODEL).orderBy("language").collect()
    kinds = ("i8", "f8", "i8", "f8")
    return [(row[0], tuple(np.frombuffer(part, kind) for part, kind in zip(row[1:], kinds))) for row in grown]


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, lang_pred, score and the bits per byte that the text takes in that language.

    `docs` has doc_id, text and lang.  Only documents that are not held out
    teach, and only through text and lang; predictions see nothing but texts.
    `score` is the probability of the language if all learned ones are equally
    likely beforehand.  Equal code lengths go to the first language by name.

    A text that is null or has no letter is `und` with a score of 0, and so is
    every text if nothing could be learned.  Documents without lang teach
    nothing.  Rows with equal doc_id are predicted each for itself; other
    columns are ignored.  The trees reach every task: about 8,192 stretches of
    512 characters in all, however large the corpus.
    """
    marked = docs.select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    trees = docs.sparkSession.sparkContext.broadcast(language_trees(marked.where("not held_out")))
    kind = marked.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([name for name, _ in trees.value] or [UNKNOWN], dtype=object)
        for batch in batches:
            texts = [text.encode() for text in batch.column("letters").to_pylist()]
            length = np.array([len(text) for text in texts], dtype="i8")
            bits = text_bits(texts, [tree for _, tree in trees.value]) if trees.value else np.zeros((len(texts), 1))
            first = bits.argmin(axis=1)
            least = bits.min(axis=1, initial=np.inf)
            known = (length > 0) & bool(trees.value)
            score = np.where(known, 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1), 0)
            columns = [
                batch.column("doc_id"),
                batch.column("held_out"),
                pa.array(np.where(known, names[first], UNKNOWN), pa.string()),
                pa.array(score, pa.float64()),
                pa.array(np.where(known, least / np.maximum(length, 1), 0), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "held_out", "lang_pred", "score", "bits_per_byte"])

    texts = marked.select("doc_id", "held_out", letters(F.col("text")).alias("letters"))
    return texts.mapInArrow(predict, f"doc_id {kind}, held_out boolean, lang_pred string, score double, bits_per_byte double")
