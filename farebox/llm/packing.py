"""Pack documents into sequences of limited length by best fit over a length histogram.

Tokenizing gives every piece a length of at most the sequence length, so the
whole corpus is described by one count per length.  Best fit runs over those
counts on the driver: many equal pieces go into many equal bins in one step.
The outcome is a list of slots, "pieces number a to b of length n lie in bins
from c on", and each piece finds its slot by its rank among pieces of its
length.
"""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import ranked_in_groups, stored

MAX_TOKENS = 2048
SEPARATOR_ID = 0
# Words whose ids a task remembers; the memory starts anew when it is full.
REMEMBERED_WORDS = 500_000


# Latin letters whose lower case is one letter and whose composed form is their own, then marks.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ž]+)([.,!?;:|#*$%&]*)")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from 256 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return {b: chr(b if b in own else next(free)) for b in range(256)}


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit bytes, worked out when first asked for.

    Most words are letters with marks behind.  The tokenizer splits such a word
    there, so both parts go straight to its merge rules and are remembered
    singly, which spares its slower normalising steps.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}
        self.letters = byte_letters()

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            plain = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            ids = np.array([t.id for t in self.merge(plain)], "<u4").tobytes()
            if len(self.parts) >= REMEMBERED_WORDS:
                self.parts.clear()
            self.parts[text] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if plain := PLAIN_WORD.fullmatch(word):
            ids = self.part(plain[1].lower()) + (self.part(plain[2]) if plain[2] else b"")
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


def token_bytes(text: str, ids: WordIds) -> bytes:
    """Ids of a text.  The tokenizer drops white space and never joins across it, so words can be looked up singly."""
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    return b"".join(map(ids.__getitem__, text.split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Tokenize documents, end each with the separator and cut the long ones into pieces.

    Columns doc_id, piece, start, length, ids_crc32.  A null text counts as empty: one piece with the separator.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()  # travels with the tasks, so executors need no copy of the file

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer

        ids = WordIds(Tokenizer.from_str(model))
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = token_bytes(text or "", ids) + end
                for piece, at in enumerate(range(0, len(data), 4 * max_tokens)):
                    part = data[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: Mapping[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over counts of lengths.

    Returns slots (length, first_rank, last_rank, sequence_id, per_sequence, offset): pieces of that
    length ranked first_rank to last_rank fill the sequences from sequence_id on, per_sequence in each, from offset on.
    """
    slots = []
    open_bins: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of bins (first id, how many)
    frees: list[int] = []  # the keys of open_bins, sorted
    next_bin = 0

    def leave(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in open_bins:
                open_bins[free] = []
                bisect.insort(frees, free)
            open_bins[free].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(frees, length)
            if at < len(frees):
                free = frees[at]
                first, many = open_bins[free].pop()
                if not open_bins[free]:
                    del open_bins[free], frees[at]
            else:
                free, first, many = max_tokens, next_bin, -(-left // (max_tokens // length))
                next_bin += many
            each = free // length
            full = min(many, left // each)
            if full:
                slots.append((length, rank, rank + full * each - 1, first, each, max_tokens - free))
                leave(free - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < many and left:  # fewer pieces are left than the next bin can take
                slots.append((length, rank, rank + left - 1, first + full, each, max_tokens - free))
                leave(free - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(free, first + full, many - full)
    return slots


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece of a document with its sequence and its place there.

    Only documents longer than a sequence are cut.  Null and empty texts are
    packed as their separator; repeated rows are packed each; an empty table
    gives no rows.  `tokenizer_file` defaults to word_bpe_49k.json in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, tokenizer_file, max_tokens), "pieces")
    ranked = ranked_in_groups(pieces, "length", ["doc_id", "piece"], "_rank")
    # One count per length: at most max_tokens rows.
    counts = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(counts, max_tokens), "_length long, _first long, _last long, _sequence long, _each long, _offset long"
    )
    place = F.col("_rank") - F.col("_first")
    return ranked.join(
        slots, (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last"))
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset"),
    )
