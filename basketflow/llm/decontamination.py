"""Benchmark decontamination: short test items found inside documents of any length.

Containment of an item's word shingles in a document says whether the item is
in there, however long the document is.  Items are partitioned by size.  Each
has a MinHash sketch: its shingles with the lowest hashes, as many as its size
class may lack at the least containment, and one more.  A document that
contains enough of the item has at least one of them, so no leak is missed.
What the sketches find is verified by counting the item's shingles themselves.

Items are searched in blocks of bounded size, which are sent to all tasks, so
the documents are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.shingles import split_words, text_slices, windows, word_hashes

# Text of the items searched in one pass: their words and shingles take about 30 times as much memory.
ITEM_BYTES = 8 << 20
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def plain_word(word: str) -> str:
    """The word in lower case without punctuation and symbols."""
    return re.sub(r"[\W_]+", "", word).lower()


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of items and documents alike, between white space of any kind.

    In scripts without spaces between words, each character counts as a word.
    """
    unspaced = pc.fill_null(pc.match_substring_regex(texts, UNSPACED), False)
    if pc.any(unspaced).as_py():
        texts = pc.if_else(unspaced, pc.replace_substring_regex(texts, f"({UNSPACED})", r" \1 "), texts)
    return split_words(texts, pc.utf8_split_whitespace)


def _plain_words(words: pa.Array) -> list[str]:
    return [w for w in map(plain_word, words.to_pylist()) if w]


def _shingles(words: list[str], length: int) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}


class ItemIndex:
    """Sketches of some items, and their shingles for the verification.

    An item of fewer than ``width`` words has all of them as its one shingle,
    so there are sketches for each length of shingles.
    """

    def __init__(self, items: list[tuple[int, str]], width: int, containment: float):
        self.containment = containment
        self.items: list[tuple[int, int, set[tuple[str, ...]]]] = []
        sketches: dict[int, list[tuple[int, int]]] = {}
        for number, text in items:
            words = _plain_words(_split(pa.array([text]))[0])
            if not words:
                continue
            length = min(width, len(words))
            distinct = np.unique(windows(word_hashes(pa.array(words)), length))
            class_size = 1 << (len(distinct) - 1).bit_length()  # the largest item of the size class
            spare = int(class_size * (1 - containment) + 1e-9)
            sketches.setdefault(length, []).extend((int(h), len(self.items)) for h in distinct[: spare + 1])
            self.items.append((number, length, _shingles(words, length)))
        self.sketches: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, sketch in sketches.items():
            sketch.sort()
            self.sketches[length] = np.array([h for h, _ in sketch], np.uint64), np.array([i for _, i in sketch], np.int64)

    @classmethod
    def of(cls, parts: dict) -> ItemIndex:
        """An index from the attributes of another: these are plain data that any process can load."""
        index = cls.__new__(cls)
        vars(index).update(parts)
        return index

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Position of the text, number of the item, containment."""
        words, counts = _split(texts)
        ends = np.cumsum(counts)
        hashes = word_hashes(words, plain_word)
        owner = np.repeat(np.arange(len(counts)), counts)[hashes != 0]
        hashes = hashes[hashes != 0]
        candidates: dict[int, set[int]] = {}
        for length, (known, items) in self.sketches.items():
            runs = windows(hashes, length)
            found = np.searchsorted(known, runs)
            found[found == len(known)] = 0
            hit = np.flatnonzero(known[found] == runs)
            hit = hit[owner[hit] == owner[hit + length - 1]]
            for at in np.unique(owner[hit]).tolist():
                own = np.unique(runs[hit[owner[hit] == at]])
                spans = zip(np.searchsorted(known, own), np.searchsorted(known, own, "right"))
                candidates.setdefault(at, set()).update(int(i) for a, b in spans for i in items[a:b])
        for at, numbers in sorted(candidates.items()):
            text = _plain_words(words[ends[at] - counts[at] : ends[at]])
            shingles = {n: _shingles(text, n) for n in {self.items[i][1] for i in numbers}}
            for number, length, item in (self.items[i] for i in sorted(numbers)):
                share = len(item & shingles[length]) / len(item)
                if share >= self.containment:
                    yield at, number, share


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Columns ``id_col``, ``item_id_col``, ``containment``: documents with the items they contain.

    A pair is returned if the document has at least ``containment`` of the
    item's shingles.  An item of fewer than ``shingle_words`` words must be in
    there as a whole.  Case, punctuation and symbols are ignored.  Null texts
    and items without words match nothing.  Repeated documents and items are
    matched one by one.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    wanted = items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    wanted = wanted.where("text is not null")
    size = wanted.agg(F.sum(F.octet_length("text").cast("long") + 64)).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BYTES))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = [(r["item"], r["text"]) for r in wanted.where(part == block).orderBy("item", "text").collect()]
        shared = spark.sparkContext.broadcast(vars(ItemIndex(rows, shingle_words, containment)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex.of(shared.value)
            for batch in text_slices(batches, "text"):
                hits = list(index.search(batch["text"]))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].take(pa.array([h[0] for h in hits], pa.int64())),
                        pa.array([h[1] for h in hits], pa.int64()),
                        pa.array([h[2] for h in hits], pa.float64()),
                    ],
                    names=["id", "item", "share"],
                )

        found.append(docs.mapInArrow(search, "id long, item long, share double"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("id").alias(id_col), F.col("item").alias(item_id_col), F.col("share").alias("containment")
    )
