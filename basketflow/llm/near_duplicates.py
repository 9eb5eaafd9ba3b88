"""Groups of near-duplicate documents: an exact Jaccard join on word shingles with multi-match prefixes.

Two shingle sets with enough in common share at least m of the first
``size - overlap + m`` elements of each, under any common order.  A longer
prefix thus lets more shared elements be asked for before a pair is verified.
The join uses this twice:

1. Over all documents, with the order of the hashes: a document of which too
   few prefix elements occur anywhere else has no partner and leaves.
2. Among the rest, with rare shingles first.  Documents that share a prefix
   element form a family.  Inside a family each document lengthens its prefix
   for as long as the postings it must read cost less than the candidates
   this is expected to save, then counts matches and verifies what is left
   with the full sets.

Only links that connect two groups are kept, so that a family of n copies
gives fewer than n links.  Large families are compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.shingles import mix, shingle_sets, text_slices
from basketflow.llm.storage import Workspace, release_memory, small_side

# In hash order, one more match is asked for with each so many elements of a set.
# Half of the prefix must then occur elsewhere, which passages in common do not reach.
EXTRA = 6
# Shingles compared in one task: 8 MB of hashes, and about ten times as much to compare them.
BLOCK_SHINGLES = 1_000_000
# Reading so many postings takes as long as verifying one candidate.
CANDIDATE_COST = 300
# Hashes below are the lower half.
HALF = np.uint64(1 << 63)
EXTRA_MATCHES = (0, 1, 2, 4, 8, 16, 32)


def _overlap(size, num: int, den: int):
    """The fewest elements that a set shares with any set linked to it."""
    return (size * num + den - 1) // den


def _set_key(s: np.ndarray) -> int:
    """One 64-bit key per set, the same for equal sets."""
    both = np.array([s.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(s)) if len(s) else 0], np.uint64)
    return int(mix(both[:1] * np.uint64(3) + mix(both[1:] + np.uint64(len(s))))[0].view(np.int64))


def _sketches(width: int, num: int, den: int):
    """Per document its set's size, key and prefix in hash order, with some more matches asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            prefixes = [s[: len(s) - _overlap(len(s), num, den) + 1 + len(s) // EXTRA].view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) for s in sets], pa.int64()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["id", "size", "key", "prefix"],
            )

    return run


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (element, key, shared) of the prefixes.

    An element that repeats within the batch gives one row without a key; its
    documents get a row of their own with the number of such elements.  So a
    very frequent element gives one row for each batch.
    """
    for batch in batches:
        flat = batch["prefix"].flatten().to_numpy()
        keys = batch["key"].to_numpy()
        owner = np.repeat(np.arange(len(keys)), batch["prefix"].value_lengths().to_numpy())
        element, inverse, count = np.unique(flat, return_inverse=True, return_counts=True)
        repeated = count[inverse] > 1
        shared = np.bincount(owner[repeated], minlength=len(keys))
        some = shared > 0
        n_once, n_many, n_own = int((~repeated).sum()), int((count > 1).sum()), int(some.sum())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([flat[~repeated], element[count > 1], keys[some]])),
                pa.concat_arrays(
                    [pa.array(keys[owner[~repeated]]), pa.nulls(n_many, pa.int64()), pa.array(keys[some])]
                ),
                pa.array(np.concatenate([np.zeros(n_once + n_many, np.int64), shared[some]])),
            ],
            names=["element", "key", "shared"],
        )


def _with_partner_evidence(sketches: DataFrame, num: int, den: int) -> DataFrame:
    """Keys of the sets with enough prefix elements that occur in another document."""
    rows = sketches.where("size > 0").select("key", "prefix")
    rows = rows.mapInArrow(_postings, "element long, key long, shared long")
    elsewhere = F.count(F.lit(1)).over(Window.partitionBy("element")) > 1
    matches = (
        rows.withColumn("n", F.when(F.col("shared") > 0, F.col("shared")).when(elsewhere, 1))
        .where("key is not null and n is not null")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    sets = sketches.groupBy("key").agg(F.first("size").alias("size"), F.min("id").alias("id"))
    # The smallest partner of a set has as many elements as they must share, and a shorter prefix.
    needed = F.expr(f"1 + (size * {num} + {den - 1}) div {den} div {EXTRA}")
    return sets.join(matches, "key").where(F.col("n") >= needed).select("key", "id")


def _full_sets(width: int, num: int, den: int):
    """Each set with its key, once for each task.

    Elements are ordered with the lower half of the hashes first, so most
    prefixes lie in that half.  ``ranked`` counts the elements to rank by
    frequency for the prefix and ``extra`` how many of them it does not take.
    A set with too few in the lower half ranks and takes all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in text_slices(batches, "text"):
            found = {_set_key(s): s for s in shingle_sets(batch["text"], width)}
            new = {key: s for key, s in found.items() if key not in done}
            done.update(new)
            sizes = np.array([len(s) for s in new.values()], np.int64)
            low = np.array([np.searchsorted(s, HALF) for s in new.values()], np.int64)
            prefix = sizes - _overlap(sizes, num, den) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(list(new), pa.int64()),
                    pa.array([s.view(np.int64) for s in new.values()], pa.list_(pa.int64())),
                    pa.array(np.where(low >= prefix, low, sizes).astype(np.int32)),
                    pa.array(np.maximum(low - prefix, 0).astype(np.int32)),
                ],
                names=["key", "elements", "ranked", "extra"],
            )

    return run


def _families(sets: DataFrame, work: Workspace) -> DataFrame:
    """Columns ``node``, ``root``: sets connected by shared elements of their rare-first prefixes."""
    rows = sets.select("key", "extra", F.explode(F.slice("elements", 1, F.col("ranked"))).alias("element"))
    often = rows.groupBy("element").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = rows.join(often, "element").groupBy("key", "extra").agg(
        F.sort_array(F.collect_set(F.struct("n", "element"))).alias("shared")
    )
    # Elements of one set only come first; what is left of the prefix falls on shared ones.
    left = F.size("shared") - F.col("extra")
    prefix = shared.withColumn("left", left).where("left > 0").select(
        "key", F.explode(F.slice("shared", 1, F.col("left"))).alias("s")
    )
    prefix = work.store(prefix.select("key", F.col("s.element").alias("element")), "rare-first")
    hubs = prefix.groupBy("element").agg(F.min("key").alias("hub"))
    edges = prefix.join(hubs, "element").select(F.col("key").alias("a"), F.col("hub").alias("b")).distinct()
    return connected_components(edges, work, "families")


def _blocks(sets: DataFrame, families: DataFrame, work: Workspace) -> DataFrame:
    """Put small families together and deal large ones into pairs of blocks, by number of shingles.

    The dealing looks at sizes only; the sets themselves are joined to its result.
    """
    sizes = sets.groupBy("key").agg(F.max(F.size("elements")).alias("size"))
    rows = sizes.join(families.select(F.col("node").alias("key"), F.col("root").alias("family")), "key")
    rows = work.store(rows, "members")
    weight = rows.groupBy("family").agg(F.sum("size").alias("weight"))
    total = weight.agg(F.sum("weight")).first()[0] or 0
    packs = max(1, -(-2 * total // BLOCK_SHINGLES))
    parts = F.ceil(F.col("weight") * 2 / F.lit(BLOCK_SHINGLES)).cast("int")
    rows = rows.join(weight.select("family", parts.alias("parts")), "family")
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    alone = F.col("parts") == 1
    dealt = rows.select(
        "key",
        F.when(alone, F.pmod(F.xxhash64("family"), F.lit(packs))).otherwise(F.col("family")).alias("family"),
        F.when(alone, -1).otherwise(F.least("own", "other")).alias("i"),
        F.when(alone, -1).otherwise(F.greatest("own", "other")).alias("j"),
    )
    return sets.select("key", "elements").join(small_side(work.store(dealt, "dealt")), "key")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of several ranges, one after the other."""
    shift = np.repeat(starts - np.cumsum(counts) + counts, counts)
    return shift + np.arange(len(shift))


def link_sets(sets: list[np.ndarray], num: int, den: int) -> list[tuple[int, int]]:
    """Links that span the groups of sets with ``den * |a and b| >= num * |a or b|``.

    ``sets`` are arrays of distinct values.  Returns index pairs: a forest
    with the same connected components as all links.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2 or not sizes.sum():
        return []
    _, code, df = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    posting = owner[np.argsort(code, kind="stable")]
    start = np.cumsum(df) - df
    first = np.cumsum(sizes) - sizes
    group = np.arange(len(sets))
    links = []
    # Sets of frequent elements are the centres of their groups: they link most at once.
    central = np.bincount(owner, df[code], len(sets)) / np.maximum(sizes, 1)
    for x in np.argsort(-central, kind="stable").tolist():
        own = code[first[x] : first[x] + sizes[x]]
        own = own[np.lexsort((own, df[own]))]
        size = int(sizes[x])
        spare = size - _overlap(size, num, den)
        cost = np.cumsum(df[own])
        extra = min(
            (m for m in EXTRA_MATCHES if spare + m < size),
            key=lambda m: cost[spare + m] + CANDIDATE_COST * (cost[spare + m] - spare - m - 1) / (1 + m),
            default=None,
        )
        if extra is None:
            continue
        # At most ``spare`` elements are missing in a partner, so it has the others of the prefix.
        prefix = own[: spare + 1 + extra]
        hits = np.bincount(posting[_ranges(start[prefix], df[prefix])], minlength=len(sets))
        near = (hits > extra) & (group != group[x])
        near &= (sizes * den >= size * num) & (size * den >= sizes * num)
        candidates = np.flatnonzero(near)
        if not len(candidates):
            continue
        both = np.bincount(posting[_ranges(start[own], df[own])], minlength=len(sets))[candidates]
        for y in candidates[den * both >= num * (size + sizes[candidates] - both)].tolist():
            if group[y] != group[x]:
                links.append((x, y))
                group[group == group[y]] = group[x]
    return links


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: tuple[int, int] = (80, 100),
) -> DataFrame:
    """Columns ``id_col``, ``n_shingles``, ``component_id``: one row per document.

    Two documents are linked if the Jaccard similarity of their shingle sets
    is at least ``similarity`` (a fraction).  ``component_id`` is the smallest
    id that links lead to, the document's own included.  Texts that are null
    or have no words are linked with nothing.  Rows without an id are
    returned with a null component and link nothing.  Repeated rows are
    repeated in the result.  Other columns are not read.
    """
    num, den = similarity
    work = Workspace(documents.sparkSession)
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = work.store(
        docs.mapInArrow(_sketches(shingle_words, num, den), "id long, size long, key long, prefix array<long>"),
        "sketches",
    )
    paired = work.store(_with_partner_evidence(sketches.where("id is not null"), num, den), "paired")
    sketches = work.store(sketches.select("id", "size", "key"), "keys")
    work.drop("sketches")
    known = sketches.where("id is not null")

    texts = docs.join(small_side(paired.select("id")), "id", "left_semi").select("text")
    columns = "key long, elements array<long>, ranked int, extra int"
    sets = work.store(texts.mapInArrow(_full_sets(shingle_words, num, den), columns), "sets")
    families = _families(sets, work)

    def compare(group: pa.Table) -> pa.Table:
        keys = group["key"].to_numpy()
        column = group["elements"].combine_chunks()
        values, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
        links = link_sets(np.split(values, ends[:-1]), num, den)
        pairs = keys[np.array(links, np.int64).reshape(-1, 2)]
        release_memory()
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    links = _blocks(sets, families, work).groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")
    groups = work.store(connected_components(links, work, "links"), "groups")

    smallest = known.groupBy("key").agg(F.min("id").alias("first"))
    named = groups.join(smallest, groups["node"] == smallest["key"]).select("node", "root", "first")
    roots = named.groupBy("root").agg(F.min("first").alias("linked"))
    linked = groups.join(roots, "root").select(F.col("node").alias("key"), "linked")
    classes = work.store(
        smallest.join(linked, "key", "left").select("key", F.coalesce("linked", "first").alias("component")), "classes"
    )
    out = sketches.select("id", "size", "key").join(classes, "key", "left")
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents without those whose group has a smaller id; ``groups`` as found for them.

    Rows that repeat an id with an equal text are one document and stay once.
    Rows without an id stay.
    """
    later = groups.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    again = small_side(groups.groupBy(id_col).count().where(f"count > 1 and {id_col} is not null").select(id_col))
    kept = documents.join(small_side(later), id_col, "left_anti").select(documents.columns)
    once = kept.join(again, id_col, "left_semi").select(documents.columns).dropDuplicates()
    return kept.join(again, id_col, "left_anti").select(documents.columns).unionByName(once)
