"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

The join treats small and large sets differently. Two similar small sets share a subset
of a known size, so each small set enumerates its subsets of the sizes that can matter
and equal subsets meet. For large sets the subsets are too many. A large set instead
deals its shingles into groups by hash, so many that similar sets agree on a whole group;
these groups are what the first inverted index lists. With a few more groups than two
similar sets can differ in, that is certain. Larger sets need fewer: differences fall on
some groups twice and spare others. The fuller the groups, the fewer sets meet that only
quote the same passage. The boundary between small and large is where enumerating a set's
subsets starts to cost more than its groups and a later comparison.

Sets that meet form families. Within a family an inverted index from shingle to sets is
scanned to count the exact overlap of every pair; a family too large for one task is
compared in pieces, each pair of pieces on its own. Linked sets are then joined into
connected components. Documents with equal sets are one class throughout, so thousands
of copies cost as much as one, and only classes with a possible partner are read again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.hashing import lower_ascii, mix, small_batches, text_bytes, window_hashes, word_hashes, word_spans
from lodestar.operators.graph import connected_components
from lodestar.operators.joins import materialize

SHINGLE_WORDS = 5
PERCENT = 80
COMPARISON_COST = 16  # rows that a later exact comparison of a large set is worth
PIECE_SHINGLES = 1 << 19  # shingles that one task holds of each piece of a family
_SPARE_GROUPS = 3
_BAND_RATIO = 1.5
_MISSED = 1e-9  # chance that two large sets just similar enough agree on no group that counts
_FULLEST = 12


def shingle_set(data: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles; a shorter text is one shingle."""
    data = lower_ascii(data)
    words = word_hashes(data, *word_spans(data))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words


def _most_missing(size: int, percent: int) -> int:
    """How many of its elements a set can lack in a similar set that is no larger."""
    return size - -(-size * percent // 100)


def _most_different(total: int, percent: int) -> int:
    """Largest symmetric difference of two similar sets with ``total`` elements together."""
    return total * (100 - percent) // (100 + percent)


@lru_cache
def largest_small_set(percent: int) -> int:
    """The boundary: the largest size whose subsets cost less than its groups and a comparison."""
    size = 1
    while sum(math.comb(size + 1, t) for t in range(_most_missing(size + 1, percent) + 1)) \
            <= _most_different(2 * (size + 1), percent) + _SPARE_GROUPS + COMPARISON_COST:
        size += 1
    return size


def _subset_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    total, out = elements.sum(), []
    for missing in range(_most_missing(len(elements), percent) + 1):
        left_out = np.array([elements[list(c)].sum() for c in combinations(range(len(elements)), missing)], np.uint64)
        out.append(mix(total - left_out + np.uint64(len(elements) - missing)))
    return np.concatenate(out)


@lru_cache
def _deal(largest: int, percent: int) -> tuple[int, int]:
    """How many groups the sets of a band are dealt into, and from how many shingles on a group counts.

    Takes the fullest groups, and the fewest of them, for which a miss is as rare as ``_MISSED``. Where none
    are, there are more groups than differences and even empty ones count.
    """
    certain = _most_different(2 * largest, percent) + _SPARE_GROUPS
    groups = np.arange(1, certain, dtype=float)
    for least in range(_FULLEST, 1, -1):
        rare = np.ones(len(groups), bool)
        for total in (2 * largest, int(largest / _BAND_RATIO * (1 + percent / 100))):  # the band's extreme pairs
            different = _most_different(total, percent)
            shared = (total - different) / 2 / groups  # shingles a group, Poisson distributed
            too_few = sum(np.exp(-shared) * shared ** k / math.factorial(k) for k in range(least))
            agrees = np.exp(-different / groups) * (1 - too_few)
            rare &= groups * np.log1p(-agrees) <= math.log(_MISSED)
        if rare.any():
            return int(groups[rare][0]), least
    return certain, 0


def _group_keys(elements: np.ndarray, largest: int, percent: int) -> np.ndarray:
    """One key per group of shingles, comparable between sets of at most ``largest`` elements."""
    groups, least = _deal(largest, percent)
    group = (elements >> np.uint64(20)) % np.uint64(groups)
    order = np.argsort(group)
    held, first, count = np.unique(group[order], return_index=True, return_counts=True)
    sums = np.add.reduceat(elements[order], first)
    if least:
        held, sums = held[count >= least], sums[count >= least]
    elif groups - len(held) >= _SPARE_GROUPS:  # similar sets might agree on nothing but empty groups
        empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), held)
        held, sums = np.append(held, empty), np.append(sums, np.zeros(len(empty), np.uint64))
    return mix(sums + mix(held + np.uint64(largest << 24)))


def next_band(largest: int) -> int:
    """Large sets are compared in bands of sizes; this is the largest size of the following band."""
    return int(largest * _BAND_RATIO) + 1


def candidate_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two similar sets have one in common."""
    size, small = len(shingles), largest_small_set(percent)
    elements, out = mix(shingles), []
    if 0 < size <= small:
        out.append(_subset_keys(elements, percent))
    if size * 100 >= (small + 1) * percent:
        largest = next_band(small)
        while largest < size:
            largest = next_band(largest)
        out.append(_group_keys(elements, largest, percent))
        if size * 100 >= (largest + 1) * percent:  # similar sets can be in the band above
            out.append(_group_keys(elements, next_band(largest), percent))
    return np.unique(np.concatenate(out)) if out else np.empty(0, np.uint64)


def _describe(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in small_batches(batches):
            n, set_key, keys = [], [], []
            for data in text_bytes(rows["text"]):
                shingles = shingle_set(data, size)
                n.append(len(shingles))
                set_key.append(mix(mix(shingles).sum(keepdims=True)).view(np.int64)[0] if len(shingles) else None)
                keys.append(candidate_keys(shingles, percent).view(np.int64))
            yield pa.record_batch([rows["doc_id"], rows["text_key"], pa.array(n, pa.int64()),
                                   pa.array(set_key, pa.int64()),
                                   pa.array(keys, pa.list_(pa.int64()))],
                                  ["doc_id", "text_key", "n_shingles", "set_key", "keys"])
    return run


def _overlaps(size: int, percent: int):
    """Links between the sets of one piece, or between two pieces, of a family."""
    def run(group: pa.Table) -> pa.Table:
        rows = {r["set_key"]: r for r in group.select(["set_key", "piece", "one", "two"]).to_pylist()}
        texts = dict(zip(group["set_key"].to_pylist(), range(len(group))))
        where = np.array([texts[k] for k in rows])
        data = list(text_bytes(group["text"].combine_chunks()))
        sets = [shingle_set(data[i], size) for i in where]
        piece = np.array([r["piece"] for r in rows.values()])
        within = group["one"][0].as_py() == group["two"][0].as_py()

        sizes = np.array([len(s) for s in sets])
        ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
        owners = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(ids, kind="stable")]
        ends = np.cumsum(np.bincount(ids))
        starts = ends - np.diff(ends, prepend=0)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        n_links = np.zeros(len(sets), np.int64)
        links = [np.empty((2, 0), np.int64)]
        for i in range(len(sets)):
            mine = ids[bounds[i]:bounds[i + 1]]
            mine = mine[ends[mine] - starts[mine] > 1]
            if not len(mine):
                continue
            common = np.bincount(np.concatenate([owners[starts[e]:ends[e]] for e in mine]), minlength=len(sets))
            linked = 100 * common >= percent * (sizes + sizes[i] - common)
            linked &= (np.arange(len(sets)) != i) if within else (piece != piece[i])
            n_links[i] = linked.sum()
            before = np.flatnonzero(linked[:i])
            links.append(np.stack([np.full(len(before), i), before]))
        root = np.arange(len(sets))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for a, b in np.concatenate(links, axis=1).T.tolist():
            root[find(a)] = find(b)
        keys = np.array(list(rows), np.int64)
        return pa.table({"a": keys, "b": keys[[find(i) for i in range(len(sets))]], "n_links": n_links})
    return run


def link_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups documents that a chain of similar pairs connects.

    Two documents link when ``100 * shared shingles >= percent * all their shingles``, exactly.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group), ``n_links``
    (differing sets that its set links to), ``group_key`` (equal within a group, also where ids are
    missing or repeated; null without words) and ``text_key`` (``xxhash64`` of the text).

    Case of A-Z does not count. A null text or one without words links with nothing. Rows without
    an id take part and only get a null component if no linked row has one. Repeated rows are kept.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.xxhash64("text").alias("text_key"))
    described = materialize(rows.mapInArrow(
        _describe(size, percent), "doc_id bigint, text_key bigint, n_shingles bigint, set_key bigint, keys array<bigint>"), "shingle_sets")
    classes = (described.where(F.col("set_key").isNotNull()).groupBy("set_key")
               .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least_id"),
                    F.first("n_shingles").alias("n")))
    classes = materialize(classes, "shingle_classes")

    # Each key's least set stands for the sets that hold it.
    held = described.select("set_key", F.explode("keys").alias("key"))
    shared = held.groupBy("key").agg(F.min("set_key").alias("b"),
                                     F.max("set_key").alias("most")).where("b < most").drop("most")
    met = held.join(materialize(shared, "shared_keys"), "key").where("set_key <> b").select(F.col("set_key").alias("a"),
        "b").distinct()
    met = materialize(met, "possible_links")
    sets = met.select(F.col("a").alias("id")).union(met.select("b")).distinct()
    families = materialize(connected_components(sets, met)
                           .select(F.col("id").alias("set_key"), F.col("component").alias("family"))
                           .join(classes, "set_key"), "shingle_families")

    pieces = families.groupBy("family").agg(F.ceil(F.sum("n") / PIECE_SHINGLES).alias("pieces")).where("pieces > 1")
    piece = F.pmod(F.xxhash64("set_key"), F.coalesce("pieces", F.lit(1))).cast("int")
    members = families.join(materialize(pieces, "large_families"), "family", "left").select(
        "set_key", "family", piece.alias("piece"), F.coalesce("pieces", F.lit(1)).cast("int").alias("pieces"),
        F.col("first.doc_id").alias("first_id"), F.col("first.text_key").alias("text_key"))
    texts = (rows.join(members, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .select("set_key", "family", "piece", F.least("piece", "other").alias("one"),
                     F.greatest("piece", "other").alias("two"), "text"))
    links = materialize(texts.groupBy("family", "one", "two")
                        .applyInArrow(_overlaps(size, percent), "a bigint, b bigint, n_links bigint"), "similar_sets")

    joined = connected_components(links.select(F.col("a").alias("id")), links.select("a", "b")).select(
        F.col("id").alias("set_key"), "component")
    joined = joined.join(links.groupBy(F.col("a").alias("set_key")).agg(F.sum("n_links").alias("n_links")), "set_key")
    joined = materialize(joined.join(classes.select("set_key", "least_id"), "set_key"), "similar_components")
    least = joined.groupBy("component").agg(F.min("least_id").alias("component_id"))
    labels = joined.join(materialize(least, "component_ids"), "component").select(
        "set_key", "component", "component_id", "n_links")
    # A set without links still joins the documents that share it.
    labels = classes.select("set_key", "least_id").join(labels, "set_key", "left").select(
        "set_key", F.coalesce("component", "set_key").alias("group_key"),
        F.coalesce("component_id", "least_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return (described.select("doc_id", "text_key", "n_shingles", "set_key")
            .join(materialize(labels, "set_labels"), "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "group_key", "text_key"))
