"""Near-duplicate texts: SimHash fingerprints linked through vantage-point trees.

Distinct fingerprints are partitioned by Hamming distance.  Two fingerprints
that differ in at most ``max_bits`` bits differ in at most half as many in one
of their 32-bit halves, so one tree is built over each half with that smaller
radius.  A tree node holds a vantage point and the median distance to it.  By
the triangle inequality a pair within the radius can only be parted where one
side lies just outside the median; such boundary fingerprints also go to the
inner child, and so every close pair meets in some shard.  Inside a shard the
same rule splits further, and small sets are compared exactly over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components
from clickwise.llm.text import spare_names
from clickwise.session import fresh_dir, materialize

BITS = 64
HALF = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
#: Fingerprints wanted in one shard, and tree sizes to choose from (levels).
SHARD_ROWS = 8192
MIN_LEVELS, MAX_LEVELS = 6, 14
#: Fingerprints sampled for each shard when the tree is built.
SAMPLE_PER_SHARD = 16
#: Sets up to this size are compared directly; larger shards are dealt in blocks of this many rows.
DIRECT, BLOCK = 1024, 1 << 16


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the text's word shingles, repeats counted; zero for a text without words."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    whole = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    stops = ends[min(shingle, len(words)) - 1 :] - 1
    counts = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 15):
        pairs = zip(starts[at : min(n, at + (1 << 15))].tolist(), stops[at : at + (1 << 15)].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(whole[a:b], seed) for a, b in pairs], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str = "text", shingle: int = 3) -> DataFrame:
    """``key`` and ``fp`` (the fingerprint's bits as a signed long) for every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["key", "fp"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(hashed, f"key {kind}, fp long")


@dataclass(frozen=True)
class VantageTree:
    """Vantage points and median distances of a complete binary tree, in heap order, over one half."""

    half: int
    levels: int
    points: np.ndarray
    medians: np.ndarray

    @staticmethod
    def build(half: int, sample: np.ndarray, levels: int) -> VantageTree:
        sample = part(sample, half)
        points = np.zeros(1 << levels, np.uint64)
        medians = np.full(1 << levels, 16, np.int64)
        rows = {1: sample}
        for node in range(1, 1 << levels):
            own = rows.pop(node, sample)
            own = own if len(own) else sample
            points[node] = own[len(own) // 2] if len(own) else 0
            far = np.bitwise_count(own ^ points[node]).astype(np.int64)
            medians[node] = np.median(far) if len(own) else 16
            if 2 * node < 1 << levels:
                rows[2 * node], rows[2 * node + 1] = own[far <= medians[node]], own[far > medians[node]]
        return VantageTree(half, levels, points, medians)

    def shards(self, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and the shards they go to; rows near a boundary go to several."""
        rows, nodes, halves = np.arange(len(fps)), np.ones(len(fps), np.int64), part(fps, self.half)
        for _ in range(self.levels):
            far = np.bitwise_count(halves[rows] ^ self.points[nodes])
            inner, outer = far <= self.medians[nodes] + radius, far > self.medians[nodes]
            rows = np.concatenate((rows[inner], rows[outer]))
            nodes = np.concatenate((2 * nodes[inner], 2 * nodes[outer] + 1))
        return rows, nodes - (1 << self.levels) + (self.half << self.levels)


def part(fps: np.ndarray, half: int) -> np.ndarray:
    return fps >> HALF if half else fps & LOW


def forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``n`` nodes joined by links ``a``-``b``: the smallest node of each one's component."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        open_ = ra != rb
        if not open_.any():
            break
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        low = np.minimum(ra, rb)
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def close_links(fps: np.ndarray, half: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints within ``max_bits`` of each other whose ``half`` is close too."""
    radius, halves = max_bits // 2, part(fps, half)
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(rows: np.ndarray) -> None:
        if len(rows) > DIRECT:
            far = np.bitwise_count(halves[rows] ^ halves[rows[len(rows) // 2]]).astype(np.int64)
            median = int(np.median(far))
            inner, outer = rows[far <= median + radius], rows[far > median]
            if max(len(inner), len(outer)) < 0.9 * len(rows):
                search(inner)
                search(outer)
                return
        for i in range(0, len(rows), DIRECT):
            for j in range(i, len(rows), DIRECT):
                join(rows[i : i + DIRECT], rows[j : j + DIRECT])

    def join(left: np.ndarray, right: np.ndarray) -> None:
        a, b = np.nonzero(np.bitwise_count(fps[left][:, None] ^ fps[right][None, :]) <= max_bits)
        if len(a) > len(left) or left[0] != right[0]:
            root = forest(len(left) + len(right), a, b + len(left))
            both = np.concatenate((left, right))
            linked = np.flatnonzero(root != np.arange(len(root)))
            found.append((both[linked], both[root[linked]]))

    search(np.arange(len(fps)))
    if not found:
        return np.array([], np.int64), np.array([], np.int64)
    root = forest(len(fps), *(np.concatenate(x) for x in zip(*found, strict=True)))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def link_fingerprints(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` values of close fingerprints ``fp``.

    The links join exactly the fingerprints that a comparison of all pairs would
    join, but a group gives at most one link for each member and shard.  ``nodes``
    must be a written table of distinct fingerprints.  The trees are built from a
    sample of about ``SAMPLE_PER_SHARD`` rows for each shard; a shard larger than
    ``BLOCK`` is dealt out as pairs of blocks.
    """
    count = nodes.count()
    levels = min(MAX_LEVELS, max(MIN_LEVELS, int(np.ceil(np.log2(max(1, count) / SHARD_ROWS)))))
    step = max(1, count // (SAMPLE_PER_SHARD << levels))
    sample = nodes.where(F.pmod(F.xxhash64("fp"), F.lit(step)) == 0).select("fp").collect()
    points = np.sort(np.array([r.fp for r in sample], np.int64)).view(np.uint64)
    trees = [VantageTree.build(half, points, levels) for half in (0, 1)]
    radius = max_bits // 2

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy().view(np.uint64)
            for tree in trees:
                rows, shards = tree.shards(fps, radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards), *(c.take(pa.array(rows)) for c in batch.columns)], ["shard", "fp", "node"]
                )

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("fp")
        fps = group["fp"].to_numpy().view(np.uint64)
        ids = group["node"].to_numpy()
        half = int(group["shard"][0].as_py() >> levels) if len(fps) else 0
        a, b = close_links(fps, half, max_bits)
        return pa.table({"a": ids[a], "b": ids[b]})

    dealt = nodes.select("fp", "node").mapInArrow(deal, "shard long, fp long, node long")
    sizes = dealt.groupBy("shard").count().where(F.col("count") > BLOCK).collect()
    blocks = F.lit(1)
    for r in sizes:
        blocks = F.when(F.col("shard") == r["shard"], F.lit(-(-r["count"] // BLOCK) + 1)).otherwise(blocks)
    # Any two blocks of a large shard meet in one task.
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    pairs = (
        dealt.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("shard", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp", "node")
    )
    return pairs.groupBy("shard", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str, text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``key``, ``fp`` and ``component`` (the smallest reachable ``key``) for every row of ``docs``.

    ``key`` is a whole number.  Null and empty texts have fingerprint zero and are
    linked like any other; copies share a fingerprint and are compared once.  Rows
    with a null ``key`` link nothing and have a null component.
    """
    spark = docs.sparkSession

    def save(df: DataFrame, label: str) -> DataFrame:
        return materialize(df, fresh_dir(spark, label))

    marked = save(fingerprints(docs, key, text, shingle), "fingerprints")
    nodes = save(
        marked.where("key is not null").groupBy("fp").agg(F.min("key").cast("long").alias("node")), "fingerprint-nodes"
    )
    linked = connected_components(link_fingerprints(nodes, max_bits))
    groups = save(
        nodes.join(linked, "node", "left").select("fp", F.coalesce("component", "node").alias("component")), "groups"
    )
    return marked.join(groups, "fp", "left").select(
        F.col("key").alias(key), "fp", F.when(F.col("key").isNotNull(), F.col("component")).alias("component")
    )


def keep_first_of_each_group(docs: DataFrame, key: str, **options) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, columns unchanged.

    It is the one with the smallest ``key``; a null ``key`` comes after all others.
    """
    row, component = spare_names(docs, "row", "component")
    # Written once, so that every row keeps its number.
    numbered = materialize(docs.withColumn(row, F.monotonically_increasing_id()), fresh_dir(docs.sparkSession, "numbered"))
    groups = near_duplicates(numbered, row, **options).select(row, F.col("component").alias(component))
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col(row).alias("row"))
    first = numbered.select(row, key).join(groups, row).groupBy(component).agg(F.min(order).alias("first"))
    others = groups.join(first.select(F.col("first.row").alias(row)), row, "left_anti").select(row)
    return numbered.join(others, row, "left_anti").select(*docs.columns)
