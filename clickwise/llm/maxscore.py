"""Exact top-k search by inner product with MaxScore.

A dimension is a term and holds a posting for every vector with a value there.
Rows are dealt into shards.  In each shard a query's terms are sorted by the
most that they can add to a score; terms that together can't lift a vector to
the query's current k-th best score are non-essential.  Only essential postings
are traversed, the others are probed for vectors that can still compete, and
the shards' best rows are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a shard, queries dealt to it at once, and rows that share one set of postings.
SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 12
POSTING_ROWS = 1 << 11
#: Non-essential terms probed between two looks at which vectors still compete.
PROBE = 8


def dense(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """A matrix of ``width`` columns; shorter vectors end in zeros."""
    flat = vectors.combine_chunks()
    lengths = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), width), np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


class Postings:
    """The rows and values of every term in a block of vectors, with their extremes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.rows = [np.flatnonzero(column) for column in vectors.T]
        self.values = [column[rows] for column, rows in zip(vectors.T, self.rows, strict=True)]
        self.high = vectors.max(axis=0, initial=0)
        self.low = vectors.min(axis=0, initial=0)

    def search(self, query: np.ndarray, least: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that score ``least`` or more (None: of all vectors)."""
        if least is None:
            return self.ids, self.vectors @ query
        most = np.maximum(query * self.high, query * self.low)
        order = np.argsort(most)
        reach = np.cumsum(most[order])
        split = int(np.searchsorted(reach, least))  # terms before it can't reach ``least`` by themselves
        score = np.zeros(len(self.ids), np.int64)
        for term in order[split:]:
            if query[term]:
                score[self.rows[term]] += query[term] * self.values[term]
        rest = int(reach[split - 1]) if split else 0
        rows = np.flatnonzero(score + rest >= least)
        score = score[rows]
        for end in range(split, 0, -PROBE):
            start = max(0, end - PROBE)
            terms = order[start:end]
            score = score + self.vectors[np.ix_(rows, terms)] @ query[terms]
            rest = int(reach[start - 1]) if start else 0
            competing = score + rest >= least
            rows, score = rows[competing], score[competing]
        return self.ids[rows], score


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(ids) > 4 * k:  # leave out what is below the k-th score before sorting
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_shard(shard: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of a shard for each of the queries dealt to it."""
    is_query = shard["is_query"].to_numpy()
    width = int(max((len(v) for v in shard["vector"].to_pylist()), default=0))
    vectors, ids = dense(shard["vector"], width), shard["id"].to_numpy()
    queries, rows = np.flatnonzero(is_query), np.flatnonzero(~is_query)
    blocks = [Postings(ids[r], vectors[r]) for r in np.split(rows, range(POSTING_ROWS, len(rows), POSTING_ROWS))]
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in queries:
        found, scores = np.array([], np.int64), np.array([], np.int64)
        for block in blocks:
            least = int(scores[-1]) if len(scores) == k else None
            more, theirs = block.search(vectors[q], least)
            other = more != ids[q]
            found, scores = np.concatenate((found, more[other])), np.concatenate((scores, theirs[other]))
            top = best(found, scores, k)
            found, scores = found[top], scores[top]
        out.append((np.full(len(found), ids[q]), found, scores))
    columns = [np.concatenate(c) if out else np.array([], np.int64) for c in (zip(*out, strict=True) if out else [()] * 3)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))


def top_k(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` best other rows.

    ``key`` is a whole number and ``vector`` an array of whole numbers, whose inner
    products must fit 64 bits.  Ties go to the smaller id.  Null keys and null
    vectors, or vectors that hold a null, take no part; where a key repeats, its
    smallest vector stands for it.  A shorter vector counts as zero beyond its end.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), is_query.alias("is_query")
    )
    rows = rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    shards, groups = max(1, -(-counts["rows"] // SHARD_ROWS)), max(1, -(-counts["queries"] // QUERY_ROWS))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    # Every row meets every group of queries once, in blocks of bounded size.
    candidates = rows.select(dealt(shards).alias("shard"), every(groups).alias("group"), "id", "vector", F.lit(False).alias("is_query"))
    queries = rows.where("is_query").select(every(shards).alias("shard"), dealt(groups).alias("group"), "id", "vector", "is_query")
    found = (
        candidates.union(queries)
        .groupBy("shard", "group")
        .applyInArrow(lambda t: search_shard(t, k), "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_numbers(vector: Column, factor: int = 64) -> Column:
    """``floor(factor * x)`` of every component, or null where one is null, infinite or not a number."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))
