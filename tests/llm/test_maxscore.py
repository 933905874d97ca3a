import random

import pytest
from pyspark.sql import functions as F

from clickwise.llm import maxscore


def plain_top(rows, queries, k):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    return sorted(
        (q, rank, i, s)
        for q in queries
        for rank, (s, i) in enumerate(sorted((-score(rows[q], v), i) for i, v in rows.items() if i != q)[:k], 1)
        for s in [-s]
    )


@pytest.mark.parametrize("sizes", [(1 << 14, 1 << 12, 1 << 11), (100, 7, 30)])
def test_results_match_a_comparison_with_all_rows(spark, monkeypatch, sizes):
    for name, size in zip(("SHARD_ROWS", "QUERY_ROWS", "POSTING_ROWS"), sizes):
        monkeypatch.setattr(maxscore, name, size)
    rng = random.Random(2)
    # Sparse and dense vectors, many ties, and vectors of other lengths.
    rows = {i: [rng.choice([0, 0, 0, 1, -2, 30]) if i % 2 else rng.randint(-9, 9) for _ in range(12)] for i in range(600)}
    rows |= {600: [], 601: [5], 602: [0] * 12, 603: rows[0]}
    odd = [(700, None), (701, [1, None]), (None, [1] * 12)]
    table = spark.createDataFrame([*rows.items(), *odd, (603, rows[0])], "vec_id long, v array<long>").withColumn("id", F.lit(0))
    got = maxscore.top_k(table, "vec_id", "v", F.col("vec_id") % 20 == 0, k=20).collect()
    assert sorted(map(tuple, got)) == plain_top(rows, [i for i in rows if i % 20 == 0], 20)


def test_fewer_rows_than_k_and_none(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-1])], "vec_id long, v array<long>")
    got = maxscore.top_k(table, "vec_id", "v", F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2), (0, 2, 2, -1)]
    assert maxscore.top_k(table.limit(0), "vec_id", "v", F.lit(True)).count() == 0


def test_components_become_whole_numbers(spark):
    rows = [([0.0, -0.01, 1.0],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(maxscore.whole_numbers(F.col("v"))).collect()] == [[0, -1, 64], None, None, None, None, []]
