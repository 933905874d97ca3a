"""Related pages and topics against reference SQL, and odd sets."""

import itertools
import random

import pytest

from clickwise.operators.itemsets import common_sets
from clickwise.operators.similarity import similar_sets
from clickwise.plans import interests
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_similar_pages_match_reference_sql(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    assert_same(interests.pages_with_similar_entities(spark, root), root, interests.PAGES_WITH_SIMILAR_ENTITIES_SQL)


def test_topics_match_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same(interests.topics_read_together(spark, root), root, interests.TOPICS_READ_TOGETHER_SQL)


def test_common_sets_of_random_baskets(spark):
    draw = random.Random(2)
    baskets = [frozenset(draw.choices([0, 1, 5, 62, 63, 64, 70, 127], k=draw.randint(1, 9))) for _ in range(300)]
    signed = [[int.from_bytes(sum(1 << i for i in b).to_bytes(16, "little")[at : at + 8], "little", signed=True) for at in (0, 8)] for b in baskets]
    want = {}
    for size in range(1, 9):
        for s in itertools.combinations([0, 1, 5, 62, 63, 64, 70, 127], size):
            if (n := sum(b.issuperset(s) for b in baskets)) >= 30:
                want[s] = n
    assert max(map(len, want)) > 2
    assert common_sets(spark.createDataFrame(signed, "a long, b long").repartition(3), 30) == want


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_links_between_random_sets(spark, least):
    draw = random.Random(least)
    sets = {k: frozenset(draw.choices("abcdefghij", k=draw.randint(1, 6))) for k in range(120)}
    rows = [(k, m) for k, s in sets.items() for m in s] * 2 + [(None, "a"), (5, None)]
    got = {(r.id, r.similar): r.similarity for r in similar_sets(spark.createDataFrame(rows, "id long, member string"), "id", "member", least).collect()}
    first = {}
    for k, s in sets.items():
        first.setdefault(s, k)
    want = {(first[s], k): 1.0 for k, s in sets.items() if first[s] != k}
    for (s, a), (t, b) in itertools.combinations(first.items(), 2):
        if len(s & t) / len(s | t) >= least - 1e-9:
            want[min(a, b), max(a, b)] = len(s & t) / len(s | t)
    assert got == pytest.approx(want)
