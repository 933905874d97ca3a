import random
import re
import sys
from pathlib import Path

import numpy as np
import pytest
import xxhash

sys.path.insert(0, str(Path(__file__).parent))

from clickwise.llm import simhash
from clickwise.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(fps, max_bits=3):
    """Smallest key reachable by comparing all pairs."""
    label = dict.fromkeys(fps)
    for start in sorted(fps):
        todo = [start] if label[start] is None else []
        while todo:
            k = todo.pop()
            if label[k] is None:
                label[k] = start
                todo += [o for o in fps if label[o] is None and (fps[k] ^ fps[o]).bit_count() <= max_bits]
    return label


@pytest.mark.parametrize("block", [1 << 16, 300])
def test_shards_miss_no_link(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    monkeypatch.setattr(simhash, "DIRECT", 64)
    rng = np.random.default_rng(5)
    fps = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    fps[:1500] = fps[0] ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64))
    for i in range(1500, 2200):
        fps[i + 700] = fps[i] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3, dtype=np.uint64))
    fps = np.unique(fps)
    nodes = spark.createDataFrame([(int(f), i) for i, f in enumerate(fps.view(np.int64))], "fp long, node long")
    found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(nodes)).collect()}
    want = plain_groups({i: int(f) for i, f in enumerate(fps)})
    linked = {k for k, g in want.items() if g != k} | {g for k, g in want.items() if g != k}
    assert found == {k: want[k] for k in linked}


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 260)] + [(500, 500)]
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 200 for i in range(200, 260)}
    assert connected_components(links.limit(0)).count() == 0
