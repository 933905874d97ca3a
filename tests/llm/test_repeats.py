import random
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

sys.path.insert(0, str(Path(__file__).parent))

from clickwise.llm import repeats


def plain_removal(docs, length):
    """Bytes kept, removed and runs of each document, by a dictionary of all strings."""
    bodies = {k: (t or "").encode() for k, t in docs}
    first = {}
    for k in sorted(bodies):
        for i in range(len(bodies[k]) - length + 1):
            first.setdefault(bodies[k][i : i + length], k)
    out = {}
    for k, body in bodies.items():
        gone = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if first[body[i : i + length]] < k:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out[k] = (len(body), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept)
    return out


def test_memory_does_not_grow_with_a_batch():
    rng = np.random.default_rng(5)
    # Made-up texts of random letters, 48 MB in one batch.
    bodies = [rng.integers(97, 123, 1 << 19, dtype=np.uint8).tobytes() for _ in range(96)]
    batch = pa.record_batch([pa.array(range(96), pa.int64()), pa.array(bodies, pa.binary())], ["doc_id", "body"])
    tracemalloc.start()
    found = sum(len(columns[0]) for columns in repeats._settled(50, np.array([], np.uint64))(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > sum(map(len, bodies)) / 36 and peak < 250e6


def test_suffix_array_sorts_every_suffix():
    rng = np.random.default_rng(3)
    for alphabet in (1, 2, 4, 200):
        codes = np.append(rng.integers(1, alphabet + 1, 700), 0)
        want = sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
        assert repeats.suffix_array(codes, len(codes)).tolist() == want
