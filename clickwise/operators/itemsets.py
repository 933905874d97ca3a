"""Sets of items that many baskets hold together."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sets counted together; each takes a bit for every basket of a batch.
SETS_AT_ONCE = 1 << 10


def count_sets(baskets: DataFrame, sets: np.ndarray) -> np.ndarray:
    """How many rows of ``baskets`` have all bits of each of ``sets``, a row of bit numbers each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sets), np.int64)
        for batch in batches:
            words = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            holders = np.packbits(np.unpackbits(words.view(np.uint8), axis=1, bitorder="little").T, axis=1)
            for at in range(0, len(sets), SETS_AT_ONCE):
                some = sets[at : at + SETS_AT_ONCE]
                common = holders[some[:, 0]]
                for item in some.T[1:]:
                    common &= holders[item]
                total[at : at + SETS_AT_ONCE] += np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["place", "n"])

    found = baskets.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(sets), np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def common_sets(baskets: DataFrame, least: int) -> dict[tuple[int, ...], int]:
    """Sets of bits that at least ``least`` rows have in common, with their number of rows.

    ``baskets`` has bigint columns only, each with 64 bits, and is read once for each size
    of set.  A set is counted if all its parts are common.  Only counts reach the driver;
    how many there are depends on the share of rows asked for, not on the number of rows.
    """
    sets = [(i,) for i in range(64 * len(baskets.columns))]
    found: dict[tuple[int, ...], int] = {}
    while sets:
        counts = count_sets(baskets, np.array(sets))
        common = {s: int(n) for s, n in zip(sets, counts, strict=True) if n >= least}
        found |= common
        sets = [
            (*start, a, b)
            for start, same in groupby(common, key=lambda s: s[:-1])
            for a, b in combinations([s[-1] for s in same], 2)
            if all(part in common for part in combinations((*start, a, b), len(start) + 1))
        ]
    return found
