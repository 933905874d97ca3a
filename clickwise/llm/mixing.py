"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the wanted total by its weight, at most a given
number of times its own size.  Within a source every document has the same
expected number of copies; running sums of these, shifted by one random
offset, cross an integer once for each copy that the mix takes.  Documents are
lined up by size, so a source's taken words stay close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import spare_names
from clickwise.operators.dense import dense_index


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by ``weights``, none above ``most`` times its size; the excess is shared again by weight."""
    targets = [0.0] * len(sizes)
    free = {i for i, size in enumerate(sizes) if size > 0}
    left = float(total)
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def mix_sources(
    docs: DataFrame,
    size: Column,
    order: Sequence[str],
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    factor: float = 1.5,
    most: float = 2,
    seed: int = 42,
) -> tuple[DataFrame, str, str, str, str]:
    """``docs`` with its size, its source's size and target, and the copies that the mix takes.

    Sources in code-point order, null last, take ``weights`` in turn.  ``order``
    names columns that break ties among documents of a size; rows equal in all
    of them are interchangeable.  Returns the DataFrame and the names of the
    four added columns.  Documents of size zero are taken like others of their source.
    An empty table gives an empty result.  Sources are few: one row each reaches the driver.
    """
    spark = docs.sparkSession
    words, all_words, target, copies, place, start, name = spare_names(
        docs, "size", "source_size", "target", "copies", "place", "source_start", "source_name"
    )
    placed = dense_index(
        docs.withColumn(words, size.cast("long")),
        [F.col(source).asc_nulls_last(), F.col(words), F.xxhash64(F.lit(seed), *order), *[F.col(c) for c in order]],
        name=place,
    )
    sums = (
        placed.groupBy(F.col(source).alias("source"))
        .agg(F.sum(words).alias("words"), F.min(place).alias("start"))
        .sort("start")
        .collect()
    )
    sizes = [r["words"] for r in sums]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sums))], factor * sum(sizes), most)
    plan = spark.createDataFrame(
        [(r["source"], r["words"], t, r["start"]) for r, t in zip(sums, targets, strict=True)],
        f"`{name}` string, `{all_words}` long, `{target}` double, `{start}` long",
    )
    joined = placed.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col(name)), "left").drop(name)
    rate = F.when(F.col(all_words) > 0, F.col(target) / F.col(all_words)).otherwise(0.0)
    # A multiple of 2**-20 keeps sums with whole rates exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col(source)), F.lit(1 << 20)) / (1 << 20)
    rank = F.col(place) - F.col(start)
    crossed = F.floor(offset + rate * (rank + 1)) - F.floor(offset + rate * rank)
    out = joined.withColumn(copies, F.least(crossed, F.ceil(F.lit(most))).cast("int")).drop(place, start)
    return out, words, all_words, target, copies


def take_mix(docs: DataFrame, size: Column, order: Sequence[str], **options) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    mixed, *_, copies = mix_sources(docs, size, order, **options)
    (copy,) = spare_names(mixed, "copy")
    taken = mixed.where(F.col(copies) > 0)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)
