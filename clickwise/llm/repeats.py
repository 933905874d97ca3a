"""Removal of passages that repeat earlier documents, by suffix arrays.

A passage is a string of ``length`` bytes that also starts in a document with a
smaller id.  Every such string is assigned to the substring with the smallest
hash inside it, so equal strings get equal anchors wherever they stand, and
neighbouring strings share one.  An anchor with all bytes of its strings is a
context.  Where a context occurs again unchanged, all but its first document
repeat it.  Contexts that share only their anchor are sorted in shards: a suffix
array built by induced sorting puts equal strings next to each other, and the
permuted common prefixes tell where they are equal for ``length`` bytes.

The edges of a passage found all over the corpus give its anchors a context for
each document.  Such crowded anchors are counted first, and each of their strings
becomes a context with an anchor of its own, so that no shard grows with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.dense import dense_index
from clickwise.session import fresh_dir, materialize

ANCHOR = 16
#: Bytes of text looked at together (each takes about a hundred bytes of working memory,
#: which is fastest when it fits the processor's cache), and contexts sorted together.
CHUNK, SHARD_CONTEXTS = 1 << 17, 1 << 14
#: Bytes of text whose contexts a task holds at once.
HELD = 1 << 24
#: Contexts from which an anchor is crowded.
CROWDED = 1 << 12
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ x >> np.uint64(33)


def find_contexts(text: np.ndarray, doc_ends: np.ndarray, length: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, first byte and number of strings of each context in some joined texts.

    Every string of a ``crowded`` anchor is a context by itself, with its own anchor hash.
    """
    n = len(text)
    if n < length:
        return (np.array([], np.uint64),) * 2 + (np.array([], np.int64),) * 2
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_MIX[text] * _powers(_BASE, n), out=sums[1:])
    undo = _powers(pow(_BASE, -1, 1 << 64), n)

    def hashed(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _scramble((sums[stop] - sums[start]) * undo[start])

    places = np.arange(n - ANCHOR + 1)
    grams = hashed(places, places + ANCHOR)
    least, width, want = grams & ~_PLACE | places.astype(np.uint64), 1, length - ANCHOR + 1
    while 2 * width <= want:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < want:
        least = np.minimum(least[: len(least) - want + width], least[want - width :])
    doc = np.repeat(np.arange(len(doc_ends)), np.diff(doc_ends, prepend=0))
    starts = np.flatnonzero(np.arange(len(least)) + length <= doc_ends[doc[: len(least)]])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1))))[: len(starts)]
    counts = np.diff(np.append(first, len(starts)))
    begin, keys = starts[first], grams[anchor[first]]
    alone = np.isin(keys, crowded)
    parts = np.where(alone, counts, 1)
    begin = np.repeat(begin - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
    keys, counts, alone = np.repeat(keys, parts), np.repeat(counts // parts, parts), np.repeat(alone, parts)
    context = hashed(begin, begin + counts - 1 + length)
    return np.where(alone, _scramble(keys ^ context), keys), context, begin, counts


def _settled(length: int, crowded: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[list[np.ndarray]]]:
    """Reads batches of documents into columns ``anchor``, ``context``, ``doc_id``, ``start``, ``n``, ``repeated``.

    Where a context occurs several times in a batch, or in ``HELD`` bytes of a larger one,
    the later documents are settled here; they get an anchor of their own, so that a context
    found all over the corpus doesn't gather in one task.
    """

    def settle(rows: list[np.ndarray]) -> list[np.ndarray]:
        anchor, context, doc, start, n = rows
        order = np.argsort(context)
        anchor, context, doc, start, n = (c[order] for c in (anchor, context, doc, start, n))
        heads = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])))[: len(doc)])
        first = np.minimum.reduceat(doc, heads) if len(doc) else doc
        repeated = doc > np.repeat(first, np.diff(np.append(heads, len(doc))))
        anchor = np.where(repeated, _scramble(anchor ^ doc.astype(np.uint64) * np.uint64(_BASE)), anchor)
        return [anchor.view(np.int64), context.view(np.int64), doc, start.astype(np.int32), n.astype(np.int32), repeated]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            ids, found, at, held = batch.column(0).to_numpy(), [], 0, 0
            sizes = np.array([b.as_buffer().size for b in batch.column(1)], np.int64)
            while at < len(ids):
                stop = at + max(1, int(np.searchsorted(np.cumsum(sizes[at:]), CHUNK, side="right")))
                bodies = [b.as_buffer() for b in batch.column(1).slice(at, stop - at)]
                # A text longer than a chunk is read in overlapping parts.
                whole = np.frombuffer(b"".join(bodies), np.uint8)
                ends = np.cumsum(sizes[at:stop])
                step = CHUNK if stop - at == 1 else max(1, len(whole))
                for part in range(0, max(1, len(whole)), step):
                    own = whole[part : part + step + length - 1]
                    a, c, begin, n = find_contexts(own, ends if len(ends) > 1 else np.array([len(own)]), length, crowded)
                    doc = np.searchsorted(ends, begin + part, side="right")
                    found.append([a, c, ids[at + doc], begin + part - (ends - sizes[at:stop])[doc], n])
                    held += min(step, len(whole) - part)
                    if held >= HELD:
                        yield settle([np.concatenate(c) for c in zip(*found, strict=True)])
                        found, held = [], 0
                at = stop
            if found:
                yield settle([np.concatenate(c) for c in zip(*found, strict=True)])

    return run


def crowded_anchors(docs: DataFrame, length: int) -> np.ndarray:
    """Anchors with more than ``CROWDED`` contexts, in order.

    Those that an anchor has alone in their batch are not counted, which keeps
    nearly all anchors out of the shuffle and misses one for each batch at most.
    """
    settled = _settled(length, np.array([], np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchor, *_, repeated in settled(batches):
            found, n = np.unique(anchor[~repeated], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[n > 1]), pa.array(n[n > 1])], ["anchor", "n"])

    counts = docs.select("doc_id", "body").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > CROWDED).select("anchor").toArrow()
    return np.sort(found["anchor"].to_numpy().view(np.uint64))


def contexts(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """All contexts of ``docs`` (``doc_id``, ``body`` as bytes): ``anchor``, ``context``, ``doc_id``, ``start``, ``n``, ``repeated``."""
    settled = _settled(length, crowded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in settled(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "doc_id", "start", "n", "repeated"])

    schema = "anchor long, context long, doc_id long, start int, n int, repeated boolean"
    return docs.select("doc_id", "body").mapInArrow(run, schema)


def induce(codes: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The suffix array of ``codes`` that follows from its sorted leftmost-smaller suffixes.

    ``smaller`` marks suffixes below their right neighbour.  Buckets are passed in
    order, first up for the larger suffixes and then down for the smaller ones; each
    suffix in a bucket places the one that starts a character before it.
    """
    top = int(codes.max()) + 1
    seeds_of = _by_code(seeds, codes[seeds], top)

    def spread(rows: np.ndarray, kind: bool, waiting: list[list[np.ndarray]], code: int) -> np.ndarray:
        """Hand the left neighbours of ``rows`` to their buckets; returns those that stay in this one."""
        left = rows[rows > 0] - 1
        left = left[smaller[left] == kind]
        own = codes[left]
        left, own = (left[own <= code], own[own <= code]) if kind else (left[own >= code], own[own >= code])
        here = own == code
        if not here.all():
            far, own = left[~here], own[~here]
            order = np.argsort(own, kind="stable")
            far, own = far[order], own[order]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            for part in np.split(far, cuts):
                waiting[codes[part[0]]].append(part)
        return left[here]

    def passed(code: int, kind: bool, waiting: list[list[np.ndarray]]) -> np.ndarray:
        parts, rows = [], np.concatenate([*waiting[code], np.array([], np.int64)])
        while len(rows):
            parts.append(rows)
            rows = spread(rows, kind, waiting, code)
        return np.concatenate([*parts, np.array([], np.int64)])

    waiting: list[list[np.ndarray]] = [[] for _ in range(top)]
    larger = []
    for code in range(top):
        larger.append(passed(code, False, waiting))
        spread(seeds_of[code], False, waiting, code)
    waiting, out = [[] for _ in range(top)], []
    waiting[0].append(np.array([len(codes) - 1]))  # the last character has no neighbour to place it
    for code in reversed(range(top)):
        down = passed(code, True, waiting)
        spread(larger[code][::-1], True, waiting, code)
        out += [down[::-1], larger[code]]
    return np.concatenate(out[::-1])


def _by_code(rows: np.ndarray, own: np.ndarray, top: int) -> list[np.ndarray]:
    order = np.argsort(own, kind="stable")
    return np.split(rows[order], np.searchsorted(own[order], np.arange(1, top)))


def suffix_array(codes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``codes`` sorted by their first ``depth`` characters or more.

    The last character must be the smallest and occur once.
    """
    n = len(codes)
    change = np.append(np.flatnonzero(codes[1:] != codes[:-1]), n - 1)
    run = np.repeat(change, np.diff(change, prepend=-1))  # where each one's run of equal characters ends
    smaller = np.append(codes[:-1] < codes[1:], True)[run]
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(starts):
        return induce(codes, smaller, starts)
    # Substrings from one leftmost-smaller character to the next, sorted by a first pass and named.
    order = induce(codes, smaller, starts)
    first = np.zeros(n, bool)
    first[starts] = True
    ordered = order[first[order]]
    size = np.append(np.diff(starts), 0) + 1
    number = np.zeros(n, np.int64)
    number[starts] = np.arange(len(starts))
    a, b = ordered[:-1], ordered[1:]
    same = size[number[a]] == size[number[b]]
    for i in range(int(size.max(initial=0))):
        rows = np.flatnonzero(same & (size[number[a]] > i))
        if not len(rows):
            break
        same[rows] = codes[a[rows] + i] == codes[b[rows] + i]
    names = np.zeros(len(starts), np.int64)
    names[number[ordered]] = np.cumsum(np.concatenate(([1], ~same)))
    # The string of names is sorted in turn, each time by twice as many names, until all
    # differ or cover the depth (a name covers one character more than the next one at least).
    covered = 1
    while covered < depth and names.max() < len(names):
        keys = names << 32
        keys[:-covered] |= names[covered:]
        _, names = np.unique(keys, return_inverse=True)
        names, covered = names + 1, 2 * covered
    return induce(codes, smaller, starts[np.argsort(names, kind="stable")])


def repeated_starts(bodies: list[bytes], docs: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``bodies`` (body number, offset) whose ``length`` bytes also start in a smaller document's body."""
    sizes = np.array([len(b) for b in bodies], np.int64)
    text = np.frombuffer(b"\0".join(bodies) + b"\0" * 8, np.uint8)
    n = int(sizes.sum()) + len(bodies)
    body = np.repeat(np.arange(len(bodies)), sizes + 1)
    offset = np.arange(n) - np.repeat(np.cumsum(sizes + 1) - sizes - 1, sizes + 1)
    codes = text[:n].astype(np.int64) + 2
    codes[offset == sizes[body]] = 1
    codes[-1] = 0
    order = suffix_array(codes, length)
    order = order[offset[order] + length <= sizes[body[order]]]
    # Permuted common prefixes: in text order, compare each suffix with the one sorted before it.
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    for at in [*range(0, length - 7, 8), length - 8]:
        places = places[words[places + at] == words[before[places] + at]]
    equal = np.zeros(n, bool)
    equal[places] = True
    heads = np.flatnonzero(~equal[order])
    if not len(order):
        return order, order
    least = np.minimum.reduceat(docs[body[order]], heads)
    found = np.sort(order[docs[body[order]] > np.repeat(least, np.diff(np.append(heads, len(order))))])
    return body[found], offset[found]


def repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``start``, ``n``: every string that starts at one of the ``n`` bytes from ``start`` is repeated.

    ``docs`` has unique ``doc_id`` and ``body`` (bytes).
    """
    spark = docs.sparkSession
    by_anchor, by_context = Window.partitionBy("anchor"), Window.partitionBy("anchor", "context")
    shared = (
        contexts(docs, length, crowded_anchors(docs, length))
        .withColumn("first", F.min("doc_id").over(by_context))
        .withColumn("others", F.min("context").over(by_anchor) != F.max("context").over(by_anchor))
        .withColumn("repeated", F.col("repeated") | (F.col("doc_id") > F.col("first")))
        .where("repeated or others")
        .select("anchor", "doc_id", "start", "n", "repeated")
    )
    shared = materialize(shared, fresh_dir(spark, "contexts"))
    open_ = shared.where("not repeated")
    shards = open_.count() // SHARD_CONTEXTS + 1
    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("wanted"))
    cut = (
        docs.join(wanted, "doc_id")
        .select("doc_id", "body", F.explode("wanted").alias("w"))
        .select(
            F.pmod("w.anchor", F.lit(shards)).alias("shard"),
            "doc_id",
            "w.start",
            F.expr(f"substring(body, w.start + 1, w.n + {length - 1})").alias("body"),
        )
    )

    def compare(shard: pa.Table) -> pa.Table:
        ids, start = shard["doc_id"].to_numpy(), shard["start"].to_numpy()
        body, offset = repeated_starts(shard["body"].to_pylist(), ids, length)
        new = np.flatnonzero(np.concatenate(([True], (body[1:] != body[:-1]) | (offset[1:] != offset[:-1] + 1)))[: len(body)])
        counts = np.diff(np.append(new, len(body)))
        own = body[new]
        return pa.table({"doc_id": ids[own], "start": (start[own] + offset[new]).astype(np.int32), "n": counts.astype(np.int32)})

    found = cut.groupBy("shard").applyInArrow(compare, "doc_id long, start int, n int")
    return found.union(shared.where("repeated").select("doc_id", "start", "n"))


def remove_repeats(docs: DataFrame, key: str, text: str = "text", length: int = 50) -> DataFrame:
    """For every row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    ``key`` holds whole numbers.  Texts are taken as UTF-8 bytes, null as empty.
    A null ``key`` takes no part and loses nothing; texts shorter than ``length`` lose nothing.
    Rows with equal keys follow each other by a hash of their text, as documents of their own.
    """
    bodies = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"))
    bodies = bodies.withColumn("key", F.col("doc_id"))
    known = bodies.where("doc_id is not null")
    if not known.groupBy("doc_id").count().where("count > 1").isEmpty():
        known = dense_index(known.withColumn("hash", F.xxhash64("body")), ["key", "hash"], "place")
        known = materialize(known.select(F.col("place").alias("doc_id"), "body", "key"), fresh_dir(docs.sparkSession, "numbered-texts"))
        bodies = known.union(bodies.where("doc_id is null"))
    runs = repeated_passages(known.select("doc_id", "body"), length)
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    joined = bodies.join(runs, "doc_id", "left").select(
        "key", "body", F.col("runs.start").alias("starts"), F.col("runs.n").alias("counts")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, starts, counts in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                edge = np.zeros(len(body) + 1, np.int64)
                if starts:
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, np.array(starts) + counts + (length - 1), -1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                kept = np.frombuffer(body, np.uint8)[~gone].tobytes() if starts else body
                rows.append((len(body), int(gone.sum()), spans, kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(),) * 3 + (pa.binary(),), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    out = joined.mapInArrow(cut, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("key", key)
