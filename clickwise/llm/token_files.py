"""Token ids of a corpus in compressed binary files that can be searched.

Texts are encoded in the order of their keys and cut into shards.  Each shard is
one file that holds its ids as a wavelet matrix: one plane of bits per binary
digit, highest first, where each plane stably sorts the ids by its bit before the
next.  Counts of ones before every block of a plane (rank, and select by search)
are enough to read single tokens, count a token or list where it stands, and only
the blocks that this touches are decompressed.

Layout of a file: magic, sizes of the parts, the documents (Arrow, with each key
and the end of its tokens), ones before each block, end of each block, blocks.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAGIC = b"WAVEIDS1"
#: Bits of one plane that are compressed together.
BLOCK_BITS = 1 << 19
#: Tokens in one file, to which the texts encoded together last may add.
SHARD_TOKENS = 1 << 23
#: Bytes of text encoded together, and distinct words and their tokens remembered.
TEXT_BYTES, KNOWN_WORDS, KNOWN_TOKENS = 1 << 22, 1 << 19, 1 << 22
#: Tasks that read files back, at most.
READERS = 10_000
#: A space with no white space beside it.
LONE_SPACE = re.compile(r" (?=\S)(?<=\S )")
SPACE = re.compile(r"\s")


class TokenShard:
    """One shard's token ids and documents."""

    def __init__(self, data: bytes | memoryview) -> None:
        self.data = memoryview(data)
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self.size, self.levels, blocks, listed = np.frombuffer(self.data, "<u8", 4, 8).tolist()
        at = 40 + listed
        self.documents = pa.ipc.open_stream(self.data[40:at]).read_all()
        self.before, ends = np.frombuffer(self.data, "<u8", 2 * self.levels * (blocks + 1), at).astype(np.int64).reshape(2, self.levels, -1)
        self.places = ends + at + 16 * self.levels * (blocks + 1)
        self.zeros = self.size - self.before[:, -1]
        self.block = lru_cache(256)(self._block)

    @staticmethod
    def pack(ids: np.ndarray, documents: pa.Table) -> bytes:
        """The file's content for ``ids`` and the table of their documents."""
        n, levels = len(ids), max(1, int(ids.max(initial=0)).bit_length())
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        blocks = -(-n // BLOCK_BITS)
        before, ends = np.zeros((2, levels, blocks + 1), "<u8")
        parts, written = [], 0
        for level in range(levels):
            ones = (ids >> (levels - 1 - level) & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            ends[level, 0] = written
            for b in range(blocks):
                block = pa.compress(packed[b * BLOCK_BITS // 8 : (b + 1) * BLOCK_BITS // 8].tobytes(), codec="zstd", asbytes=True)
                parts.append(block)
                written += len(block)
                ends[level, b + 1] = written
                before[level, b + 1] = before[level, b] + np.count_nonzero(ones[b * BLOCK_BITS : (b + 1) * BLOCK_BITS])
            ids = np.concatenate((ids[~ones], ids[ones]))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(documents)
        listed = sink.getvalue().to_pybytes()
        head = np.array([n, levels, blocks, len(listed)], "<u8").tobytes()
        return b"".join((MAGIC, head, listed, before.tobytes(), ends.tobytes(), *parts))

    def _block(self, level: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """A block's bits, and the ones before each of them within it."""
        bits = min(BLOCK_BITS, self.size - b * BLOCK_BITS)
        start, end = self.places[level, b : b + 2]
        raw = pa.decompress(self.data[start:end], decompressed_size=-(-bits // 8), codec="zstd", asbytes=True)
        ones = np.unpackbits(np.frombuffer(raw, np.uint8), count=bits, bitorder="little")
        return ones, np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))

    def _ranks(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones of a plane before each place."""
        out = np.empty(len(places), np.int64)
        of = places // BLOCK_BITS
        for b in np.unique(of).tolist():
            own = of == b
            # The plane's end may be the start of a block that isn't there.
            inner = self.block(level, b)[1][places[own] - b * BLOCK_BITS] if b * BLOCK_BITS < self.size else 0
            out[own] = self.before[level, b] + inner
        return out

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """The ids at ``places``."""
        at, out = np.array(places, np.int64), np.zeros(len(places), np.int64)
        if len(at) and not (at.min() >= 0 and at.max() < self.size):
            raise IndexError("no such token")
        for level in range(self.levels):
            rank = self._ranks(level, at)
            one = self._ranks(level, at + 1) > rank
            out = out << 1 | one
            at = np.where(one, self.zeros[level] + rank, at - rank)
        return out

    def _range(self, token: int) -> tuple[int, int]:
        """Where the lowest plane's order holds all of ``token``."""
        bounds = np.array([0, self.size])
        if token < 0 or token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            rank = self._ranks(level, bounds)
            bounds = self.zeros[level] + rank if token >> (self.levels - 1 - level) & 1 else bounds - rank
        return int(bounds[0]), int(bounds[1])

    def count(self, token: int) -> int:
        """How often ``token`` occurs."""
        start, end = self._range(token)
        return end - start

    def positions(self, token: int) -> np.ndarray:
        """All places of ``token`` in ascending order."""
        at = np.arange(*self._range(token))
        for level in range(self.levels - 1, -1, -1):
            one = token >> (self.levels - 1 - level) & 1
            nth = at - self.zeros[level] if one else at
            blocks = np.arange(self.before.shape[1]) * BLOCK_BITS
            before = self.before[level] if one else np.minimum(blocks, self.size) - self.before[level]
            of = np.searchsorted(before, nth, side="right") - 1
            at = np.empty(len(nth), np.int64)
            for b in np.unique(of).tolist():
                own = of == b
                at[own] = np.flatnonzero(self.block(level, b)[0] == one)[nth[own] - before[b]] + b * BLOCK_BITS
        return at

    def all_tokens(self) -> np.ndarray:
        """Every id in order, merged upwards from the lowest plane."""
        out = np.zeros(self.size, np.uint32)
        for level in range(self.levels - 1, -1, -1):
            blocks = [self._block(level, b)[0] for b in range(self.before.shape[1] - 1)]
            ones = np.concatenate(blocks).astype(bool) if blocks else np.zeros(0, bool)
            merged = np.empty_like(out)
            merged[~ones] = out[: self.zeros[level]]
            merged[ones] = out[self.zeros[level] :] | np.uint32(1 << (self.levels - 1 - level))
            out = merged
        return out


class TextEncoder:
    """Encodes whole texts with a tokenizer from the tokenizers library, given as its JSON file's content.

    A tokenizer that splits a text at white space anyway gets every distinct word once,
    with the space before it; any other one gets the whole texts.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        parts = json.loads(tokenizer)
        split = parts.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
            and not (parts.get("normalizer") or parts.get("truncation") or parts.get("padding"))
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts.get("added_tokens", ()))
        )
        # Byte-level tokens write the space before a word as this letter.
        marks = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = np.zeros(max(marks.values(), default=0) + 1, bool)
        self.begins[[i for t, i in marks.items() if t[:1] == "\u0120"]] = True
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.sizes, self.starts = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and sizes of words that follow a space, encoded as one text and parted at the spaces."""
        ids, _ = self._encode(["".join(" " + w for w in words)])
        starts = np.flatnonzero(self.begins[ids])
        return ids, np.diff(starts, append=len(ids))

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has; null counts as empty."""
        if not self.by_word:
            return self._encode([t or "" for t in texts])
        if len(self.index) > KNOWN_WORDS or len(self.ids) > KNOWN_TOKENS:
            self._forget()
        known, rows = len(self.index), []
        for text in texts:
            first, *rest = LONE_SPACE.split(text or "")
            # The first word has no space before it, which its key says with one.
            rows.append(np.array([self.index[" " + first], *map(self.index.__getitem__, rest)]))
        new = list(islice(self.index, known, None))
        mixed = np.array([SPACE.search(w) is not None for w in new], bool)
        plain_ids, plain_sizes = self._encode_words([w for w, m in zip(new, mixed, strict=True) if not m])
        ids, sizes = self._encode([w[1:] if w[:1] == " " else " " + w for w, m in zip(new, mixed, strict=True) if m])
        # The plain words' ids go first, so each word's place is noted too.
        order = np.concatenate((np.flatnonzero(~mixed), np.flatnonzero(mixed)))
        own = np.concatenate((plain_sizes, sizes))
        ends = len(self.ids) + np.cumsum(own)
        self.ids = np.concatenate((self.ids, plain_ids, ids))
        self.sizes, self.starts = (np.concatenate((a, np.empty(len(new), np.int64))) for a in (self.sizes, self.starts))
        self.sizes[known + order], self.starts[known + order] = own, ends - own
        words = np.concatenate(rows)
        lengths = self.sizes[words]
        total = np.cumsum(lengths)
        places = np.arange(total[-1]) + np.repeat(self.starts[words] + lengths - total, lengths)
        return self.ids[places], np.add.reduceat(lengths, np.cumsum([0, *map(len, rows[:-1])]))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a folder named by a path or URI."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode ``docs`` in ascending order of ``key`` into token files under ``folder``, a new one.

    ``tokenizer`` is the content of a tokenizers JSON file; ``end_id`` follows each
    document's ids.  ``folder`` must be one that all executors reach.  Returns the list
    of files, which is written last to ``<folder>/files``: a file that isn't listed comes
    from a task that was repeated, and readers don't see it.

    Null keys come first, rows with equal keys follow each other by a hash of their text,
    and null texts are empty.  Other columns are ignored.  A text is encoded as a whole, so
    memory grows with the longest one.  An empty table gives an empty list.
    """
    shards = f"{folder.rstrip('/')}/shards"
    kind = pa.schema(docs.limit(0).select(key).toArrow().schema).field(0).type

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), count()
        encoder, held, keys, sizes, size = TextEncoder(tokenizer), [], [], [], 0
        system, path = _open(shards)
        system.create_dir(path, recursive=True)

        def close() -> pa.RecordBatch:
            documents = pa.table({"key": pa.concat_arrays(keys), "end": np.cumsum(np.concatenate(sizes))})
            own = next(number)
            name = f"part-{part:05d}-{own:05d}-{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{path}/{name}") as out:
                out.write(TokenShard.pack(np.concatenate(held), documents))
            row = {"name": [name], "part": [part], "number": [own], "documents": [len(documents)], "tokens": [size]}
            return pa.RecordBatch.from_pydict(row, schema=listed)

        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            ends, at = np.cumsum(lengths, dtype=np.int64), 0
            while at < len(ends):
                stop = max(at + 1, int(np.searchsorted(ends, ends[at] - lengths[at] + TEXT_BYTES, side="right")))
                ids, own = encoder.encode(batch.column(1).slice(at, stop - at).to_pylist())
                if end_id is not None:
                    ids, own = np.insert(ids, np.cumsum(own), end_id), own + 1
                held.append(ids)
                keys.append(batch.column(0).slice(at, stop - at).cast(kind))
                sizes.append(own)
                size, at = size + len(ids), stop
                if size >= shard_tokens:
                    yield close()
                    held, keys, sizes, size = [], [], [], 0
        if keys:
            yield close()

    listed = pa.schema([("name", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64())])
    order = [F.asc_nulls_first(key), F.xxhash64(text)]
    rows = docs.select(key, text).repartitionByRange(*order).sortWithinPartitions(*order).select(F.col(key), F.col(text).cast("string"))
    files = rows.mapInArrow(write, "name string, part int, number int, documents long, tokens long")
    files.write.parquet(f"{folder.rstrip('/')}/files")
    return listed_files(docs.sparkSession, folder)


def listed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The token files of ``folder`` with ``start``, the number of tokens in all files before each."""
    files = spark.read.parquet(f"{folder.rstrip('/')}/files")
    # One row for each task that wrote files, and a window over each task's files.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("tokens").alias("own")).select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("offset"))
    inner = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return files.join(parts, "part").withColumn("start", F.col("offset") + F.coalesce(F.sum("tokens").over(inner), F.lit(0))).drop("offset")


def _each_file(files: DataFrame, folder: str, read, schema: str) -> DataFrame:
    """The rows that ``read(shard, start)`` makes of every listed file."""
    shards = f"{folder.rstrip('/')}/shards"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open(shards)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with system.open_input_file(f"{path}/{name}") as file:
                    yield from read(TokenShard(file.read()), start)

    readers = min(max(1, files.count()), READERS)
    return files.select("name", "start").repartition(readers, "name").mapInArrow(run, schema)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: its key (under its own name ``key``), ``start`` in the whole corpus,
    and ``ids``, its tokens as little-endian unsigned 32-bit integers."""
    files = listed_files(spark, folder)

    def read(shard: TokenShard, start: int) -> Iterator[pa.RecordBatch]:
        ids, ends = shard.all_tokens().astype("<u4"), shard.documents["end"].to_numpy()
        keys = shard.documents["key"].combine_chunks()
        starts = np.concatenate(([0], ends[:-1]))
        at = 0
        while at < len(ends):
            # About a million tokens at a time.
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + (1 << 20), side="right")))
            offsets = np.concatenate(([0], ends[at:stop] - starts[at])) * 4
            own = pa.py_buffer(ids[starts[at] : ends[stop - 1]].tobytes())
            values = pa.Array.from_buffers(pa.binary(), stop - at, [None, pa.py_buffer(offsets.astype(np.int32)), own])
            yield pa.RecordBatch.from_arrays([keys.slice(at, stop - at), pa.array(starts[at:stop] + start), values], ["key", "start", "ids"])
            at = stop

    first = files.select("name").first()
    kind = "long"
    if first is not None:
        system, path = _open(f"{folder.rstrip('/')}/shards")
        with system.open_input_file(f"{path}/{first[0]}") as file:
            kind = _spark_type(TokenShard(file.read()).documents.schema.field("key").type)
    return _each_file(files, folder, read, f"key {kind}, start long, ids binary")


def _spark_type(kind: pa.DataType) -> str:
    from pyspark.sql.pandas.types import from_arrow_type

    return from_arrow_type(kind).simpleString()


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """``position`` in the whole corpus of every occurrence of ``token``, looked up in the compressed files."""

    def read(shard: TokenShard, start: int) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(shard.positions(token) + start)], ["position"])

    return _each_file(listed_files(spark, folder), folder, read, "position long")
