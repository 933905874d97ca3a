"""SentencePiece byte-pair encoding and decoding of whole tables.

The distinct words of a batch are joined into one text and its suffixes sorted.
A binary search finds every vocabulary piece's range of suffixes, so every place
where it occurs; each occurrence is an edge from its first to its last character.
Edges are sorted by position and relaxed from left to right for all words at
once.  An edge may follow the piece that ends where it starts only if byte-pair
merging leaves exactly this pair, which makes one edge right at every position.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.text import spare_names

SPACE = "▁"
#: Words start with their white space or line end; no piece crosses these.
WORD = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*")
#: Bytes of text looked at together, characters of words whose suffixes are sorted
#: together, and documents put together at once.
TEXT_BYTES, CHUNK, DOCS = 1 << 22, 1 << 18, 500
#: Words of more characters than this are cut where no piece can lie across.
LONG = 1 << 12
#: An encoder that knows more words or more of their pieces than this starts afresh.
KNOWN_WORDS, KNOWN_PIECES = 1 << 18, 1 << 21
UNKNOWN = -1
NEVER = 1 << 40


@dataclass
class Vocabulary:
    """A byte-pair SentencePiece model as arrays indexed by piece id."""

    pieces: list[str]
    ranks: np.ndarray  # merge order; 0 for single characters
    normal: np.ndarray  # pieces that text can be matched with
    byte_ids: np.ndarray
    left: np.ndarray = field(init=False)  # what was merged last to make a piece, or -1
    right: np.ndarray = field(init=False)
    pair_keys: np.ndarray = field(init=False)  # sorted pairs that make a piece ...
    pair_ranks: np.ndarray = field(init=False)  # ... and its rank
    characters: np.ndarray = field(init=False)  # all that occur in pieces, sorted
    matched: np.ndarray = field(init=False)  # ids of the pieces that text is matched with,
    sizes: np.ndarray = field(init=False)  # their lengths,
    spelled: np.ndarray = field(init=False)  # and their characters as places in ``characters`` plus 2
    neighbours: np.ndarray = field(init=False)  # sorted pairs of characters that stand side by side in a piece

    def __post_init__(self) -> None:
        ids = {p: i for i, p in enumerate(self.pieces) if self.normal[i]}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in ids) or any(c not in ids for p in ids for c in p):
            raise ValueError("the vocabulary has pieces across words, or of characters that are no pieces")
        pairs = {}
        for p, i in ids.items():
            for cut in range(1, len(p)):
                a, b = ids.get(p[:cut]), ids.get(p[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = i
        self.left, self.right = np.full((2, len(self.pieces)), -1, np.int64)
        for p, i in ids.items():
            if len(p) > 1:
                parts = [ids[c] for c in p]
                while len(parts) > 2:
                    merges = [(self.ranks[m], k, m) for k in range(len(parts) - 1) if (m := pairs.get(parts[k] << 32 | parts[k + 1])) is not None]
                    if not merges:
                        break
                    _, k, merged = min(merges)
                    parts[k : k + 2] = [merged]
                if len(parts) == 2 and pairs.get(parts[0] << 32 | parts[1]) == i:
                    self.left[i], self.right[i] = parts
                else:
                    self.normal[i] = False  # merging never makes this piece
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = self.ranks[[pairs[k] for k in self.pair_keys.tolist()]]
        self.matched = np.flatnonzero(self.normal)
        own = [self.pieces[i] for i in self.matched]
        self.sizes = np.array([len(p) for p in own])
        width = -(-int(self.sizes.max()) // 4) * 4
        text = np.frombuffer("".join(p.ljust(width, p[0]) for p in own).encode("utf-32-le"), "<u4")
        self.characters, codes = np.unique(text, return_inverse=True)
        self.spelled = codes.reshape(-1, width).astype(np.uint64) + np.uint64(2)
        self.neighbours = np.array(sorted({ord(a) << 32 | ord(b) for p in own for a, b in zip(p, p[1:])}), np.int64)

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a model file; pieces of control, unknown and byte type match no text."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        pieces = [model.id_to_piece(i) for i in ids]
        normal = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids])
        ranks = np.array([0 if len(p) == 1 else 1 - int(model.get_score(i)) for i, p in enumerate(pieces)], np.int64)
        return Vocabulary(pieces, ranks, normal, np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]))

    def stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` and ``b`` ends in just these two.

        Seen backwards in time: the later of the two merges at the seam is undone, and
        the pair is wrong if a merge across the seam would have come before that one.
        """
        out = np.ones(len(a), bool)
        rows = np.flatnonzero((a >= 0) & (b >= 0))
        a, b = a[rows], b[rows]
        until_a, until_b = np.full((2, len(rows)), NEVER)
        while len(rows):
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            wrong = (across < until_a) & (across <= until_b) & (across < NEVER)
            out[rows[wrong]] = False
            rank_a, rank_b = self.ranks[a], self.ranks[b]
            undo_a = rank_a > rank_b
            going = ~wrong & ((rank_a > 0) | (rank_b > 0))
            until_a = np.where(undo_a, rank_a, until_a)[going]
            until_b = np.where(undo_a, until_b, rank_b)[going]
            a, b = np.where(undo_a, self.right[a], a)[going], np.where(undo_a, b, self.left[b])[going]
            rows = rows[going]
        return out


class PairMemory:
    """Answers of ``Vocabulary.stays`` kept in a table of fixed size."""

    def __init__(self, vocabulary: Vocabulary, bits: int = 21) -> None:
        self.vocabulary, self.shift = vocabulary, np.uint64(64 - bits)
        self.keys, self.answers = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, bool)

    def stays(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a + 1) << 32 | b + 1
        slots = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift
        out, new = self.answers[slots], np.flatnonzero(self.keys[slots] != keys)
        if len(new):
            _, first, back = np.unique(keys[new], return_index=True, return_inverse=True)
            rows = new[first]
            answers = self.vocabulary.stays(a[rows], b[rows])
            out[new] = answers[back]
            # Of several keys for one slot, the last stays, with its own answer.
            slot, last = np.unique(slots[rows][::-1], return_index=True)
            rows, answers = rows[::-1][last], answers[::-1][last]
            self.keys[slot], self.answers[slot] = keys[rows], answers
        return out


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, start + 1, ...`` one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def suffix_order(first: np.ndarray, longest: int) -> np.ndarray:
    """Positions sorted by their next ``longest`` characters or more; ``first`` packs the next 4 of each."""
    order, known = np.argsort(first), 4
    keys = first
    while known < longest:
        ordered = keys[order]
        rank = np.empty(len(keys), np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
        keys = rank << np.uint64(32)
        keys[: len(keys) - known] |= rank[known:]
        order, known = np.argsort(keys), 2 * known
    return order


def pack(codes: np.ndarray) -> np.ndarray:
    """Four 16-bit characters in one number, for every start along the last axis."""
    a, b, c, d = (codes[..., i : codes.shape[-1] - 3 + i] for i in range(4))
    return a << np.uint64(48) | b << np.uint64(32) | c << np.uint64(16) | d


def match_pieces(codes: np.ndarray, spelled: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a piece occurs in ``codes`` (16-bit characters): positions and piece numbers.

    ``spelled`` has a row of characters for each piece, of which the first ``sizes`` count.
    """
    width, n = spelled.shape[1], len(codes)
    packed = pack(np.concatenate((codes, np.zeros(width + 3, np.uint64))))
    order = suffix_order(packed[:n], width)

    def search(rest: int, past_equal: bool) -> np.ndarray:
        """The first suffix not below each piece when ``rest`` fills its row (or the first above it)."""
        keys = pack(np.where(np.arange(width) < sizes[:, None], spelled, np.uint64(rest)))[:, ::4]
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), n)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, n - 1)]
            below, equal = np.zeros(len(keys), bool), np.ones(len(keys), bool)
            for w in range(keys.shape[1]):
                own = packed[at + 4 * w]
                below |= equal & (own < keys[:, w])
                equal &= own == keys[:, w]
            below |= equal & past_equal
            low, high = np.where(open_ & below, middle + 1, low), np.where(open_ & ~below, middle, high)
        return low

    start = search(0, False)
    counts = search(0xFFFF, True) - start
    return order[gather(start, counts)], np.repeat(np.arange(len(sizes)), counts)


def encode_words(words: Sequence[str], vocabulary: Vocabulary, memory: PairMemory) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all ``words`` in a row, and how many each word has."""
    text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    alphabet, codes = np.unique(text, return_inverse=True)
    # Characters that no piece has all get one code, so that 16 bits always do.
    wanted = vocabulary.characters
    at = np.minimum(np.searchsorted(wanted, alphabet), len(wanted) - 1)
    code_of = np.where(wanted[at] == alphabet, at + 2, 1)
    # A gap between words keeps pieces from crossing them.
    starts = np.cumsum(lengths + 1) - lengths - 1
    places = np.arange(len(text)) + np.repeat(np.arange(len(words)), lengths)
    line = np.zeros(len(text) + len(words), np.uint64)
    line[places] = code_of[codes]

    begin, piece = match_pieces(line, vocabulary.spelled, vocabulary.sizes)
    size, piece = vocabulary.sizes[piece], vocabulary.matched[piece]
    unknown = np.flatnonzero(line == 1)
    begin, piece = np.concatenate((begin, unknown)), np.concatenate((piece, np.full(len(unknown), UNKNOWN)))
    end = begin + np.concatenate((size, np.ones(len(unknown), np.int64)))

    offset = np.zeros(len(line), np.int64)  # of each place within its word
    offset[places] = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    reached = offset[end - 1]
    if reached.max(initial=0) < 1 << 16:
        reached = reached.astype(np.uint16)  # sorted in linear time
    order = np.argsort(reached, kind="stable")
    begin, end, piece = begin[order], end[order], piece[order]
    last, back = np.full((2, len(line) + 1), -2, np.int64)  # piece that ends at a place, and where it starts
    first = np.zeros(len(line) + 1, bool)
    first[starts] = True
    bounds = np.searchsorted(reached[order], np.arange(lengths.max(initial=0) + 1))
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        b, e, p = begin[i:j], end[i:j], piece[i:j]
        right = first[b]
        inner = np.flatnonzero(~right)
        right[inner] = memory.stays(last[b[inner]], p[inner])
        last[e[right]], back[e[right]] = p[right], b[right]
    used = np.zeros(len(line) + 1, bool)
    at = starts + lengths
    while len(at := at[~first[at]]):
        used[at] = True
        at = back[at]
    ends = np.flatnonzero(used)
    counts = np.diff(np.searchsorted(ends, np.concatenate((starts, [len(line)])), side="right"))
    found = last[ends]
    if (found == UNKNOWN).any():
        # Characters outside the vocabulary become the pieces of their UTF-8 bytes.
        char_at = np.zeros(len(line), np.uint32)
        char_at[places] = text
        spelled_out = [vocabulary.byte_ids[list(chr(c).encode("utf-8", "replace"))] for c in char_at[ends[found == UNKNOWN] - 1]]
        widths = np.ones(len(found), np.int64)
        widths[found == UNKNOWN] = [len(s) for s in spelled_out]
        word = np.repeat(np.arange(len(words)), counts)
        counts = np.bincount(word, widths, len(words)).astype(np.int64)
        is_bytes = np.repeat(found == UNKNOWN, widths)
        found = np.repeat(found, widths)
        found[is_bytes] = np.concatenate(spelled_out)
    return found.astype(np.int32), counts


def split_words(text: str | None) -> list[str]:
    """The text's words, each without the one space mark that comes before it."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " ":
        marked = SPACE + text.replace(" ", SPACE)
        return [w if w[0] == "\n" else w[1:] for w in WORD.findall(marked)]
    return text.replace("\n", " \n").split(" ")


def cut_long_word(word: str, neighbours: np.ndarray) -> list[str]:
    """The word in parts of about ``LONG`` characters, all but the first marked by a space in front.

    Merging never joins two characters that stand side by side in no piece, so the
    parts are encoded on their own.  A longer run without such a place stays whole.
    """
    codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    pairs = codes[:-1] << 32 | codes[1:]
    at = np.minimum(np.searchsorted(neighbours, pairs), len(neighbours) - 1)
    free = np.flatnonzero(neighbours[at] != pairs) + 1
    # The last free place in each stretch of LONG characters.
    cuts = free[np.flatnonzero(np.diff(free // LONG, append=-1))].tolist()
    parts = [word[i:j] for i, j in zip([0, *cuts], [*cuts, len(word)], strict=True)]
    return parts[:1] + [" " + part for part in parts[1:]]


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Successive slices of at most ``TEXT_BYTES`` of text each, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(ends, done + TEXT_BYTES, side="right")))
        yield texts.slice(at, end - at)
        at, done = end, int(ends[end - 1])


class Encoder:
    """Encodes texts by their distinct words, whose pieces it keeps for the texts that follow."""

    def __init__(self, vocabulary: Vocabulary, pair_bits: int = 21) -> None:
        self.vocabulary, self.pairs = vocabulary, PairMemory(vocabulary, pair_bits)
        self.forget()

    def forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.counts = np.array([], np.int32), np.array([], np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode new words, ``CHUNK`` characters at a time."""
        words = [w if w[:1] == "\n" else w[1:] if w[:1] == " " else SPACE + w for w in words]
        ids, counts, at, size = [self.ids], [self.counts], 0, 0
        for i, word in enumerate(words):
            size += len(word)
            if size >= CHUNK or i == len(words) - 1:
                found = encode_words(words[at : i + 1], self.vocabulary, self.pairs)
                ids.append(found[0])
                counts.append(found[1])
                at, size = i + 1, 0
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: Sequence[str | None]) -> Iterator[pa.ListArray]:
        """Piece ids of each text, some texts at a time; null and empty texts have none."""
        if len(self.index) > KNOWN_WORDS or len(self.ids) > KNOWN_PIECES:
            self.forget()
        known, rows = len(self.index), []
        for text in texts:
            own = split_words(text)
            if text and len(text) > LONG and max(map(len, own)) > LONG:
                own = [part for w in own for part in (cut_long_word(w, self.vocabulary.neighbours) if len(w) > LONG else [w])]
            rows.append(np.array([*map(self.index.__getitem__, own)], np.int32))
        self.learn(list(islice(self.index, known, None)))
        starts = np.cumsum(self.counts) - self.counts
        for i in range(0, len(rows), DOCS):
            own = np.concatenate(rows[i : i + DOCS])
            ends = np.concatenate(([0], np.cumsum(self.counts[own])))[np.cumsum([0, *map(len, rows[i : i + DOCS])])]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(self.ids[gather(starts[own], self.counts[own])]))


class Decoder:
    """Turns piece ids back into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        byte_of = {int(i): bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        spelled = [
            byte_of.get(i, p.replace(SPACE, " ").encode() if ok else b"")
            for i, (p, ok) in enumerate(zip(vocabulary.pieces, vocabulary.normal, strict=True))
        ]
        self.sizes = np.array([len(s) for s in spelled])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.table = np.frombuffer(b"".join(spelled), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        raw = self.table[gather(self.starts[ids], self.sizes[ids])].tobytes()
        return raw.decode("utf-8", "replace").removeprefix(" ")


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> tuple[DataFrame, str, str]:
    """``docs`` without its text, with piece ids and whether they decode to the same text.

    Returns the DataFrame and the names of the two added columns.  Null and empty
    texts have no pieces and count as equal.
    """
    ids_name, equal_name = spare_names(docs, "piece_ids", "decodes_back")
    others = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(vocabulary), Decoder(vocabulary)
        for batch in batches:
            at = 0
            for part in text_slices(batch.column(0)):
                texts, done = part.to_pylist(), 0
                for ids in encoder.encode(texts):
                    own = texts[done : done + len(ids)]
                    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
                    same = [decoder.text(values[a:b]) == (t or "") for a, b, t in zip(ends[:-1], ends[1:], own, strict=True)]
                    rest = [c.slice(at + done, len(ids)) for c in batch.columns[1:]]
                    yield pa.RecordBatch.from_arrays([*rest, ids, pa.array(same)], [*others, ids_name, equal_name])
                    done += len(ids)
                at += len(texts)

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    schema = f"{kept}{', ' * bool(others)}`{ids_name}` array<int>, `{equal_name}` boolean"
    return docs.select(F.col(text).cast("string"), *others).mapInArrow(run, schema), ids_name, equal_name


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str, key: str) -> DataFrame:
    """``key`` and ``text`` for every row of piece ids; null ids give a null text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary)
        for batch in batches:
            texts = [None if row is None else decoder.text(np.array(row, np.int64)) for row in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["key", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    rows = encoded.select(key, ids).mapInArrow(run, f"key {kind}, text string")
    return rows.withColumnRenamed("key", key)
