"""Byte-level BPE encoding and decoding with a given vocabulary."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.packed import runs

#: Characters with Unicode's property White_Space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Pieces that are encoded separately: contractions, letters, digits, other signs, white space.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
          rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A coarser cut at white space; no piece crosses it, so equal chunks are encoded once.
_CHUNKS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


_DECODED_IDS = 300_000
#: So few pieces are merged faster one by one than side by side.
_FEW = 12


def _gather(flat: np.ndarray, offsets: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``flat[offsets[i]:offsets[i + 1]]`` over the items; also where each one begins."""
    sizes = offsets[items + 1] - offsets[items]
    ends = np.append(0, np.cumsum(sizes))
    return flat[np.repeat(offsets[items] - ends[:-1], sizes) + np.arange(ends[-1])], ends


class Vocabulary:
    """Token bytes with their ranks, and which neighbours merge into which token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks single bytes: {missing[:5]}")
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.of_byte_pair = self.pair_rank(*np.broadcast_arrays(self.of_byte[:, None], self.of_byte))
        tokens = [b""] * self.width
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.append(0, np.cumsum([len(t) for t in tokens]))

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: base64 of a token's bytes and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours make, -1 if none; -1 also stands for no neighbour."""
        keys = left * np.int64(self.width) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)

    @cached_property
    def rank_of_pair(self) -> dict[int, int]:
        """The same ranks for plain numbers, by ``left * width + right``."""
        return dict(zip(self.pairs.tolist(), self.merged.tolist()))

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in a row, and where each id's bytes begin."""
        return _gather(self.bytes, self.offsets, ids)


def _merge_alone(token: list[int], after: list[int], before: list[int], tree: list[int], none: int,
                 levels: int, vocabulary: Vocabulary) -> list[int]:
    """Merge one piece to its end; the arguments are its rows of the arrays in :func:`_merge`."""
    size, width, ranks = 1 << levels, vocabulary.width, vocabulary.rank_of_pair

    def update(position: int, left: int, right: int) -> None:
        rank = ranks.get(left * width + right) if left >= 0 and right >= 0 else None
        node = position + size
        tree[node] = none if rank is None else (rank << levels) | position
        while node > 1:
            least = min(tree[node], tree[node ^ 1])
            node >>= 1
            if tree[node] == least:
                return
            tree[node] = least

    while tree[1] < none:
        merged, at = tree[1] >> levels, tree[1] & (size - 1)
        gone, left = after[at], before[at]
        right = after[gone]
        token[at], token[gone] = merged, -1
        after[at], before[right] = right, at
        update(gone, -1, -1)
        update(at, merged, token[right])
        if left < size:
            update(left, token[left], merged)
    return token


def _merge(pieces: list[bytes], levels: int, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of pieces with at most ``2 ** levels`` bytes, all merged side by side.

    Each piece has a segment tree over its byte positions.  A leaf holds the
    rank of the pair that starts there and its position, so the root is the
    leftmost pair of the lowest rank.  A merge changes three leaves (the merged
    token, its right half and its left neighbour) and the nodes above them.
    Returns the ids in a row and how many each piece has.
    """
    size, count = 1 << levels, len(pieces)
    kind = np.int32 if vocabulary.width << levels < 1 << 31 else np.int64
    none = np.iinfo(kind).max
    data = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(count, size)
    lengths = np.fromiter(map(len, pieces), np.int64, count)[:, None]
    places = np.arange(size)
    # one more column stands for "no neighbour"
    token = np.full((count, size + 1), -1, np.int64)
    np.copyto(token[:, :-1], vocabulary.of_byte[data], where=places < lengths)
    after = np.where(np.arange(size + 1) < lengths - 1, np.arange(1, size + 2), size).ravel()
    before = np.tile(np.append(size, np.arange(size)), count)
    tree = np.full((count, 2 * size), none, kind)
    rank = vocabulary.of_byte_pair[data[:, :-1], data[:, 1:]]
    np.copyto(tree[:, size:-1], (rank << levels) | places[:-1],
              where=(rank >= 0) & (places[1:] < lengths), casting="unsafe")
    for level in range(levels - 1, -1, -1):
        below = tree[:, 2 << level:4 << level]
        np.minimum(below[:, ::2], below[:, 1::2], out=tree[:, 1 << level:2 << level])
    flat, tree = token.ravel(), tree.ravel()

    def leaf(left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        rank = vocabulary.pair_rank(left, right)
        return np.where(rank >= 0, (rank << levels) | position, none).astype(kind)

    live = np.arange(count)
    while True:
        best = tree[live * (2 * size) + 1]
        if not (best < none).all():
            live, best = live[best < none], best[best < none]
        if len(live) <= _FEW:
            for i in live.tolist():
                links, nodes = slice(i * (size + 1), (i + 1) * (size + 1)), slice(2 * i * size, 2 * (i + 1) * size)
                token[i] = _merge_alone(token[i].tolist(), after[links].tolist(), before[links].tolist(),
                                        tree[nodes].tolist(), int(none), levels, vocabulary)
            return flat[flat >= 0], (token >= 0).sum(axis=1)
        row, root = live * (size + 1), live * (2 * size)
        at = (best & (size - 1)).astype(np.int64)
        gone = after[row + at]
        right, left = after[row + gone], before[row + at]
        merged = (best >> levels).astype(np.int64)
        flat[row + at], flat[row + gone] = merged, -1
        after[row + at], before[row + right] = right, at
        tree[root + size + at] = leaf(merged, flat[row + right], at)
        tree[root + size + gone] = none
        has = left < size
        tree[(root + size + left)[has]] = leaf(flat[row + left], merged, left)[has]
        for node in (at, gone, np.where(has, left, at)):
            node = (node + size) >> 1
            for _ in range(levels):
                here = root + node
                tree[here] = np.minimum(tree[here + node], tree[here + node + 1])
                node = node >> 1


def merge_pieces(pieces: list[bytes], vocabulary: Vocabulary, cells: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and where each piece's ids begin.

    Pieces of like length share one pass of at most ``cells`` tree leaves (one piece at least).
    """
    by_size: dict[int, list[int]] = {}
    flat, counts, order = [np.empty(0, np.int64)], [np.zeros(1, np.int64)], []
    for i, piece in enumerate(pieces):
        if (whole := vocabulary.ranks.get(piece)) is not None:
            order.append(i)
            flat.append(whole)
        else:
            by_size.setdefault((len(piece) - 1).bit_length(), []).append(i)
    flat = [np.array(flat[1:], np.int64)]
    counts.append(np.ones(len(order), np.int64))
    for levels, members in by_size.items():
        step = max(1, cells >> levels)
        for first in range(0, len(members), step):
            part = members[first:first + step]
            ids, sizes = _merge([pieces[i] for i in part], levels, vocabulary)
            flat.append(ids)
            counts.append(sizes)
            order += part
    place = np.empty(len(pieces), np.int64)
    place[order] = np.arange(len(pieces))
    return _gather(np.concatenate(flat), np.cumsum(np.concatenate(counts)), place)


class Encoder:
    """Encodes texts, remembering the chunks it has seen (at most ``memory`` of them)."""

    def __init__(self, vocabulary: Vocabulary, memory: int = 1_000_000):
        self.vocabulary, self.memory = vocabulary, memory
        self._split = regex.compile(PIECES)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._flat, self._offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, chunks: Iterable[str]) -> None:
        new = [c for c in dict.fromkeys(chunks) if c not in self._known]
        if not new:
            return
        pieces = [[p.encode() for p in self._split.findall(c)] for c in new]
        distinct = list(dict.fromkeys(p for parts in pieces for p in parts))
        number = dict(zip(distinct, range(len(distinct))))
        ids, starts = merge_pieces(distinct, self.vocabulary)
        flat, ends = _gather(ids, starts, np.array([number[p] for parts in pieces for p in parts]))
        cuts = ends[np.cumsum([len(parts) for parts in pieces])]
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._offsets = np.concatenate([self._offsets, len(self._flat) + cuts])
        self._flat = np.concatenate([self._flat, flat.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin."""
        chunks = [_CHUNKS.findall(t) for t in texts]
        if len(self._known) > self.memory:
            self._forget()
        self._learn(c for text in chunks for c in text)
        items = np.fromiter((self._known[c] for text in chunks for c in text), np.int64)
        ids, ends = _gather(self._flat, self._offsets, items)
        return ids, ends[np.cumsum([0, *map(len, chunks)])]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of each whole text: ``doc_id`` and ``ids`` (array of int).

    ``ranks_path`` is a rank file on the machine that calls this; the
    vocabulary (a few megabytes, whatever the corpus) is sent to the executors.
    A null text counts as empty and has no ids.  Special tokens are not
    recognised; their text is encoded like any other.  Other columns are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for part, texts in runs(batch, "text"):
                ids, ends = encoder.encode([texts.text(i).decode() for i in range(len(texts))])
                yield pa.record_batch(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))
    schema = encoded.schema.simpleString()[len("struct<"):-1]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.compute.fill_null(pa.compute.list_value_length(batch.column("ids")), 0).to_numpy()
            start, ends = 0, np.append(0, np.cumsum(counts))
            while start < batch.num_rows:  # about a megabyte of text at a time
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _DECODED_IDS, side="right")) - 1)
                part = batch.slice(start, stop - start)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                data, at = shared.value.decode(ids)
                cuts = at[ends[start:stop + 1] - ends[start]].astype(np.int64)
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), part.num_rows, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
                yield pa.record_batch([*part.columns, decoded.cast(pa.binary())], names=[*part.schema.names, "decoded"])
                start = stop

    return encoded.mapInArrow(decode_batches, f"{schema},decoded:binary")
