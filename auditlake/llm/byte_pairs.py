"""Byte-pair token ids of whole texts, and the bytes that ids stand for.

Texts are split into pieces many at a time; a piece is merged once and then looked up. With the ids
go the places at which their bytes end, so that any part of a text can be decoded by itself.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.piece_starts import piece_starts

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
TOKEN = np.dtype("<u4")
MAX_KNOWN_PIECES = 250_000
LONGEST_KNOWN = 64
BYTES_TOGETHER = 1 << 21

_SINGLE_BYTES = [bytes([value]) for value in range(256)]


class BytePairs:
    """A byte-pair vocabulary: ``ranks`` gives each token's bytes their id, lower ids merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.known: dict[bytes, bytes] = {}
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            tokens[number] = token
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.first = np.concatenate([[0], self.lengths.cumsum()[:-1]])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece: the neighbours of lowest rank are merged first, from the left."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        return self._merge_long(piece) if len(piece) > LONGEST_KNOWN else self._merge_short(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        """Looks at all neighbours for each merge, which is quick for few."""
        rank, none = self.ranks.get, len(self.bytes)
        parts = list(map(_SINGLE_BYTES.__getitem__, piece))
        ranks = [rank(one + two, none) for one, two in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], none)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], none)
        return list(map(self.ranks.__getitem__, parts))

    def _merge_long(self, piece: bytes) -> list[int]:
        """Keeps all neighbours in a heap, so that the time hardly grows faster than the piece."""
        n = len(piece)
        end = list(range(1, n + 1))  # of the part that starts at each byte; 0 if none does any more
        before = list(range(-1, n - 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(start: int) -> None:
            middle = end[start]
            if middle < n:
                rank = self.ranks.get(piece[start : end[middle]])
                if rank is not None:
                    heappush(waiting, (rank, start, end[middle]))

        for start in range(n - 1):
            offer(start)
        while waiting:
            _, start, stop = heappop(waiting)
            middle = end[start]
            if not middle or middle == n or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if stop < n:
                before[stop] = start
            offer(start)
            if before[start] >= 0:
                offer(before[start])
        ids, start = [], 0
        while start < n:
            ids.append(self.ranks[piece[start : end[start]]])
            start = end[start]
        return ids

    def _piece_ids(self, pieces: list[bytes]) -> np.ndarray:
        found = list(map(self.known.get, pieces))
        if None in found:
            new = {piece for piece, ids in zip(pieces, found) if ids is None}
            learned = {piece: np.array(self.merge(piece), TOKEN).tobytes() for piece in new}
            found = [learned[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(self.known) < MAX_KNOWN_PIECES:
                self.known |= {piece: ids for piece, ids in learned.items() if len(piece) <= LONGEST_KNOWN}
        return np.frombuffer(b"".join(found), TOKEN)

    def encode(self, data: bytes, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that stand in a row as UTF-8, and where in ``data`` each id's bytes end."""
        points = np.frombuffer(data.decode().encode("utf-32-le"), TOKEN)
        starts = np.unique(np.concatenate([[0], text_ends])[:-1])
        starts = starts[starts < len(data)]
        if len(points) == len(data):
            cuts = piece_starts(points, starts)
        else:
            sizes = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            places = np.concatenate([[0], sizes.cumsum(dtype=np.int64)])
            cuts = places[piece_starts(points, np.searchsorted(places, starts))]
        bounds = cuts.tolist()
        ids = self._piece_ids(list(map(data.__getitem__, starmap(slice, zip(bounds, [*bounds[1:], len(data)])))))
        return ids, self.lengths[ids].cumsum()

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ``ids`` in a row, each token's put where ``ends`` says that they end."""
        lengths = self.lengths[ids]
        place = np.arange(int(ends[-1]) if len(ends) else 0)
        return self.bytes[place + np.repeat(self.first[ids] - (ends - lengths), lengths)]


def in_groups(bounds: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring rows that take up about ``size`` bytes together, by the rows' bounds."""
    groups, first = [], 0
    while first < len(bounds) - 1:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        groups.append((first, end))
        first = end
    return groups


def row_bounds(column: pa.Array) -> np.ndarray:
    """Where each row of a text or binary column without nulls starts in its data, and the last ends."""
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def binary_rows(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """A binary column whose rows are the next ``sizes`` bytes of ``data`` each."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def encoded_groups(tokenizer: BytePairs, texts: pa.Array):
    """(first row, end row, ids, ends, tokens a row) for neighbouring texts, a few MB at a time.

    ``ends`` count from the start of the group's first text. ``texts`` hold no nulls.
    """
    bounds = row_bounds(texts)
    data = texts.buffers()[2]
    for first, end in in_groups(bounds, BYTES_TOGETHER):
        text_ends = bounds[first + 1 : end + 1] - bounds[first]
        group = data[bounds[first] : bounds[end]].to_pybytes() if text_ends[-1] else b""
        ids, ends = tokenizer.encode(group, text_ends)
        yield first, end, ids, ends, np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)


def ranks_path(path: str | None = None) -> str:
    """The given file of ranks, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    with open(path, "rb") as lines:
        return BytePairs({b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encode(text: Column, path: str | None = None) -> Column:
    """The tokens of a text, as struct<ids: binary, ends: binary> of little-endian 32-bit numbers.

    ``ends`` are the places in the text's UTF-8 at which each token's bytes end. ``path`` names a file
    of ranks that every executor can read. Null and empty texts have no tokens.
    """

    def run(texts: pa.Array) -> pa.Array:
        tokenizer = byte_pairs(ranks_path(path))
        texts = pc.fill_null(texts, "")
        ids, ends, sizes = [], [], []
        for first, end, group_ids, group_ends, counts in encoded_groups(tokenizer, texts):
            text_starts = np.concatenate([[0], group_ends])[counts.cumsum() - counts]
            ids.append(group_ids)
            ends.append((group_ends - np.repeat(text_starts, counts)).astype(TOKEN))
            sizes.append(counts * TOKEN.itemsize)
        rows = np.concatenate([np.empty(0, np.int64), *sizes])
        both = [binary_rows(np.concatenate([np.empty(0, TOKEN), *parts]), rows) for parts in (ids, ends)]
        return pa.StructArray.from_arrays(both, ["ids", "ends"])

    return F.arrow_udf(run, returnType="struct<ids: binary, ends: binary>").asNondeterministic()(text)


def decode(tokens: Column, path: str | None = None) -> Column:
    """The bytes that tokens from ``encode`` stand for; null where the tokens are null."""

    def run(rows: pa.Array) -> pa.Array:
        tokenizer = byte_pairs(ranks_path(path))
        ids, ends = (pc.fill_null(rows.field(name), b"") for name in ("ids", "ends"))
        bounds = row_bounds(ids)
        decoded = []
        for first, end in in_groups(bounds, BYTES_TOGETHER):
            numbers, places = (
                np.frombuffer(column.slice(first, end - first).buffers()[2] or b"", TOKEN)[
                    row_bounds(column)[first] // TOKEN.itemsize : row_bounds(column)[end] // TOKEN.itemsize
                ].astype(np.int64)
                for column in (ids, ends)
            )
            counts = np.diff(bounds[first : end + 1]) // TOKEN.itemsize
            sizes = np.zeros(len(counts), np.int64)
            sizes[counts > 0] = places[counts.cumsum()[counts > 0] - 1]
            before = np.concatenate([[0], sizes.cumsum()[:-1]])
            decoded.append(binary_rows(tokenizer.decode(numbers, places + np.repeat(before, counts)), sizes))
        column = pa.concat_arrays(decoded) if decoded else pa.array([], pa.binary())
        return pc.if_else(rows.is_valid(), column, pa.scalar(None, pa.binary()))

    return F.arrow_udf(run, returnType="binary").asNondeterministic()(tokens)


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): each text's tokens, and what they decode to.

    The ids are digested as little-endian 32-bit numbers. Tokens are digested where they are made, a
    few MB of text at a time, so none are moved. Null texts count as empty; rows that repeat an id each
    give a row.
    """
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digests(data: np.ndarray, bounds: list[int]) -> pa.Array:
        return pa.array([sha256(data[first:end]).hexdigest() for first, end in zip(bounds, bounds[1:])], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_pairs(ranks_path(path))
        for batch in batches:
            for first, end, ids, ends, counts in encoded_groups(tokenizer, pc.fill_null(batch["text"], "")):
                tokens = np.concatenate([[0], counts.cumsum()])
                places = np.concatenate([[0], ends])[tokens].tolist()
                columns = [pa.array(counts), digests(ids, tokens.tolist()), digests(tokenizer.decode(ids, ends), places)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, end - first), *columns], names)

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return ids.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
