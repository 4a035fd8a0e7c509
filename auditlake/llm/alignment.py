"""Which tokens of two tokenizers stand for the same part of a text, and how often they meet.

The places at which tokens of either tokenizer end are merged. A merge by one loop takes as long as
the longest text; here it is cut into pieces of equal work, wherever texts end, which all advance
together. Tokens between two places at which both tokenizers end a token form a group, and every
token of one side in it is linked with every token of the other.

How many documents link a pair of ids is a count over all documents. Documents are kept in blocks, and
each block asks once for the counts of the pairs that it holds, however many of its documents do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from auditlake.llm.byte_pairs import BytePairs, binary_rows, byte_pairs, encoded_groups, in_groups, ranks_path, row_bounds
from auditlake.llm.components import stored

DEFAULT_PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 24  # of text that asks for counts together
MERGE_STEPS = 256  # token ends in each piece of a merge

_ALIGNED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs binary, times binary"
)


class Pieces:
    """A model of word pieces, with the bytes that each of its ids stands for."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        self.tokens = [self._bytes(number) for number in range(self.model.get_piece_size())]
        self.lengths = np.array([len(token) for token in self.tokens], np.int64)

    def _bytes(self, number: int) -> bytes:
        piece = self.model.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    return Pieces(path)


def pieces_path(path: str | None = None) -> str:
    """The given model file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)


def merge_groups(a: np.ndarray, b: np.ndarray, steps: int = MERGE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token, for two rows of token ends that rise and end at the same place.

    In the merged row the end of an ``a`` token comes before an equal end of a ``b`` token, and the
    latter closes a group. A search on each piece's first diagonal tells how many tokens of either side
    come before it. The pieces then take one end each at a time. They count groups from 0; what earlier
    pieces closed is added last, which also joins a group that reaches over several pieces.
    """
    total = len(a) + len(b)
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = np.zeros(len(low), bool)
        taken[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(taken, middle + 1, low), np.where(open_ & ~taken, middle, high)
    at_a, at_b = low, diagonal - low
    beyond = np.iinfo(np.int64).max
    a_ends, b_ends = np.append(a, beyond), np.append(b, beyond)
    before = np.where(at_a > 0, a_ends[at_a - 1], -1)  # the last end taken from a
    took_a = np.empty((min(steps, total), len(diagonal)), bool)
    group = np.empty(took_a.shape, np.int64)
    closed = np.zeros(len(diagonal), np.int64)
    for step in range(len(took_a)):
        next_a, next_b = a_ends[at_a], b_ends[at_b]
        from_a = next_a <= next_b
        took_a[step], group[step] = from_a, closed
        closed = closed + (~from_a & (next_b == before))
        before = np.where(from_a, next_a, before)
        at_a, at_b = np.minimum(at_a + from_a, len(a)), np.minimum(at_b + ~from_a, len(b))
    group += np.concatenate([[0], closed.cumsum()[:-1]])
    took_a, group = took_a.T.ravel()[:total], group.T.ravel()[:total]
    return group[took_a], group[~took_a]


def _distinct(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(groups, ids, times): the distinct ids of each group, in order of groups."""
    found, times = np.unique(groups * size + ids, return_counts=True)
    return found // size, found % size, times


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``sizes`` of them, in a row."""
    return np.arange(sizes.sum()) + np.repeat(first - np.concatenate([[0], sizes.cumsum()[:-1]]), sizes)


@lru_cache(maxsize=2)
def _decimals(size: int) -> np.ndarray:
    """The digits of every number below ``size``, one number a row, filled up with zero bytes."""
    width = len(str(size))
    return np.frombuffer(np.arange(size).astype(f"S{width}").tobytes(), np.uint8).reshape(size, width)


def _as_text(ids: np.ndarray, last_in_side: np.ndarray, is_a: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in decimal with a mark after each: ``,`` within a side, ``|`` after ``a``, ``;`` after ``b``.

    Returns the bytes and how many of them each id takes.
    """
    digits = _decimals(size)[ids]
    marks = np.where(last_in_side, np.where(is_a, ord("|"), ord(";")), ord(",")).astype(np.uint8)
    rows = np.concatenate([digits, marks[:, None]], axis=1)
    return rows[rows > 0], (rows > 0).sum(axis=1)


class Aligner:
    """Aligns whole texts, many at a time."""

    def __init__(self, a: BytePairs, b: Pieces):
        self.a, self.b = a, b
        self.size_a, self.size_b = len(a.lengths), len(b.lengths)
        self.pair = np.dtype("<u4" if self.size_a * self.size_b <= 2**32 else "<u8")

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """For every text: numbers of tokens, groups and links, the groups' digest, and its pairs with their times.

        A pair is ``a``'s id times the number of ``b``'s ids, plus ``b``'s id.
        """
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))
        parts = [
            self._align_group(texts.slice(first, end - first), spaced.slice(first, end - first), ids, ends, counts)
            for first, end, ids, ends, counts in encoded_groups(self.a, spaced)
        ]
        return [pa.concat_arrays(columns) for columns in zip(*parts)]

    def _align_group(self, texts: pa.Array, spaced: pa.Array, a_ids, a_ends, n_a) -> list[pa.Array]:
        n = len(texts)
        b_ids = self.b.encode(texts.to_pylist())
        tokens = self.b.tokens
        same = np.array([b"".join(map(tokens.__getitem__, ids)) == text.as_buffer() if ids else False
                         for ids, text in zip(b_ids, spaced.cast(pa.binary()))])
        b_ids = [ids if good else [] for ids, good in zip(b_ids, same)]
        n_b = np.array([len(ids) for ids in b_ids], np.int64)
        keep = np.repeat(same, n_a)
        n_a = np.where(same, n_a, 0)
        a_ids = a_ids[keep].astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b_ids), np.int64, n_b.sum())
        a_group, b_group = merge_groups(self.a.lengths[a_ids].cumsum(), self.b.lengths[b_ids].cumsum())
        n_groups = int(b_group[-1]) + 1 if len(b_group) else 0
        in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
        of_doc = np.zeros(n_groups, np.int64)
        of_doc[a_group] = np.repeat(np.arange(n), n_a)
        links = np.bincount(of_doc, in_a * in_b, minlength=n).astype(np.int64)
        doc, pair, times = self._pairs(a_group, a_ids, b_group, b_ids, of_doc)
        per_doc = np.bincount(doc, minlength=n)
        return [
            *(pa.array(column) for column in (n_a, n_b, np.bincount(of_doc, minlength=n), links)),
            pa.array(self._digests(a_group, a_ids, in_a, b_group, b_ids, in_b, n_a + n_b), pa.string()),
            binary_rows(pair.astype(self.pair), per_doc * self.pair.itemsize),
            binary_rows(times.astype("<u4"), per_doc * 4),
        ]

    def _pairs(self, a_group, a_ids, b_group, b_ids, of_doc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair, times) of the distinct pairs that each document links.

        Ids that repeat within a group are paired once, so a long run of one sign costs little.
        """
        a_group, a_ids, a_times = _distinct(a_group, a_ids, self.size_a)
        b_group, b_ids, b_times = _distinct(b_group, b_ids, self.size_b)
        held = np.bincount(b_group, minlength=len(of_doc))
        partners = held[a_group]
        other = _ranges((held.cumsum() - held)[a_group], partners)
        one = np.repeat(np.arange(len(a_ids)), partners)
        size = self.size_a * self.size_b
        keys = of_doc[a_group[one]] * size + a_ids[one] * self.size_b + b_ids[other]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat((a_times[one] * b_times[other])[order], first) if len(first) else first
        return keys[first] // size, keys[first] % size, times

    def _digests(self, a_group, a_ids, in_a, b_group, b_ids, in_b, n_tokens) -> list[str]:
        """The SHA-256 of each text's groups written out, as in ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        ids = np.empty(len(a_ids) + len(b_ids), np.int64)
        last, is_a = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        before_a, before_b = in_b.cumsum() - in_b, in_a.cumsum()
        place_a = np.arange(len(a_ids)) + before_a[a_group]
        place_b = np.arange(len(b_ids)) + before_b[b_group]
        ids[place_a], ids[place_b], is_a[place_a] = a_ids, b_ids, True
        last[place_a], last[place_b] = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
        text, sizes = _as_text(ids, last, is_a, max(self.size_a, self.size_b))
        ends = np.concatenate([[0], sizes.cumsum()])[np.concatenate([[0], n_tokens.cumsum()])].tolist()
        return [sha256(text[first : end - 1]).hexdigest() if end > first else "" for first, end in zip(ends, ends[1:])]


def align(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    ``a_path`` is a file of byte-pair ranks, ``b_path`` a model of word pieces that puts a space before
    a text; the other side's text gets one too. ``n_best`` counts the links whose pair is linked by as many
    documents as any pair with the same ``a`` id, and ``count_sum`` adds up these numbers of documents over
    all links. Texts that are null or empty, or that the word pieces don't give back byte for byte, have
    no tokens: zeros and an empty digest. Rows that repeat an id count as documents of their own.
    """

    def aligner() -> Aligner:
        return Aligner(byte_pairs(ranks_path(a_path)), pieces(pieces_path(b_path)))

    def align_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, block = aligner(), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            for first, end in in_groups(row_bounds(texts), BLOCK_BYTES):
                columns = tool.align(texts.slice(first, end - first))
                numbers = pa.array(np.full(end - first, block), pa.int64())
                yield pa.RecordBatch.from_arrays([numbers, batch["doc_id"].slice(first, end - first), *columns], names)
                block += 1

    def held_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner()
        for batch in batches:
            blocks = batch["block"].to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for first, end in zip(bounds, bounds[1:]):
                if end > first:
                    pair, held = np.unique(_numbers(batch["pairs"].slice(first, end - first), tool.pair), return_counts=True)
                    columns = [np.full(len(pair), blocks[first]), pair.astype(np.int64), held]
                    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["block", "pair", "held"])

    def rate(aligned: pa.Table, counts: pa.Table) -> pa.Table:
        aligned = aligned.combine_chunks()
        pair_type = aligner().pair
        rows = [column.chunk(0) if column.num_chunks else pa.array([], pa.binary()) for column in (aligned["pairs"], aligned["times"])]
        pair, times = _numbers(rows[0], pair_type), _numbers(rows[1], np.dtype("<u4")).astype(np.int64)
        known = counts["pair"].to_numpy()
        order = np.argsort(known)
        at = order[np.searchsorted(known, pair, sorter=order)] if len(pair) else np.empty(0, np.int64)
        doc = np.repeat(np.arange(len(aligned)), np.diff(row_bounds(rows[0])) // pair_type.itemsize)
        totals = []
        for value in (counts["best"].to_numpy(), counts["documents"].to_numpy()):
            total = np.zeros(len(aligned), np.int64)
            np.add.at(total, doc, times * value[at])
            totals.append(pa.array(total))
        kept = [aligned[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*kept, *totals, aligned["groups_sha256"]], result)

    names = [field.split()[0] for field in _ALIGNED.split(", ")]
    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    ids = docs.select(F.col("doc_id").cast("long"), "text")
    aligned = stored(ids.mapInArrow(align_blocks, _ALIGNED), "aligned-texts")
    held = stored(aligned.select("block", "pairs").mapInArrow(held_pairs, "block long, pair long, held long"), "held-pairs")
    counts = stored(held.groupBy("pair").agg(F.sum("held").alias("documents")), "pair-counts")
    a_id = F.floor(F.col("pair") / F.lit(_size_b(b_path)))
    best = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))  # one row per id of the vocabulary
    rated = counts.withColumn("a_id", a_id).join(F.broadcast(best), "a_id").select(
        "pair", "documents", (F.col("documents") == F.col("most")).cast("long").alias("best")
    )
    asked = held.select("block", "pair").join(rated, "pair")
    return aligned.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        rate,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )


def _size_b(b_path: str | None) -> int:
    return len(pieces(pieces_path(b_path)).lengths)


def _numbers(column: pa.Array, kind: np.dtype) -> np.ndarray:
    """All numbers in the rows of a binary column, in a row."""
    bounds = row_bounds(column) if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(column.buffers()[2] or b"", kind)[bounds[0] // kind.itemsize : bounds[-1] // kind.itemsize]
