"""Pack tokenised documents into as few fixed-length training sequences as possible.

Best-fit decreasing puts every piece, longest first, into the fullest sequence that still has room.  A piece
and a gap have at most ``capacity`` different sizes, so the packing advances in bulk: one sweep per piece size
matches all pieces of that size with the smallest gaps that hold them, and what is left of the gaps is open to
the next sweep.  Pieces of one size are told apart by their rank, which decides who gets which gap.  The
sweeps only need the number of pieces of each size.  The pieces themselves stay distributed: they are ranked
where they are written and look up their place by size and rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.stored import stored
from gradeflow.llm.words import NOT_SPACE, find_words, hash_words, text_slices

CAPACITY = 2048
#: Words a Python worker remembers the token ids of; it starts afresh beyond that.
REMEMBERED = 1_200_000


class WordTokenizer:
    """Token ids of whole texts from the ids of their distinct words.

    For tokenizers that drop white space, the ids of a text are those of its words in order, so each distinct
    word is encoded once per worker.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int32)
        self.counts = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        whole = data.tobytes()
        for i in range(0, len(hashes), 50_000):
            words = [whole[a:b].decode() for a, b in zip(starts[i : i + 50_000].tolist(), ends[i : i + 50_000].tolist(), strict=True)]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            counts = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter((y for x in found for y in x), np.uint32, int(counts.sum()))
            new = hashes[i : i + 50_000]
            order = np.argsort(new)
            into = np.searchsorted(self.words, new[order])
            at = len(self.ids) + np.cumsum(counts) - counts
            self.words = np.insert(self.words, into, new[order])
            self.at = np.insert(self.at, into, at[order])
            self.counts = np.insert(self.counts, into, counts[order])
            self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by id 0, and where each text's ids begin."""
        starts, ends, first_word = find_words(data, offsets, NOT_SPACE)
        code, hashes = pd.factorize(hash_words(data, starts, ends))
        if len(self.words) + len(hashes) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.words, hashes)
        new = np.flatnonzero(at == len(self.words)) if not len(self.words) else np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] != hashes)
        if len(new):
            one = np.zeros(len(hashes), np.int64)
            one[code] = np.arange(len(code))
            self._learn(hashes[new], data, starts[one[new]], ends[one[new]])
            at = np.searchsorted(self.words, hashes)
        at = at[code]
        counts = self.counts[at] if len(at) else np.zeros(0, np.int64)
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.at[at] - before[:-1], counts)] if len(at) else np.zeros(0, np.uint32)
        first = before[first_word] + np.arange(len(first_word))
        out = np.zeros(first[-1], np.uint32)
        text = np.repeat(np.arange(len(first_word) - 1), np.diff(before[first_word]))
        out[np.arange(len(ids)) + text] = ids
        return out, first


_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The worker's own tokenizer, kept from task to task."""
    key = zlib.crc32(definition.encode())
    if key not in _tokenizers:
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def _pieces(definition, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        part = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, end, data, offsets in text_slices(batch.column(1)):
                ids, begin = tokenizer.encode(data, offsets)
                lengths = np.diff(begin)
                pieces = -(-lengths // capacity)
                doc = np.repeat(np.arange(end - first), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, lengths[doc] - start)
                at = begin[doc] + start
                crc = [zlib.crc32(ids[a:b].astype("<u4", copy=False)) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                by_length = length[order]
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order)) - np.searchsorted(by_length, by_length) + seen[by_length]
                seen += np.bincount(length, minlength=capacity + 1)
                columns = [batch.column(0).slice(first, end - first).take(pa.array(doc)), *map(pa.array, (piece.astype(np.int32), start, length, crc, np.full(len(doc), part), rank))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return cut


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over numbers of pieces: rows of (size, first rank, pieces per sequence, first sequence, offset).

    A row places the pieces of one size from its first rank up to the next row's, so many to a sequence, side
    by side from ``offset`` on.  The rows are in order of size and rank; their number depends on the
    capacity, not on the number of pieces.
    """
    gaps: list[int] = []  # sizes of open gaps in order; per size the ranges of sequences that have it
    ranges: dict[int, list[tuple[int, int]]] = {}
    rows, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in ranges:
                ranges[gap] = []
                insort(gaps, gap)
            ranges[gap].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(gaps, size)
            if at == len(gaps):
                gap, first = capacity, opened
                n = -(-left // (capacity // size))
                opened += n
            else:
                gap = gaps[at]
                first, n = ranges[gap].pop()
                if not ranges[gap]:
                    del ranges[gap], gaps[at]
            each = gap // size
            full = min(n, left // each)
            rows.append((size, rank, each, first, capacity - gap))
            leave(gap - each * size, first, full)
            rank, left = rank + full * each, left - full * each
            if left and full < n:  # the rest shares one sequence
                leave(gap - left * size, first + full, 1)
                rank, left, full = rank + left, 0, full + 1
            leave(gap, first + full, n - full)
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _placed(rows):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first_rank, each, first, offset = rows.value.T
        keys = size << 48 | first_rank
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            nth = rank - first_rank[row]
            sequence = first[row] + nth // each[row]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")), pa.array(sequence), pa.array(offset[row] + nth % each[row] * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return place


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per piece of every row of ``docs`` (doc_id, text): its tokens and its place in a sequence.

    A document's tokens are those of its text, then id 0; a null text is empty.  Only documents longer than
    ``capacity`` are cut, into pieces of that length and a rest.  ``start`` is the piece's place in its
    document, ``offset`` that in its sequence, ``ids_crc32`` the checksum of its ids as little-endian 32-bit
    numbers.  ``tokenizer_file`` is a ``tokenizers`` definition that drops white space.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text())
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(
        docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
            _pieces(definition, capacity), f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, part long, rank long"
        ),
        "pieces",
    )
    # ranks count on from task to task
    per_task = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "sizes")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    counts = {x.length: x.n for x in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rows = sc.broadcast(best_fit(counts, capacity))
    ranked = pieces.join(base, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("base")).drop("base", "part")
    return ranked.mapInArrow(_placed(rows), f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
