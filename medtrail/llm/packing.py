"""Packing documents into training sequences with their lexical neighbours.

Documents are dealt out by ranges of their weightiest terms, so those about the
same things stand near each other, and a range is read in shards of a bounded
number of ids. Each shard has an inverted index with BM25 weights; seeds are
looked up there, and the nearest documents not used yet fill their windows. All
work grows in proportion to the table, and the driver holds numbers per term of
the vocabulary, never per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .tokenizing import encode_rows, encoder

# The usual BM25 constants.
_K1, _B = 1.2, 0.75
#: Ids in one shard of the index, about.
_SHARD_IDS = 2_000_000
#: Ids in one range of documents, about. Only a range's last sequence may be short.
_RANGE_IDS = 8_000_000
#: Terms by which documents are put in order.
_LEADING = 3
_COUNTED_AT_ONCE = 500
_PIECES = "doc_id bigint, start bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, ids) of every row, the ids stored as numbers of type `kind`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in encode_rows(batches, tokenizer, end_id):
            ids = [np.frombuffer(t, "<u4").astype(kind).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, "doc_id bigint, ids binary")


def _terms(documents: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The different ids of each document in ascending order, and how often it holds them.

    The ids of many documents are sorted together, behind the documents' numbers."""
    for at in range(0, len(documents), _COUNTED_AT_ONCE):
        part = documents[at : at + _COUNTED_AT_ONCE]
        bits = 8 * part[0].itemsize
        numbers = np.arange(len(part) + 1, dtype=f"u{2 * part[0].itemsize}") << bits
        keys = np.repeat(numbers[:-1], [len(own) for own in part]) | np.concatenate(part)
        keys.sort()
        firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        times, held = np.diff(firsts, append=len(keys)), keys[firsts]
        terms = held.astype(part[0].dtype)
        for a, b in pairwise(np.searchsorted(held, numbers).tolist()):
            yield terms[a:b], times[a:b]


def _statistics(tokens: DataFrame, kind: str) -> tuple[np.ndarray, int, int]:
    """How many documents hold each id, the number of documents and of all ids.

    Tasks add up their own counts first. The driver gets one number per id of
    the vocabulary, whatever the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, ids = np.zeros(0, np.int64), 0, 0
        for batch in batches:
            texts = [np.frombuffer(value.as_buffer(), kind) for value in batch.column(0)]
            for own, _ in _terms(texts):
                if own[-1] >= len(counts):
                    counts = np.concatenate([counts, np.zeros(int(own[-1]) + 1 - len(counts), np.int64)])
                counts[own] += 1
            documents, ids = documents + len(texts), ids + sum(map(len, texts))
        terms = np.flatnonzero(counts)
        columns = [pa.array(np.concatenate([[-2, -1], terms])), pa.array(np.concatenate([[documents, ids], counts[terms]]))]
        yield pa.RecordBatch.from_arrays(columns, ["term", "n"])

    found = tokens.select("ids").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).toArrow()
    n = dict(zip(found[0].to_pylist(), found[1].to_pylist()))
    documents, ids = n.pop(-2, 0), n.pop(-1, 0)
    counts = np.zeros(max(n, default=0) + 1)
    counts[list(n)] = list(n.values())
    return counts, documents, ids


def _rarity(counts: np.ndarray, documents: int) -> np.ndarray:
    """The inverse document frequency of each id."""
    return np.log1p((documents - counts + 0.5) / (counts + 0.5))


class Index:
    """An inverted index with BM25 weights over the documents of one shard."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray, mean_length: float):
        self.terms, weights = [], []
        for own, (terms, times) in zip(documents, _terms(documents)):
            norm = _K1 * (1 - _B + _B * len(own) / mean_length)
            self.terms.append(terms)
            weights.append(rarity[terms] * times * (_K1 + 1) / (times + norm))
        held = np.concatenate(self.terms)
        order = np.argsort(held, kind="stable")
        self._documents = np.repeat(np.arange(len(documents)), [len(t) for t in self.terms])[order]
        self._weights = np.concatenate(weights)[order]
        self._starts = np.searchsorted(held[order], np.arange(len(rarity) + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The score of every document for all terms of the seed."""
        first, last = self._starts[self.terms[seed]], self._starts[self.terms[seed].astype(np.int64) + 1]
        times = last - first
        at = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.bincount(self._documents[at], self._weights[at], len(self.terms))


def filled_in_order(index: Index, lengths: list[int], length: int, used: int) -> Iterator[int]:
    """All documents of a shard, in the order in which they fill windows of
    `length` ids, the first of which has `used` ids already.

    Each seed is followed by its nearest unused documents until the window is
    full. The document that reaches the end of a window is the next seed; where
    it ends there as well, the first unused one is."""
    free = np.ones(len(lengths), bool)
    seed, first = None, 0
    while True:
        while first < len(free) and not free[first]:
            first += 1
        if first == len(free):
            return
        if seed is None:
            near = [first]
        else:
            left = np.flatnonzero(free)
            near = left[np.argsort(-index.scores(seed)[left], kind="stable")].tolist()
        for document in near:
            free[document] = False
            yield document
            used += lengths[document]
            if seed is None or used >= length:
                seed = document if used % length else None
                used %= length
                break


def pack_with_neighbours(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of the documents of `docs(doc_id, text)`, packed into sequences of
    at most `length` ids.

    Each row is one piece: (doc_id, start, doc_tokens, sequence_id, offset,
    ids). `start` counts the document's ids before the piece, `doc_tokens` all
    of them with the closing `end_id`, and `offset` the ids before the piece in
    its sequence; `ids` holds little-endian unsigned 32-bit integers. Every id
    lies in exactly one piece. A sequence is short only at the end of a range of
    about 8,000,000 ids.

    A seed is followed by the unused documents nearest to it in its shard, by
    BM25 over all its terms; a document that does not fit is cut. Of equal
    scores, the first in order of the weightiest terms wins. A missing text is
    one piece with the closing id, a missing doc_id stays missing, and repeated
    rows are packed each by themselves. An empty table gives an empty result.
    Other columns are ignored.
    """
    kind = "<u2" if max(encoder(tokenizer).size, end_id + 1) <= 1 << 16 else "<u4"
    tokens = materialize(_encoded(docs, tokenizer, end_id, kind))
    counts, documents, ids = _statistics(tokens, kind)
    shared = docs.sparkSession.sparkContext.broadcast(_rarity(counts, documents))
    # A term of one document leads to no other.
    common = docs.sparkSession.sparkContext.broadcast(np.where(counts > 1, shared.value, 0))
    mean_length = ids / max(1, documents)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading = []
            for terms, times in _terms([np.frombuffer(value.as_buffer(), kind) for value in batch.column(1)]):
                weights = common.value[terms] * times / (times + _K1)
                leading.append(terms[np.argsort(-weights, kind="stable")[:_LEADING]].astype(">u4").tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leading, pa.binary())], ["doc_id", "ids", "leading"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() * (length << 32)
        for shard in _shards(batches, kind):
            texts = [own for _, own in shard]
            index, pieces = Index(texts, shared.value, mean_length), []
            for document in filled_in_order(index, [len(t) for t in texts], length, place % length):
                doc_id, own = shard[document]
                start = 0
                while start < len(own):
                    piece = own[start : start + length - place % length]
                    pieces.append((doc_id, start, len(own), place // length, place % length, piece.astype("<u4").tobytes()))
                    start, place = start + len(piece), place + len(piece)
            columns = list(zip(*pieces))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())],
                ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return (
        tokens.mapInArrow(lead, "doc_id bigint, ids binary, leading binary")
        .repartitionByRange(1 + ids // _RANGE_IDS, "leading", "doc_id")
        .sortWithinPartitions("leading", "doc_id")
        .select("doc_id", "ids")
        .mapInArrow(pack, _PIECES)
    )


def _shards(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The (doc_id, ids) of a range in shards of about `_SHARD_IDS` ids."""
    shard, size = [], 0
    for batch in batches:
        for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
            shard.append((doc_id, np.frombuffer(value.as_buffer(), kind)))
            size += len(shard[-1][1])
            if size >= _SHARD_IDS:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard
