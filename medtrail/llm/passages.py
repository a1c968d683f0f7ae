"""Removing passages that an earlier document already has."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

WINDOW_WORDS = 13
# A window holds 13 - 6 + 1 = 8 seeds of six words; the smallest is its anchor.
SEED_WORDS = 6
#: Runs around an anchor of more documents than this are aggregated before they are shuffled.
_COMMON = 10_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _rolling(hashes: np.ndarray, words: int) -> np.ndarray:
    """One 64-bit hash for each run of `words` words."""
    total = len(hashes) - words + 1
    out = hashes[:total].copy()
    for k in range(1, words):
        out *= _FACTOR
        out += hashes[k : k + total]
    return out


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor seed of every window of words.

    It depends on the window's words alone, so equal windows have equal
    anchors wherever they stand (winnowing).
    """
    seeds = _rolling(hashes, SEED_WORDS)
    seeds ^= seeds >> np.uint64(32)
    return np.lib.stride_tricks.sliding_window_view(seeds, window - SEED_WORDS + 1).min(axis=1)


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """(anchor): the different anchors of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in batch.column(0).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                if len(words) >= window:
                    found.append(np.unique(_anchors(_word_hashes(words), window)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(run, "anchor bigint")


def _filter_of(anchors: DataFrame, most_bits: int) -> np.ndarray:
    """A bit set with the low bits of each anchor set, as 64-bit words.

    It has about 32 bits per anchor, `most_bits` at most. Fewer bits per
    anchor let more windows through to the exact comparison, never fewer.
    """
    count = anchors.count()
    bits = min(most_bits, 1 << max(16, (32 * count - 1).bit_length()))
    place = F.col("anchor").bitwiseAND(F.lit(bits - 1))
    found = (
        anchors.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits"))
        .toArrow()
    )
    out = np.zeros(bits // 64, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _marked(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the filter holds each anchor."""
    at = anchors & np.uint64(64 * len(bits) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _shared_runs(docs: DataFrame, window: int, shared: Broadcast, common: Broadcast | None, of_common: bool) -> DataFrame:
    """(run, doc_id): the different runs of each document whose anchor is in
    the `shared` filter, and in the `common` one or not as `of_common` says."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                words = (text.as_py() or b"").split()
                if len(words) < window:
                    continue
                hashes = _word_hashes(words)
                anchors = _anchors(hashes, window)
                near = _marked(anchors, shared.value)
                if common is not None:
                    near &= _marked(anchors, common.value) == of_common
                if near.any():
                    runs.append(np.unique(_rolling(hashes, window)[near]))
                    rows.append(np.full(len(runs[-1]), row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(runs).view(np.int64)), batch.column(0).take(pa.array(np.concatenate(rows)))],
                ["run", "doc_id"],
            )

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "run bigint, doc_id bigint")


def _later_runs(docs: DataFrame, window: int, most_bits: int) -> DataFrame:
    """(run, doc_id): the runs of each document that an earlier one has."""
    context = docs.sparkSession.sparkContext
    anchors = materialize(_anchor_rows(docs, window).groupBy("anchor").count().where("count > 1"))
    shared = context.broadcast(_filter_of(anchors, most_bits))
    common = anchors.where(F.col("count") > _COMMON)
    marked = None if common.isEmpty() else context.broadcast(_filter_of(common, most_bits))
    # At most _COMMON documents have such a run, so they can meet in one task.
    first = F.min("doc_id").over(Window.partitionBy("run"))
    rare = _shared_runs(docs, window, shared, marked, False).withColumn("first", first)
    later = rare.where("doc_id > first").drop("first")
    if marked is not None:
        runs = _shared_runs(docs, window, shared, marked, True)
        least = runs.groupBy("run").agg(F.min("doc_id").alias("first"))
        later = later.unionByName(runs.join(least, "run").where("doc_id > first").drop("first"))
    return later


def _cut(text: bytes | None, runs: np.ndarray | None, window: int) -> tuple[bytes | None, int, int]:
    """The text without the words of the given runs; its words before, and how
    many went. White space after a kept word stays."""
    words = (text or b"").split()
    if runs is None or len(words) < window:
        return text, len(words), 0
    edges = np.zeros(len(words) + 1, np.int64)
    hits = np.flatnonzero(np.isin(_rolling(_word_hashes(words), window), runs))
    np.add.at(edges, hits, 1)
    np.add.at(edges, hits + window, -1)
    kept = np.cumsum(edges[:-1]) == 0
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    starts[0] = 0
    turns = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8)))
    out = b"".join(text[starts[a] : starts[b]] for a, b in zip(turns[::2], turns[1::2]))
    return out, len(words), int(len(words) - kept.sum())


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, most_filter_bits: int = 1 << 28
) -> DataFrame:
    """`docs` as (row, text, n_words, n_removed): each row as it was, in a
    struct, and its text without the passages of documents with a smaller doc_id.

    Words stand between ASCII white space and are compared unchanged. Every
    word covered by a run of `window` words that also occurs in a document with
    a smaller doc_id goes; runs are judged on the texts as they came.

    1. Seeds: each run of words has one anchor, chosen by its words alone.
       Anchors that occur in two documents or more are counted out by Spark and
       marked in a bit set of bounded size (32 MB by default), which every task
       gets. With very many anchors the set lets more runs through to step 2,
       where they are compared in full; it never holds one back.
    2. Extension: around each such anchor all runs that hold it are hashed,
       left and right, and the smallest doc_id of each run is found. Overlapping
       runs found this way are the maximal repeats. No pairs of documents are
       made. Runs around very common anchors go through a partial aggregate and
       a join that Spark can split, so a passage that a third of the documents
       share never gathers in one task.

    A missing text stays missing and has no words. A row without a doc_id is
    kept whole and takes nothing from others. Rows that repeat a doc_id do not
    count as earlier than each other. Runs are compared by 64-bit hashes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    later = _later_runs(texts, window, most_filter_bits).groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        done = [
            _cut(t.as_py(), r.values.to_numpy().view(np.uint64) if r.is_valid else None, window)
            for t, r in zip(texts.cast(pa.binary()), runs)
        ]
        text, words, removed = zip(*done) if done else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(text, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(later, F.col("row.doc_id") == F.col("doc_id"), "left")
        .select("row", cut(F.col("row.text").cast("string"), F.col("runs")).alias("left"))
        .select("row", "left.*")
    )


def with_text(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The original `columns` of `remove_repeated_passages`' rows, with the
    shortened text in place of the old one."""
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in columns))
