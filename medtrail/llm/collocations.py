"""Phrases whose words go together more often than their parts suggest."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, repeat
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize

_STOPS = b".,;:!?\v\f\r"
_FOLDED = bytes.maketrans(
    bytes(range(ord("A"), ord("Z") + 1)) + _STOPS + b"\t", bytes(range(ord("a"), ord("z") + 1)) + b"\n" * len(_STOPS) + b" "
)
#: Words in a phrase at most.
_WORDS = 4
#: Different suffixes that a task counts before it sends them on.
_SUFFIXES_AT_ONCE = 400_000
#: Bytes of text whose suffixes make up one range, about.
_RANGE_BYTES = 8_000_000
#: Bytes of suffixes that are split into words at once, about.
_BLOCK_BYTES = 2_000_000
#: Parts of up to this many suffixes are not worth sorting.
_SHORT = 1000


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter[bytes]]:
    """Counts of the suffixes in batches of (lang, text), a few texts at a time. A
    suffix is the language and up to four words from one place of a text on, each
    closed with a space. It is one counter, emptied before it is filled again."""
    found: Counter[bytes] = Counter()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
            head = quote("und" if lang is None else lang, safe="").encode() + b" "
            pieces = text.as_py().translate(_FOLDED).split(b"\n") if text.is_valid else ()
            for piece in pieces:
                words = [w + b" " for w in piece.split()] + [b""] * (_WORDS - 1)
                found.update(map(b"".join, zip(repeat(head), *(words[k:] for k in range(_WORDS)))))
            if len(found) > _SUFFIXES_AT_ONCE:
                yield found
                found.clear()
    yield found


def _borders(docs: DataFrame) -> list[bytes]:
    """Suffixes that cut the table into ranges of about equal size.

    They come from a sample of some hundred suffixes for each range, and decide
    only which task counts what."""
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    ranges = (size or 0) // _RANGE_BYTES
    if not ranges:
        return []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _suffixes(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["suffix"])

    texts = min(1.0, (1000 + 10 * ranges) / rows)
    suffixes = min(1.0, 200 * ranges * 8 / (size * texts))
    drawn = docs.sample(texts, seed=1).mapInArrow(run, "suffix binary").sample(suffixes, seed=1).toArrow()
    order = sorted(drawn["suffix"].to_pylist())
    return sorted({order[k * len(order) // ranges] for k in range(1, ranges)}) if order else []


def _by_range(found: Counter[bytes], borders: list[bytes]) -> pa.RecordBatch:
    """One row for each range that has some of the suffixes."""
    order = sorted(found)
    n = np.fromiter(map(found.__getitem__, order), "<i8", len(order))
    edges = [0, *(bisect_left(order, border) for border in borders), len(order)]
    filled = [(k, a, b) for k, (a, b) in enumerate(pairwise(edges)) if a < b]
    columns = [
        pa.array([k for k, _, _ in filled], pa.int64()),
        pa.array([b"\n".join(order[a:b]) for _, a, b in filled], pa.binary()),
        pa.array([n[a:b].tobytes() for _, a, b in filled], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["range", "suffixes", "n"])


def _dealt(docs: DataFrame) -> DataFrame:
    """(range, suffixes, n): all suffixes by ranges of their leading words, each
    row holding many of one range, one to a line, with their counts."""
    borders = docs.sparkSession.sparkContext.broadcast(_borders(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in _suffixes(batches):
            yield _by_range(found, borders.value)

    return docs.mapInArrow(run, "range bigint, suffixes binary, n binary")


def _partition_sizes(words: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(row, depth, n) for every beginning of `depth` words that `n` >= `least`
    suffixes have, `row` being one of them. `words` has a line for each depth.

    A quicksort of pointers to the suffixes, one word at a time: those whose word
    at the current depth is smaller or larger than the pivot's are sorted on, and
    the size of the part with an equal one is the count of a beginning, which is
    then sorted by the next word. Parts that are too small are given up, and short
    ones are counted out at once. A word below 0 is the end of a suffix."""
    parts = [(np.arange(words.shape[1], dtype=np.int32), times, 0)]
    while parts:
        rows, n, depth = parts.pop()
        column = words[depth].take(rows)
        if len(rows) > _SHORT:
            pivots = [int(column[len(column) // 2])]
            for side in (column < pivots[0], column > pivots[0]):
                if (beside := n[side]).sum() >= least:
                    parts.append((rows[side], beside, depth))
        else:
            sizes: dict[int, int] = {}
            for word, k in zip(column.tolist(), n.tolist()):
                sizes[word] = sizes.get(word, 0) + k
            pivots = [word for word, k in sizes.items() if k >= least]
        for pivot in pivots:
            equal = column == pivot
            alike = n[equal]
            if pivot >= 0 and (size := int(alike.sum())) >= least:
                same = rows[equal]
                yield int(same[0]), depth + 1, size
                if depth + 1 < len(words):
                    parts.append((same, alike, depth + 1))


def _numbered(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, pa.Array, list[str]]:
    """The number of each suffix's word at each depth, -1 beyond its end; the words
    in the order of their numbers; the first and the last suffix.

    `texts` hold `size` suffixes, one to a line. Split into words they take several
    times their space, so only a block of them is split at a time."""
    words = np.full((_WORDS + 1, size), -1, np.int32)
    ends, edges, found = [], [0], []
    for block in pa.table([texts], ["text"]).to_batches(max_chunksize=1 + len(texts) * _BLOCK_BYTES // texts.nbytes):
        suffixes = pc.split_pattern(block["text"].cast(pa.string()), "\n").flatten()
        ends += (end.as_py() for end in pc.min_max(suffixes).values())
        lists = pc.split_pattern(suffixes, " ")
        encoded = lists.flatten().dictionary_encode()
        numbers, starts = encoded.indices.to_numpy(), lists.offsets.to_numpy()
        for depth, line in enumerate(words):
            # After the last closing space comes one more, empty text.
            real = np.flatnonzero(starts[1:] - starts[:-1] > depth + 1)
            line[edges[-1] + real] = numbers[starts[real] + depth]
        edges.append(edges[-1] + len(suffixes))
        found.append(encoded.dictionary)
    # So far each block has numbers of its own. Those of all words replace them; -1 stays.
    names = pa.chunked_array(found).dictionary_encode()
    for (a, b), block in zip(pairwise(edges), names.chunks):
        words[:, a:b] = np.append(block.indices.to_numpy(), -1)[words[:, a:b]]
    return words, names.chunk(0).dictionary, [min(ends), max(ends)]


def _count_range(rows: pa.Table, least: int) -> pa.Table:
    """Counts of the beginnings in one range of suffixes. The first and the last
    suffix may share theirs with the neighbouring ranges, so those are always
    given."""
    times = np.frombuffer(b"".join(rows["n"].to_pylist()), "<i8")
    words, names, ends = _numbered(rows["suffixes"], len(times))
    counts = {tuple(words[:depth, row].tolist()): n for row, depth, n in _partition_sizes(words, times, least)}
    for end in ends:
        beginning = tuple(pc.index(names, word).as_py() for word in end.split(" ")[:-1])
        alike = np.ones(len(times), bool)
        for depth, number in enumerate(beginning):
            alike &= words[depth] == number
            counts[beginning[: depth + 1]] = int(times[alike].sum())
    phrases = [" ".join(names.take(pa.array(beginning)).to_pylist()) for beginning in counts]
    return pa.table({"phrase": pa.array(phrases, pa.string()), "n": pa.array(counts.values(), pa.int64())})


def phrase_counts(docs: DataFrame, least: int = 30) -> DataFrame:
    """(lang, phrase, words, n): how often each phrase of up to four words occurs
    in `docs(lang, text)`, for those with `least` occurrences or more. The empty
    phrase of a language stands for all its words.

    Suffixes are dealt out by ranges of their leading words. A very common word or
    phrase fills several ranges; the ranges' counts of it are added up.
    """
    texts = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    found = _dealt(texts).groupBy("range").applyInArrow(lambda rows: _count_range(rows, least), "phrase string, n bigint")
    whole = found.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    parts = F.split("phrase", " ")
    return whole.select(
        F.url_decode(parts[0]).alias("lang"),
        F.array_join(F.slice(parts, 2, _WORDS), " ").alias("phrase"),
        (F.size(parts) - 1).alias("words"),
        "n",
    )


def collocations(docs: DataFrame, least: int = 30, covered_percent: int = 80, first: int = 2000) -> DataFrame:
    """The `first` collocations of each language in `docs(lang, text)`.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two
    parts), n (all words of the language) and score: 2,000,000 a / (l + r),
    rounded down, for the cut with the lowest score, the earliest of equal ones.
    Phrases of two to four words with `least` occurrences or more take part.
    Those that occur inside one longer phrase at least `covered_percent` percent
    of the time are left out.

    Words are in lower case as far as A-Z goes, and phrases never cross a stop or
    a line end. Ranks go by score, then by a, then by phrase. A missing language
    is `und`; a missing text has no words. Repeated rows count each; other columns
    are ignored. An empty table gives an empty result.
    """
    counts = materialize(phrase_counts(docs, least))
    candidates = counts.where("words >= 2")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    score = F.expr("cast(2000000 as decimal(20, 0)) * n div (cast(l as decimal(20, 0)) + r)")
    cuts = (
        candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
        .select("lang", "phrase", "n", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("right"))
        .join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", F.col("n").alias("a"))
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"
    )
    longer = candidates.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    exact = lambda c: F.col(c).cast("decimal(20, 0)")
    free = cuts.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * exact("longer") < covered_percent * exact("a"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.select("lang", F.row_number().over(order).cast("bigint").alias("rank"), "phrase", "a", "cut").where(F.col("rank") <= first)
    totals = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
