"""Finding benchmark items inside documents, with DataFrame functions only."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

BITS, BLOCKS = 64, 4
_WIDTH = BITS // BLOCKS
#: A block may differ in four bits: two are flipped on each side.
_ITEM_FLIPS, _WINDOW_FLIPS = 2, 2
MAX_DISTANCE = BLOCKS * (_ITEM_FLIPS + _WINDOW_FLIPS + 1) - 1


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-case runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(hashes: Column, words: int) -> Column:
    """One hash for each run of `words` words, in order."""
    count = F.size(hashes) - F.lit(words)
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(count, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(hashes, i + F.lit(k)) for k in range(words))),
    )
    return F.when(count >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _simhash(shingles: Column) -> Column:
    """64-bit fingerprint: a bit is set when over half of the shingles, each
    counted as often as it occurs, have it."""

    def more_than_half(bit: Column) -> Column:
        ones = F.filter(shingles, lambda s: F.call_function("getbit", s, bit) == 1)
        return 2 * F.size(ones) > F.size(shingles)

    masks = F.array(*(F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(BITS)))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        F.lit(0).cast("bigint"),
        lambda done, bit: F.when(more_than_half(bit), done.bitwiseOR(F.get(masks, bit))).otherwise(done),
    )


def _probes(frame: DataFrame, flips: int) -> DataFrame:
    """`frame` once for each block of its fingerprint and each value within
    `flips` bits of that block."""
    balls = [sum(1 << b for b in bits) for r in range(flips + 1) for bits in combinations(range(_WIDTH), r)]
    blocks = F.array(
        *(F.shiftrightunsigned("print", _WIDTH * k).bitwiseAND(F.lit((1 << _WIDTH) - 1)) for k in range(BLOCKS))
    )
    return (
        frame.select("*", F.posexplode(blocks).alias("block", "own"))
        .select("*", F.explode(F.array(*(F.lit(x).cast("bigint") for x in balls))).alias("flip"))
        .withColumn("value", F.col("own").bitwiseXOR(F.col("flip")))
        .drop("own", "flip")
    )


def _overlap(a: Column, b: Column) -> Column:
    """Shingles that two lists share, each as often as both have it."""
    times = lambda where, s: F.size(F.filter(where, lambda x: x == s))
    return F.aggregate(F.array_distinct(a), F.lit(0), lambda n, s: n + F.least(times(a, s), times(b, s)))


def _leaks_of_length(texts: DataFrame, items: DataFrame, words: int, similarity: float) -> DataFrame:
    """Leaks of the items whose shingles have `words` words."""
    items = items.select("item_id", "item_words", _shingles(F.col("hashes"), words).alias("item"))
    # Where an item would start, and how long it is, for each shingle it has.
    seeds = items.select("item_words", F.posexplode("item").alias("offset", "shingle")).distinct()
    found = (
        texts.select("text_id", _word_hashes(F.col("text")).alias("hashes"))
        .select("text_id", F.posexplode(_shingles(F.col("hashes"), words)).alias("at", "shingle"))
        .join(seeds, "shingle")
        .groupBy("text_id")
        .agg(F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "item_words")).alias("windows"))
    )

    def window_at(place: Column) -> Column:
        length = place["item_words"] - F.lit(words - 1)
        start = F.greatest(F.lit(0), F.least(place["start"], F.size("shingles") - length))
        return F.slice("shingles", start + F.lit(1), length)

    # Fingerprints take long to compute, so both sides are written once before
    # their probes multiply the rows.
    windows = materialize(
        texts.join(found, "text_id")
        .select("text_id", "windows", _word_hashes(F.col("text")).alias("hashes"))
        .select("text_id", "windows", _shingles(F.col("hashes"), words).alias("shingles"))
        .select(
            "text_id",
            F.explode(F.array_distinct(F.transform("windows", window_at))).alias("window"),
        )
        .withColumn("print", _simhash(F.col("window")))
    )
    items = materialize(items.withColumn("print", _simhash(F.col("item")))).withColumn("item_print", F.col("print"))
    distance = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print")))
    shared = _overlap(F.col("window"), F.col("item"))
    return (
        _probes(windows, _WINDOW_FLIPS)
        .join(_probes(items, _ITEM_FLIPS).drop("print"), ["block", "value"])
        .where(distance <= MAX_DISTANCE)
        .select("text_id", "item_id", "window", "item", distance.alias("distance"))
        .distinct()
        .withColumn("shared", shared)
        .withColumn("similarity", F.col("shared") / (F.size("window") + F.size("item") - F.col("shared")))
        .where(F.col("similarity") >= similarity)
        .groupBy("text_id", "item_id")
        .agg(F.max("similarity").alias("similarity"), F.min("distance").alias("distance"))
    )


def _text_id(text: Column) -> Column:
    return F.xxhash64(text)


def leaking_texts(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """(text_id, item_id, similarity, distance): benchmark items that stand in
    a text of `docs(text)`, where text_id is Spark's xxhash64 of the text.

    Words are lower-case runs of letters and digits. A window as long as an item
    leaks it when their shingles of `shingle_words` words, counted as often as
    they occur, have a weighted Jaccard similarity of at least `similarity`.

    A window without any shingle of an item has similarity zero, so windows are
    laid only where a document has an item's shingle, at the place where that
    item would stand. Each gets a SimHash fingerprint. Multi-index hashing then
    finds every item whose fingerprint lies within 19 bits: some block of 16
    bits differs in four bits at most, and all values that near are looked up.
    The exact similarity decides about each pair found. Equal shingles have equal
    fingerprints; at the lowest similarity, 0.8, about 1 window in 3,000 lies
    further away than 19 bits and is not found.

    An item shorter than a shingle is one shingle. Missing texts, and items
    without words, leak nothing; repeated items each count.
    """
    texts = docs.where("text is not null").select(_text_id(F.col("text")).alias("text_id"), "text")
    items = (
        benchmark.select("item_id", _word_hashes(F.col("text")).alias("hashes"))
        .withColumn("item_words", F.size("hashes"))
        .where("item_words > 0")
    )
    length = F.least(F.lit(shingle_words), F.col("item_words"))
    found = None
    # At most `shingle_words` different lengths.
    for (words,) in sorted(items.select(length).distinct().collect()):
        own = _leaks_of_length(texts, items.where(length == words), words, similarity)
        found = own if found is None else found.unionByName(own)
    return found if found is not None else texts.sparkSession.createDataFrame(
        [], "text_id bigint, item_id bigint, similarity double, distance int"
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """(doc_id, item_id, similarity, distance): one row for each document of
    `docs(doc_id, text)` and each benchmark item that it holds. Documents that
    hold none have no row. See `leaking_texts`."""
    return (
        docs.select("doc_id", _text_id(F.col("text")).alias("text_id"))
        .join(leaking_texts(docs, benchmark, **options), "text_id")
        .select("doc_id", "item_id", "similarity", "distance")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns.
    Rows without a text or a doc_id are judged like any other."""
    leaking = leaking_texts(docs, benchmark, **options).select(F.col("text_id").alias("_leaking")).distinct()
    return docs.join(leaking, _text_id(docs["text"]) == F.col("_leaking"), "left_anti")
