"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .components import connected_components

BITS = 64
HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text.

    A-Z are lower-cased and words are what stands between ASCII white space.
    Every run of `shingle_words` words counts once per occurrence; a shorter
    text is one shingle, and a text without words has fingerprint zero. A bit
    is set when more than half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, total = iter([b" ".join(words)]), 1
    else:
        total = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[k : k + total] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=total)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, _CHUNK):
        bits = np.unpackbits(hashes[start : start + _CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row of `docs(doc_id, text)`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _segments(max_distance: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """(shift, mask, flips) per segment of a fingerprint.

    Two fingerprints within `max_distance` bits differ in at most
    `max_distance // segments` bits of one segment at least, so looking up
    every value of that small ball in each segment finds every such pair.
    """
    radius, shift, out = max_distance // segments, 0, []
    for k in range(segments):
        width = BITS // segments + (k < BITS % segments)
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        out.append((shift, (1 << width) - 1, flips))
        shift += width
    return out


def close_fingerprints(prints: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """(a, b, distance): every pair of different values of `prints(fingerprint)`
    that differ in at most `max_distance` bits, with a < b.

    The values must be distinct. Each is stored once per segment under that
    segment's bits and looked up under every value of the Hamming ball around
    them; the whole distance of each match is then counted.
    """
    parts = _segments(max_distance, segments)

    def key(value, part):
        shift, mask, _ = part
        return F.shiftrightunsigned(value, shift).bitwiseAND(F.lit(mask))

    value = F.col("fingerprint")
    stored = prints.select(
        value.alias("b"), F.posexplode(F.array(*(key(value, p) for p in parts))).alias("segment", "bits")
    )
    balls = F.array(*(F.array(*(F.lit(x).cast("bigint") for x in p[2])) for p in parts))
    probes = (
        prints.select(value.alias("a"), F.posexplode(F.array(*(key(value, p) for p in parts))).alias("segment", "own"))
        .select("a", "segment", "own", F.explode(F.get(balls, F.col("segment"))).alias("flip"))
        .select("a", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("bits"))
    )
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        probes.join(stored, ["segment", "bits"])
        .where((F.col("a") < F.col("b")) & (distance <= max_distance))
        .select("a", "b", distance.alias("distance"))
        .distinct()
    )


def near_copy_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, segments: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of `docs(doc_id, text)`.

    Documents link when their fingerprints differ in at most `max_distance`
    bits; component_id is the smallest doc_id reachable by links, itself
    included. Other columns of `docs` are ignored.

    Equal fingerprints are first gathered into one value each, so a group of
    copies, however large, costs one row in the search. A missing or empty
    text has fingerprint zero and links like any other. A missing doc_id gets
    the component of its fingerprint; it is missing only when no document of
    that component has an id. Repeated rows each keep their row.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    values = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = close_fingerprints(values.select("fingerprint"), max_distance, segments).select("a", "b")
    reached = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = values.join(reached, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    grouped = linked.join(smallest, "component").select("fingerprint", "component_id")
    known = values.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return prints.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of `docs` with one document left of each near-copy group.

    The document with the group's smallest doc_id stays, with all its columns.
    Of rows that repeat that doc_id one stays. Rows without a doc_id stay,
    since no other document can stand for them by id.
    """
    groups = near_copy_groups(docs, shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(*docs.columns)
