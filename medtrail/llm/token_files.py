"""Token files with keyed access.

A folder of token files holds documents in ascending doc_id order:

- `ids-<shard>.bin`: the ids of the shard's documents in a row, as
  little-endian unsigned integers of 2 bytes, or 4 if some id needs them.
- `index-<shard>.npz`: a minimal perfect hash of the shard's doc_ids, and for
  each of them a fingerprint, its first record and how many records it has;
  `ends` holds where each record ends, in ids.
- `shards`: a Parquet table with one row per shard: its number, first doc_id,
  records, ids and bytes per id.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokenizing import encode_rows

_GOLDEN = 0x9E3779B97F4A7C15
_SHARDS = "shard int, first_id bigint, records bigint, ids bigint, width int"


def _mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """Well spread 64-bit values, different for different keys."""
    x = keys ^ np.uint64(salt * _GOLDEN & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of different 64-bit keys, as levels of bits.

    A key that has a place of a level to itself stays there; the others go on
    to the next level, about two bits for each key that is left.
    """
    levels, left = [], keys
    while len(left):
        size = max(64, 2 * len(left))
        places = _mixed(left, len(levels) + 1) % np.uint64(size)
        taken = np.bincount(places.astype(np.int64), minlength=size)
        levels.append(taken == 1)
        left = left[taken[places.astype(np.int64)] > 1]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, from 0 without gaps; -1 where no level has it."""
    slots, open_, before = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for number, level in enumerate(levels, start=1):
        ranks = np.cumsum(level)
        places = (_mixed(keys[open_], number) % np.uint64(len(level))).astype(np.int64)
        here = level[places]
        slots[open_[here]] = before + ranks[places[here]] - 1
        open_, before = open_[~here], before + int(ranks[-1])
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0) >> np.uint64(32)).astype(np.uint32)


def _index(doc_ids: np.ndarray, missing: int, ends: np.ndarray) -> bytes:
    """The index of sorted doc_ids, of which the first `missing` have no value."""
    keys, first, copies = np.unique(doc_ids[missing:].view(np.uint64), return_index=True, return_counts=True)
    levels = build_hash(keys)
    slots = find_slots(levels, keys)
    by_slot = np.argsort(slots)
    out = io.BytesIO()
    np.savez(
        out,
        sizes=np.array([len(x) for x in levels], np.int64),
        levels=np.packbits(np.concatenate(levels)) if levels else np.empty(0, np.uint8),
        fingerprints=_fingerprints(keys)[by_slot],
        first=(first + missing)[by_slot],
        copies=copies[by_slot],
        ends=ends,
    )
    return out.getvalue()


class _Shard:
    """Keyed access to one shard's files."""

    def __init__(self, files: fs.FileSystem, root: str, shard: int, width: int):
        with files.open_input_file(f"{root}/index-{shard:06d}.npz") as f:
            saved = np.load(io.BytesIO(f.read()))
        sizes = saved["sizes"]
        bits = np.unpackbits(saved["levels"], count=int(sizes.sum())).astype(bool)
        self._levels = np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else []
        self._fingerprints, self._first, self._copies = saved["fingerprints"], saved["first"], saved["copies"]
        self.ends = saved["ends"]
        self._width, self._ids = width, files.open_input_file(f"{root}/ids-{shard:06d}.bin")

    def records(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which key, record) for every record of the keys that are there."""
        slots = find_slots(self._levels, keys)
        there = np.flatnonzero(slots >= 0)
        there = there[self._fingerprints[slots[there]] == _fingerprints(keys[there])]
        copies = self._copies[slots[there]]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(there, copies), np.repeat(self._first[slots[there]], copies) + within

    def ids(self, record: int) -> tuple[int, bytes]:
        """(ids before it in the shard, its ids with four bytes each)"""
        start = int(self.ends[record - 1]) if record else 0
        found = self._ids.read_at((int(self.ends[record]) - start) * self._width, start * self._width)
        return start, np.frombuffer(found, f"<u{self._width}").astype("<u4").tobytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_bytes: int = 4) -> None:
    """Encode `docs(doc_id, text)` with the tokenizer file and write the token
    files described above to `folder`, which all nodes share.

    Each document closes with `end_id`. Documents are dealt out by ranges of
    doc_id, and each task writes one shard as it goes, under a name of its own
    that it changes when the shard is complete, so a task that runs again
    leaves the same file. A missing text is empty. Rows without a doc_id come
    first and cannot be looked up; rows that repeat one are found together. An
    empty table gives a folder without shards. `id_bytes` may be 2 for a
    vocabulary of up to 65,536 ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        shard, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        doc_ids, missing, lengths, out = [], 0, [], None
        for keys, ids in encode_rows(batches, tokenizer, end_id):
            if out is None:
                files.create_dir(root, recursive=True)
                out = files.open_output_stream(f"{root}/.{own}.bin")
            doc_ids.append(keys.fill_null(0).to_numpy(zero_copy_only=False))
            missing += keys.null_count
            lengths.append(np.array([len(x) // 4 for x in ids]))
            out.write(np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes())
        if out is None:
            return
        out.close()
        keys, ends = np.concatenate(doc_ids), np.cumsum(np.concatenate(lengths))
        with files.open_output_stream(f"{root}/.{own}.npz") as f:
            f.write(_index(keys, missing, ends))
        files.move(f"{root}/.{own}.bin", f"{root}/ids-{shard:06d}.bin")
        files.move(f"{root}/.{own}.npz", f"{root}/index-{shard:06d}.npz")
        first = int(keys[missing]) if missing < len(keys) else None
        row = {"shard": shard, "first_id": first, "records": len(keys), "ids": int(ends[-1]), "width": id_bytes}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("records", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())]))

    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(run, _SHARDS)
        .write.parquet(f"{folder}/shards")
    )


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """(doc_id, start, ids) for the documents of `keys(doc_id)` in the token
    files of `folder`.

    `start` counts the ids of all documents before it; `ids` holds the
    document's ids as little-endian unsigned 32-bit integers. A key that is
    not there has no row, and repeated keys count once. Each key goes to the
    shard whose range holds it and finds its record by the shard's hash. The
    driver holds one row per shard.
    """
    shards = spark.read.schema(_SHARDS).parquet(f"{folder}/shards").sort("shard").toPandas()
    before = dict(zip(shards["shard"], shards["ids"].cumsum() - shards["ids"]))
    width = dict(zip(shards["shard"], shards["width"]))
    named = shards[shards["first_id"].notna()]
    firsts, numbers = named["first_id"].to_numpy(np.int64), named["shard"].to_numpy(np.int32)

    @F.arrow_udf("int")
    def shard_of(doc_ids: pa.Array) -> pa.Array:
        at = np.searchsorted(firsts, doc_ids.to_numpy(zero_copy_only=False), side="right") - 1
        return pa.array(numbers[np.maximum(at, 0)], pa.int32(), mask=at < 0)

    def read(group: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = group[0].as_py()
        files, root = fs.FileSystem.from_uri(folder)
        shard = _Shard(files, root, number, width[number])
        for batch in batches:
            wanted = batch.column(0).to_numpy()
            which, records = shard.records(wanted.view(np.uint64))
            for at in range(0, len(which), 1000):
                found = [shard.ids(int(r)) for r in records[at : at + 1000]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(wanted[which[at : at + 1000]]),
                        pa.array([before[number] + start for start, _ in found], pa.int64()),
                        pa.array([ids for _, ids in found], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    schema = "doc_id bigint, start bigint, ids binary"
    if not len(numbers):
        return spark.createDataFrame([], schema)
    return (
        keys.select(F.col("doc_id").cast("bigint").alias("doc_id"))
        .where("doc_id is not null")
        .distinct()
        .withColumn("shard", shard_of("doc_id"))
        .where("shard is not null")
        .groupBy("shard")
        .applyInArrow(read, schema)
    )
