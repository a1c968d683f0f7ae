"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def contiguous_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row of `docs(doc_id, text)`.

    Documents in ascending doc_id order are cut into `shards` runs at equal
    byte targets: a document goes where the middle of its bytes falls, so a
    shard misses its target by at most half a document on either side. `size`
    is the text's UTF-8 bytes plus one (for a separator); a missing text has no
    bytes. `slot` counts from 0 inside a shard without gaps. A missing doc_id
    sorts first, and rows that repeat a doc_id stand next to each other. An
    empty table gives an empty result. Other columns of `docs` are ignored.

    Only ids, sizes and checksums are moved. They are dealt out by ranges of
    doc_id and written once, so the ranges stay as they are if executors are
    lost; one total per range then gives every range its global offset.
    """
    text = F.coalesce("text", F.lit(""))
    ranges = materialize(
        docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
        .repartitionByRange("doc_id")
        .withColumn("range", F.spark_partition_id())
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    offsets = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"),
    )
    inside = Window.partitionBy("range").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    running = ranges.select(
        "*", F.sum("size").over(inside).alias("bytes_up_to"), F.count(F.lit(1)).over(inside).alias("rows_up_to")
    )
    middle = F.col("bytes_before") + F.col("bytes_up_to") - F.col("size") / 2
    # One row per range: no more than spark.sql.shuffle.partitions.
    placed = running.join(F.broadcast(offsets), "range").select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.lit(shards - 1), F.floor(middle / F.col("all_bytes") * shards)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("rows_up_to")).alias("place"),
    )
    # One row per shard.
    first = F.broadcast(placed.groupBy("shard").agg(F.min("place").alias("first")))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )
