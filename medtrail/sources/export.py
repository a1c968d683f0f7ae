"""JSON export of result tables.

Each row becomes one JSON object written as a JSON line by the executors;
nothing passes through the driver. Timelines carry a sparse `meta` map of
day flags: on care days `hospital` plus, on hospital days, the phase name
set to true; pharmacy days carry an empty map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_flags(hospital: Column, phase: Column) -> Column:
    """Sparse flag map: {'hospital': flag} plus {phase: true} when set."""
    base = F.create_map(F.lit("hospital"), hospital)
    with_phase = F.map_concat(base, F.create_map(phase, F.lit(True)))
    return F.when(phase.isNull(), base).otherwise(with_phase)


def care_timeline_records(timeline: DataFrame) -> DataFrame:
    """Care timeline rows as export records: lidano, date, meta, amounts."""
    return timeline.select(
        "lidano",
        "date",
        day_flags(F.col("hospital"), F.col("phase")).alias("meta"),
        "totaal",
        "perstus",
        "ziv",
    )


def pharmacy_timeline_records(timeline: DataFrame) -> DataFrame:
    """Pharmacy timeline rows as export records, with an empty `meta` map."""
    empty = F.create_map().cast("map<string,boolean>")
    return timeline.select("lidano", "date", empty.alias("meta"), "claims", "totaal", "perstus", "ziv")


def export_json(records: DataFrame, path: str, keys: tuple[str, ...]) -> DataFrame:
    """Write a table as JSON lines (one object per row, all columns; decimals
    as JSON numbers) under `path`, which must not exist yet. Returns the
    written records read back as (keys..., json)."""
    records.select(F.to_json(F.struct(*records.columns)).alias("json")).write.mode("errorifexists").text(path)
    written = records.sparkSession.read.text(path)
    return written.select(
        *[F.get_json_object("value", f"$.{k}").alias(k) for k in keys], F.col("value").alias("json")
    )


def export_care_timeline_json(timeline: DataFrame, path: str) -> DataFrame:
    """Write the care timeline as JSON lines; return (lidano, date, json)."""
    return export_json(care_timeline_records(timeline), path, ("lidano", "date"))


def export_pharmacy_timeline_json(timeline: DataFrame, path: str) -> DataFrame:
    """Write the pharmacy timeline as JSON lines; return (lidano, date, json)."""
    return export_json(pharmacy_timeline_records(timeline), path, ("lidano", "date"))
