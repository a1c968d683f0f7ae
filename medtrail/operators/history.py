"""One history per member from care and pharmacy claims together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_value
from .amounts import cost_columns, cost_sums, with_cost_parts
from .enrich import add_drug_attributes, probe_key
from .timelines import hospital_flag, phase


def member_history(care: DataFrame, pharmacy: DataFrame, procedures: DataFrame, drugs: DataFrame) -> DataFrame:
    """One row per member-day with a claim of either kind.

    Columns: lidano, date, hospital, phase, totaal, perstus, ziv, and the
    different procedures, drug classes and drug names of the day, each a sorted
    list without empty texts. Hospital phases follow the member's care days
    only; a day without care has no phase and is no hospital day.

    Both tables are added up together, with partial aggregation, so a member-day
    is one row from the first shuffle on and its lists hold no more than the code
    files have.
    """
    named = procedures.select(F.col("code").alias("_key"), F.col("description").alias("procedure"))
    treated = (
        with_cost_parts(care, "lidano", "baDat", "hnummer", probe_key("prestatie", ["lidano", "baDat"]).alias("_key"))
        .join(named, "_key", "left")
        .drop("_key")
        .withColumn("care", F.lit(True))
    )
    dispensed = add_drug_attributes(with_cost_parts(pharmacy, "lidano", "baDat", "farmprod"), drugs).drop("farmprod")
    texts = lambda c: F.array_sort(F.collect_set(F.when(has_value(F.col(c)), F.col(c))))
    treated_day = F.bool_or("care").alias("care")
    days = (
        treated.unionByName(dispensed, allowMissingColumns=True)
        .groupBy("lidano", "baDat")
        .agg(
            treated_day, hospital_flag(), *cost_sums(),
            texts("procedure").alias("procedures"), texts("atc").alias("atcs"), texts("name").alias("drugs"),
        )
        .withColumn("hospital", F.when(F.col("care"), F.col("hospital")))
    )
    beside = lambda step: F.expr(f"coalesce({step}(hospital) IGNORE NULLS OVER (PARTITION BY lidano ORDER BY baDat), false)")
    staged = days.select("*", beside("lag").alias("_prev"), beside("lead").alias("_next"))
    return staged.select(
        "lidano",
        F.col("baDat").alias("date"),
        F.coalesce("hospital", F.lit(False)).alias("hospital"),
        phase(F.col("_prev"), F.col("hospital"), F.col("_next")).alias("phase"),
        *cost_columns(),
        "procedures",
        "atcs",
        "drugs",
    )
