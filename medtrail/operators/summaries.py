"""Dataset summaries, usage reports and data-quality reports.

All are grouped aggregates with partial aggregation; distinct counts are
exact unless the name says approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import has_value, int32_text, year_of
from ..sources.claim_files import first_receipts
from .amounts import cost_sums, daily_amounts, with_cost_parts
from ..functions.money import cents_to_money
from .enrich import probe_key
from .screening import NOT_AVAILABLE

QUANTILES = (0.5, 0.9, 0.99)


def members(care: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Distinct member ids over both claim tables (exact text)."""
    return care.select("lidano").union(pharmacy.select("lidano")).distinct()


def dataset_info(care: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """One row: n_persons, nrGezo (care rows), nrFarma (pharmacy rows).

    Both tables are scanned once: rows are tagged with their source and
    reduced per member first, then counted.
    """
    tagged = care.select("lidano", F.lit(1).alias("_c"), F.lit(0).alias("_f")).union(
        pharmacy.select("lidano", F.lit(0).alias("_c"), F.lit(1).alias("_f"))
    )
    per_member = tagged.groupBy("lidano").agg(F.sum("_c").alias("_c"), F.sum("_f").alias("_f"))
    return per_member.agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("nrGezo"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("nrFarma"),
    )


def procedure_usage(care: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per procedure code: description, claims, distinct members, total cost."""
    usage = (
        with_cost_parts(care, "prestatie", "lidano")
        .groupBy("prestatie")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_distinct("lidano").alias("members"),
            cost_sums()[0],
        )
    )
    d = procedures.select(F.col("code").alias("prestatie"), "description")
    return usage.join(d, "prestatie", "left").select(
        "prestatie",
        F.coalesce("description", F.lit("")).alias("description"),
        "claims",
        "members",
        cents_to_money(F.col("_tt")).alias("totaal"),
    )


def drug_class_usage(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Per year and ATC code ('NA' unresolved): claims, members, total cost."""
    a = atc_dict.select(F.col("product").alias("_prod"), F.col("atc").alias("_atc"))
    keyed = with_cost_parts(
        pharmacy, "lidano", "baDat", probe_key("farmprod", ["lidano", "baDat"]).alias("_key")
    )
    rows = keyed.join(a, F.col("_key") == F.col("_prod"), "left")
    return (
        rows.select(
            year_of(F.col("baDat")).alias("year"),
            F.coalesce("_atc", F.lit(NOT_AVAILABLE)).alias("atc"),
            "lidano",
            "_t",
            "_p",
            "_g",
        )
        .groupBy("year", "atc")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_distinct("lidano").alias("members"),
            *cost_sums(),
        )
        .select("year", "atc", "claims", "members", cents_to_money(F.col("_tt")).alias("totaal"))
    )


def unresolved_drug_products(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Non-empty product codes without an ATC entry, with claims, members and
    whether the code would resolve once written as a plain integer."""
    keys = atc_dict.select(F.col("product").alias("_k"))
    counted = (
        pharmacy.filter(has_value(F.col("farmprod")))
        .groupBy("farmprod")
        .agg(F.count(F.lit(1)).alias("claims"), F.count_distinct("lidano").alias("members"))
    )
    unresolved = counted.join(keys, F.col("farmprod") == F.col("_k"), "left_anti")
    plain = unresolved.withColumn("_plain", int32_text(F.col("farmprod")))
    return plain.join(keys, F.col("_plain") == F.col("_k"), "left").select(
        "farmprod", "claims", "members", F.col("_k").isNotNull().alias("resolves_unpadded")
    )


def approx_distinct_members_per_year(care: DataFrame, pharmacy: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct members per year (HyperLogLog++, relative standard
    deviation `rsd`): mergeable sketches, no exact distinct shuffle."""
    ids = care.select("baDat", "lidano").union(pharmacy.select("baDat", "lidano"))
    return ids.groupBy(year_of(F.col("baDat")).alias("year")).agg(
        F.approx_count_distinct("lidano", rsd).cast("double").alias("members")
    )


def approx_daily_cost_quantiles(care: DataFrame, pharmacy: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of daily total cost per member-day, by source.

    Uses Spark's mergeable quantile summaries; the rank error is at most
    1 / accuracy.
    """
    days = daily_amounts(care, "care").unionByName(daily_amounts(pharmacy, "pharmacy"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_source = days.groupBy("source").agg(
        F.percentile_approx(F.col("totaal").cast("double"), qs, accuracy).alias("_v")
    )
    return per_source.select(
        "source",
        F.posexplode("_v").alias("_i", "value"),
    ).select("source", F.element_at(qs, F.col("_i") + 1).alias("q"), "value")


def delivery_lag_summary(checked: DataFrame) -> DataFrame:
    """Per kind and receipt month: delivered claims and their delay in days.

    Input: validated delivery lines (see `validate_deliveries`). Only valid
    lines, each (file, line_no) from its first receipt, whose service day
    is a real calendar day written yyyyMMdd. The receipt day is taken in
    UTC whatever the session time zone.
    """
    from ..layouts import LAYOUTS

    first = first_receipts(checked.filter("valid"))
    fields = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), "\t", -1)
    day_text = F.when(
        F.col("kind") == "care", F.get(fields, LAYOUTS["care"].position("baDat"))
    ).otherwise(F.get(fields, LAYOUTS["pharmacy"].position("baDat")))
    day = F.try_to_date(day_text, "yyyyMMdd")
    real = day_text.rlike(r"\A[0-9]{8}\z") & (F.date_format(day, "yyyyMMdd") == day_text)
    received_day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return (
        first.select("kind", day_text.alias("_d"), day.alias("_day"), real.alias("_ok"), received_day.alias("_rd"))
        .filter("_ok")
        .select(
            "kind",
            F.date_format("_rd", "yyyy-MM").alias("month"),
            F.datediff("_rd", "_day").alias("_lag"),
        )
        .groupBy("kind", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("_lag").alias("min_lag"),
            F.max("_lag").alias("max_lag"),
            F.avg("_lag").cast("double").alias("mean_lag"),
        )
    )
