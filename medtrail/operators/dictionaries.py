"""Product dictionaries: drug class (ATC) and drug name per product code.

Precedence: the current catalog wins; the legacy catalog fills products the
current one lacks. On each side the last line of a product wins. A legacy
entry whose winning value is '-' means 'unknown' and is dropped; the current
catalog's values are kept as found, '-' and '' included. The name and class
dictionaries therefore cover different product sets.

Everything is a grouped aggregate plus a left-anti join, so nothing is
collected; Spark broadcasts the small side of the anti join when it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "-"


def dedupe_dictionary(entries: DataFrame, key: str, value: str, order) -> DataFrame:
    """One value per key: the entry with the highest `order` (the last line)
    wins. A grouped aggregate with partial aggregation; nothing is collected."""
    return entries.groupBy(key).agg(F.max_by(value, order).alias(value))


def legacy_side(legacy: DataFrame, value: str) -> DataFrame:
    """Legacy catalog entries: last line per product wins, then '-' is dropped."""
    return dedupe_dictionary(legacy, "product", value, "line_no").filter(
        ~F.coalesce(F.col(value) == F.lit(UNKNOWN), F.lit(False))
    )


def current_side(current: DataFrame, value: str) -> DataFrame:
    """Current catalog entries that have the field: last (line, position) wins."""
    return dedupe_dictionary(
        current.filter(F.col(value).isNotNull()), "product", value, F.struct("line_no", "position")
    )


def _is_known(c: str) -> Column:
    return ~F.coalesce(F.col(c) == F.lit(UNKNOWN), F.lit(False))


def drug_dictionary(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Both dictionaries in one table: product, atc, name, has_atc, has_name.

    Each catalog is aggregated once per product (class and name together)
    and the two sides meet in one full outer join, so claims need a single
    join to get both attributes. `has_atc` / `has_name` say whether the
    product is in the class / name dictionary.
    """
    cur_order = F.struct("line_no", "position")
    cur = current.groupBy("product").agg(
        F.max_by("atc", F.when(F.col("atc").isNotNull(), cur_order)).alias("_ca"),
        F.bool_or(F.col("atc").isNotNull()).alias("_has_ca"),
        F.max_by("name", F.when(F.col("name").isNotNull(), cur_order)).alias("_cn"),
        F.bool_or(F.col("name").isNotNull()).alias("_has_cn"),
    )
    old = legacy.groupBy("product").agg(
        F.max_by("atc", "line_no").alias("_la"),
        F.max_by("name", "line_no").alias("_ln"),
        F.lit(True).alias("_in_legacy"),
    )
    both = cur.join(old, "product", "full")
    has_ca = F.coalesce(F.col("_has_ca"), F.lit(False))
    has_cn = F.coalesce(F.col("_has_cn"), F.lit(False))
    in_legacy = F.coalesce(F.col("_in_legacy"), F.lit(False))
    legacy_atc = in_legacy & _is_known("_la")
    legacy_name = in_legacy & _is_known("_ln")
    return both.select(
        "product",
        F.when(has_ca, F.col("_ca")).when(legacy_atc, F.col("_la")).alias("atc"),
        F.when(has_cn, F.col("_cn")).when(legacy_name, F.col("_ln")).alias("name"),
        (has_ca | legacy_atc).alias("has_atc"),
        (has_cn | legacy_name).alias("has_name"),
    ).filter(F.col("has_atc") | F.col("has_name"))


def atc_entries(drugs: DataFrame) -> DataFrame:
    """product -> atc rows of a drug dictionary."""
    return drugs.filter("has_atc").select("product", "atc")


def name_entries(drugs: DataFrame) -> DataFrame:
    """product -> name rows of a drug dictionary."""
    return drugs.filter("has_name").select("product", "name")


def build_atc_dictionary(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """product -> atc, one row per product (integer text without zeros)."""
    return atc_entries(drug_dictionary(legacy, current))


def build_drug_name_dictionary(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """product -> name, one row per product, names kept exactly."""
    return name_entries(drug_dictionary(legacy, current))


def dictionary_disagreements(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """Products both catalogs classify, with different ATC texts."""
    old = legacy_side(legacy, "atc").withColumnRenamed("atc", "legacy_atc")
    cur = current_side(current, "atc").withColumnRenamed("atc", "current_atc")
    return old.join(cur, "product").filter(
        ~F.col("legacy_atc").eqNullSafe(F.col("current_atc"))
    )
