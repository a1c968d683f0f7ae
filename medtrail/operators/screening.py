"""Yearly drug baskets and drug-combination screening.

A basket is every drug class (ATC) dispensed to a member in one calendar
year (the first four characters of the service day), one entry per claim;
an unresolved product counts as 'NA'. A rule is a set of groups of ATC
codes; a basket matches when it holds at least one code of every group.
Only the same calendar year combines.

Scale: claims are first reduced to (year, lidano, atc) counts with partial
aggregation, so no step ever gathers a member-year's claims. Screening joins
each class to the rules and gathers per basket only the rule groups it hits,
bounded by the rule table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import year_of
from .enrich import probe_key

NOT_AVAILABLE = "NA"

# Built-in interaction rules, in evaluation order: (rule id, order, group,
# ATC code, comment).
BUILTIN_RULES = (
    ("2", 1, 1, "N02BA01", "Test filter with known ATC code N02BA01"),
    ("Min_3a Co-trimoxazol met coumarines", 2, 1, "J01EE01",
     "Effect van coumarines wordt versterkt met risico op bloeding"),
    ("Min_3a Co-trimoxazol met coumarines", 2, 2, "B01AA04",
     "Effect van coumarines wordt versterkt met risico op bloeding"),
    ("Min_3a Co-trimoxazol met coumarines", 2, 2, "B01AA07",
     "Effect van coumarines wordt versterkt met risico op bloeding"),
)

RULE_SCHEMA = "rule_id string, rule_order int, group_no int, atc string, comment string"


def builtin_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(BUILTIN_RULES), RULE_SCHEMA)


def claim_classes(pharmacy: DataFrame, atc_dict: DataFrame, *keep: str) -> DataFrame:
    """(year, lidano, atc) and the columns to keep per pharmacy claim, 'NA' when
    the product does not resolve (no value, zero-padded or unknown)."""
    a = atc_dict.select(F.col("product").alias("_p"), F.col("atc").alias("_atc"))
    return (
        pharmacy.select("lidano", "baDat", *keep, probe_key("farmprod", ["lidano", "baDat"]).alias("_key"))
        .join(a, F.col("_key") == F.col("_p"), "left")
        .select(
            *keep,
            year_of(F.col("baDat")).alias("year"),
            "lidano",
            F.coalesce(F.col("_atc"), F.lit(NOT_AVAILABLE)).alias("atc"),
        )
    )


def class_counts(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """(year, lidano, atc, n): claims per code of each member-year."""
    return claim_classes(pharmacy, atc_dict).groupBy("year", "lidano", "atc").agg(
        F.count(F.lit(1)).alias("n")
    )


def yearly_drug_baskets(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """(year, lidano, atcs): the basket with one entry per claim, sorted.

    Built from per-code counts: the gathered list holds each distinct code
    once with its count, and the repeats are expanded in a projection.
    """
    pairs = F.sort_array(F.collect_list(F.struct("atc", "n")))
    return (
        class_counts(pharmacy, atc_dict)
        .groupBy("year", "lidano")
        .agg(pairs.alias("_pairs"))
        .select(
            "year",
            "lidano",
            F.flatten(F.transform("_pairs", lambda x: F.array_repeat(x["atc"], x["n"].cast("int")))).alias("atcs"),
        )
    )


def rule_table(rules: DataFrame) -> DataFrame:
    """One row per code of a rule: (code, hit), where `hit` names the rule, the
    group that the code belongs to and how many groups the rule has."""
    per_rule = rules.groupBy("rule_id").agg(
        F.min("rule_order").alias("rule_order"),
        F.min("comment").alias("comment"),
        F.count_distinct("group_no").alias("groups"),
    )
    return rules.select("rule_id", "group_no", F.col("atc").alias("code")).join(per_rule, "rule_id").select(
        "code", F.struct("rule_order", "rule_id", "comment", "groups", "group_no").alias("hit")
    )


def _matched_rules(pharmacy: DataFrame, atc_dict: DataFrame, rules: DataFrame, only_matches: bool) -> DataFrame:
    """(year, lidano, matched) per basket, with the rules it matches in rule
    order (rule_order, then rule_id).

    The claims are read and shuffled once: each claim's class meets the rules,
    and one aggregate per member-year gathers the different groups hit, at most
    as many as the rule table has. With `only_matches`, classes of no rule
    never reach the shuffle.
    """
    classes = claim_classes(pharmacy, atc_dict)
    hits = (
        classes.join(rule_table(rules), F.col("atc") == F.col("code"), "inner" if only_matches else "left")
        .groupBy("year", "lidano")
        .agg(F.collect_set("hit").alias("hits"))
    )
    same_rule = lambda r: F.filter("hits", lambda h: h["rule_id"] == r["rule_id"])
    found = F.array_distinct(
        F.transform(
            F.filter("hits", lambda h: F.size(same_rule(h)) == h["groups"]),
            lambda h: F.struct(h["rule_order"].alias("rule_order"), h["rule_id"].alias("rule_id"), h["comment"].alias("comment")),
        )
    )
    matched = hits.select("year", "lidano", F.sort_array(found).alias("matched"))
    return matched.filter(F.size("matched") > 0) if only_matches else matched


def screen_baskets(
    pharmacy: DataFrame, atc_dict: DataFrame, rules: DataFrame, only_matches: bool = False
) -> DataFrame:
    """One row per basket: matching rule ids and comments in rule order;
    empty lists when nothing matches."""
    return _matched_rules(pharmacy, atc_dict, rules, only_matches).select(
        "year", "lidano", F.col("matched.rule_id").alias("rule_ids"), F.col("matched.comment").alias("comments")
    )


def screen_drug_combinations(
    spark: SparkSession,
    pharmacy: DataFrame,
    atc_dict: DataFrame,
    only_matches: bool = False,
) -> DataFrame:
    """Baskets screened with the built-in rules: (year, lidano, comments)."""
    return screen_baskets(pharmacy, atc_dict, builtin_rules(spark), only_matches).select("year", "lidano", "comments")


def screen_with_predicates(
    baskets: DataFrame, rules: list[tuple[str, str, Callable[[Column], Column]]]
) -> DataFrame:
    """Screen basket lists with free-form predicates.

    `rules` are (rule id, comment, predicate) in evaluation order; a
    predicate maps the basket's `atcs` array column to a boolean Column, e.g.
    ``lambda atcs: F.array_contains(atcs, "N02BA01")``. Returns (year,
    lidano, rule_ids, comments), one row per basket, in one projection.
    For rules that are sets of code groups, `screen_baskets` is the scalable
    form: it never needs the basket lists.
    """
    atcs = F.col("atcs")
    ids = F.array_compact(F.array(*[F.when(p(atcs), F.lit(r)) for r, _, p in rules]))
    comments = F.array_compact(F.array(*[F.when(p(atcs), F.lit(c)) for _, c, p in rules]))
    return baskets.select("year", "lidano", ids.alias("rule_ids"), comments.alias("comments"))


def screening_summary(pharmacy: DataFrame, atc_dict: DataFrame, rules: DataFrame) -> DataFrame:
    """Per year and rule: the number of members whose basket it matches."""
    return (
        _matched_rules(pharmacy, atc_dict, rules, only_matches=True)
        .select("year", F.explode("matched").alias("rule"))
        .groupBy("year", "rule.rule_id")
        .agg(F.min("rule.comment").alias("comment"), F.count(F.lit(1)).alias("members"))
    )


# A member-year with at least this many distinct drug classes counts as
# polypharmacy.
POLYPHARMACY_CLASSES = 5


def yearly_polypharmacy(pharmacy: DataFrame, atc_dict: DataFrame, threshold: int = POLYPHARMACY_CLASSES) -> DataFrame:
    """Per member-year: claims, distinct resolved drug classes ('NA', '-' and
    '' are none) and whether the count reaches `threshold`. Built on the
    per-code counts, so nothing gathers a member-year's claims."""
    counts = class_counts(pharmacy, atc_dict)
    return counts.groupBy("year", "lidano").agg(
        F.sum("n").alias("claims"),
        F.count_if(~F.col("atc").isin(NOT_AVAILABLE, "-", "")).alias("classes"),
    ).select("year", "lidano", "claims", "classes", (F.col("classes") >= threshold).alias("polypharmacy"))
