"""What members were dispensed, and when: risky combinations within a sliding
period, and medication around hospital stays.

A dispensing is a pharmacy claim on a real calendar day (written yyyyMMdd)
whose exact product code has a drug class. Claims are first reduced to one row
per member, class and day, with partial aggregation, so a member holding a
large share of all claims counts no more than calendar days allow. Everything
after that is keyed by member and class, or by member and a stretch of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import cents_to_money
from ..functions.text import calendar_day, has_value
from ..layouts import UNLINKED_MEMBER
from .amounts import cost_sums, with_cost_parts
from .screening import rule_table
from .timelines import hospital_stay_episodes

#: Days between two dispensings of an unbroken treatment at most: three-month
#: packs, and some delay.
TREATMENT_GAP_DAYS = 120
#: Drugs this many days back still count as recent.
RECENT_DAYS = 90


def linked() -> Column:
    """Whether a row belongs to one person: the unlinked pseudonym stands for many."""
    return (F.col("lidano") != F.lit(UNLINKED_MEMBER)).alias("linked")


def dispensings(pharmacy: DataFrame, products: DataFrame, *keep: str) -> DataFrame:
    """(lidano, day), the columns to keep and those of `products(product, ...)`
    for every dispensed claim of one of these products."""
    sold = pharmacy.filter(has_value(F.col("farmprod"))).select(
        "lidano", calendar_day(F.col("baDat")).alias("day"), F.col("farmprod").alias("product"), *keep
    )
    return sold.filter("day is not null").join(products, "product")


def classified(drugs: DataFrame) -> DataFrame:
    """The entries of a drug dictionary with a usable class ('-' and '' are none)."""
    return drugs.filter(has_value(F.col("atc")) & (F.col("atc") != F.lit("-")))


def _text(day: str) -> Column:
    return F.date_format(day, "yyyyMMdd")


def dated_interaction_alerts(
    pharmacy: DataFrame, atc_dict: DataFrame, rules: DataFrame, within_days: int = RECENT_DAYS
) -> DataFrame:
    """The days on which a member's recent drugs complete a risky combination.

    One row per (lidano, date, rule_id) where the member got a drug of the rule
    that day and, in the `within_days` calendar days that end with it, one of
    every group of the rule. `atcs` are the rule's classes of that period.

    Only products of some rule pass the join with the claims. The window of a
    member and rule then holds one row per calendar day, each with at most as
    many classes as the rule has.
    """
    named = rule_table(rules).select("code", "hit.*")
    products = atc_dict.join(named, F.col("atc") == F.col("code")).select("product", "atc", "rule_id", "comment", "groups", "group_no")
    days = (
        dispensings(pharmacy, products)
        .groupBy("lidano", "rule_id", "comment", "groups", "day")
        .agg(F.collect_set(F.struct("group_no", "atc")).alias("hits"))
    )
    period = Window.partitionBy("lidano", "rule_id").orderBy(F.unix_date("day")).rangeBetween(1 - within_days, 0)
    recent = days.select("*", F.array_distinct(F.flatten(F.collect_list("hits").over(period))).alias("recent"))
    return recent.filter(F.size(F.array_distinct("recent.group_no")) == F.col("groups")).select(
        "lidano",
        _text("day").alias("date"),
        "rule_id",
        "comment",
        F.array_sort(F.array_distinct("recent.atc")).alias("atcs"),
        linked(),
    )


def _stays(care: DataFrame) -> DataFrame:
    """(lidano, first_day, last_day, first, last): hospital stays, with their
    first and last day as dates where they are real days."""
    return hospital_stay_episodes(care).select(
        "lidano", "first_day", "last_day", calendar_day(F.col("first_day")).alias("first"), calendar_day(F.col("last_day")).alias("last")
    )


def medication_changes_around_stays(
    care: DataFrame, pharmacy: DataFrame, atc_dict: DataFrame, within_days: int = RECENT_DAYS
) -> DataFrame:
    """Per hospital stay and drug class: how often the class was dispensed in
    the `within_days` days before the first day and after the last one, and
    whether it was started, stopped or continued.

    Days are dealt into bins of `within_days`. A period touches two of them at
    most, so stays and dispensings meet per member and bin, never all of a
    member's stays with all of the member's dispensings.
    """
    bin_of = lambda day: F.floor(day / within_days)
    taken = (
        dispensings(pharmacy, classified(atc_dict))
        .groupBy("lidano", "atc", F.unix_date("day").alias("at"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bin", bin_of(F.col("at")))
    )
    first, last = F.unix_date("first"), F.unix_date("last")
    period = lambda before, start, end: F.struct(F.lit(before).alias("before"), start.alias("start"), end.alias("end"))
    periods = (
        _stays(care)
        .filter("first is not null and last is not null")
        .select(
            "lidano", "first_day", "last_day",
            F.explode(F.array(period(True, first - within_days, first - 1), period(False, last + 1, last + within_days))).alias("p"),
        )
        .select("lidano", "first_day", "last_day", "p.*", F.explode(F.sequence(bin_of(F.col("p.start")), bin_of(F.col("p.end")))).alias("bin"))
    )
    during = lambda before: F.sum(F.when(F.col("before") == before, F.col("n")).otherwise(0))
    return (
        periods.join(taken, ["lidano", "bin"])
        .filter("at between start and end")
        .groupBy("lidano", "first_day", "last_day", "atc")
        .agg(during(True).alias("before"), during(False).alias("after"))
        .select(
            "*",
            F.when(F.col("before") == 0, "started").when(F.col("after") == 0, "stopped").otherwise("continued").alias("change"),
            linked(),
        )
    )


def last_drugs_before_admission(care: DataFrame, pharmacy: DataFrame, drugs: DataFrame) -> DataFrame:
    """Per hospital stay and drug class dispensed before it: the latest day on
    which the member got the class, and the names of the drugs of that day.

    `drugs` is the combined drug dictionary. The first day of each class tells
    which classes a stay needs. Stays and dispensing days of a member and class
    then stand in one sequence by day, and each stay takes the latest
    dispensing before it; no stay meets more than one of them.
    """
    name = F.when(F.col("has_name") & has_value(F.col("name")), F.col("name")).alias("name")
    days = (
        dispensings(pharmacy, classified(drugs.filter("has_atc")).select("product", "atc", name))
        .groupBy("lidano", "atc", "day")
        .agg(F.collect_set("name").alias("names"))
    )
    begun = days.groupBy("lidano", "atc").agg(F.min("day").alias("begun"))
    wanted = (
        _stays(care)
        .filter("first is not null")
        .join(begun, "lidano")
        .filter("begun < first")
        .select("lidano", "atc", F.col("first").alias("day"), "first_day")
    )
    # On one day, the stay comes first: drugs of the day of admission do not count.
    in_order = Window.partitionBy("lidano", "atc").orderBy("day", F.col("first_day").isNull())
    latest = F.last(F.when(F.col("first_day").isNull(), F.struct("day", "names")), ignorenulls=True)
    return (
        days.unionByName(wanted, allowMissingColumns=True)
        .select("*", latest.over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("latest"))
        .filter("first_day is not null")
        .select(
            "lidano",
            "first_day",
            "atc",
            _text("latest.day").alias("last_dispensed"),
            F.datediff("day", "latest.day").alias("days_before"),
            F.array_sort("latest.names").alias("drugs"),
            linked(),
        )
    )


def drug_treatment_periods(pharmacy: DataFrame, atc_dict: DataFrame, gap_days: int = TREATMENT_GAP_DAYS) -> DataFrame:
    """Periods in which a member got a drug class without a break: runs of
    dispensing days of which each is at most `gap_days` after the one before.
    The windows run over different days, never over claims."""
    costed = with_cost_parts(pharmacy, "lidano", "baDat", "farmprod")
    days = (
        dispensings(costed, classified(atc_dict), "_t", "_p", "_g")
        .groupBy("lidano", "atc", "day")
        .agg(F.count(F.lit(1)).alias("claims"), *cost_sums())
    )
    in_order = Window.partitionBy("lidano", "atc").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    run = F.count_if("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.withColumn("begins", begins)
        .withColumn("run", run)
        .groupBy("lidano", "atc", "run")
        .agg(
            F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("days"),
            F.sum("claims").alias("claims"), F.sum("_tt").alias("_tt"),
        )
        .select(
            "lidano", "atc", _text("first").alias("first_day"), _text("last").alias("last_day"), "days", "claims",
            cents_to_money("_tt").alias("totaal"), linked(),
        )
    )
