"""Member-day timelines, hospital flags and hospital stay phases.

A timeline has one row per recorded member-day (lidano, baDat), ids and days
as exact text. Only days with a claim exist: neighbours are the member's
previous and next *recorded* days, whatever the calendar gap.

Plan shape. Claims are first reduced to member-days with partial (map-side)
aggregation, shuffled on (lidano, baDat); the window over a member's days is
then shuffled on lidano. The window therefore sees member-days, not claims:
even the most active member holds at most one row per calendar day, so no
window partition grows with the claim volume.

Two stay-window semantics exist:

* default: each member is its own sequence; the member's first and last
  days have no hospital neighbour;
* compat: all member-days of the table form one sequence ordered by
  (lidano, day), so a member's first day sees the previous member's last
  day; the sequence's first and last rows are not output. This is computed
  without a single-task global window: member edges are range-partitioned,
  resolved inside each range, and only one row per range crosses ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import cents_to_money, sum_cents
from ..functions.text import calendar_day, has_value, year_of
from ..sources.tables import materialize
from .amounts import cost_columns, cost_sums, with_cost_parts

PHASES = ("firstDay", "midDay", "lastDay", "1day")

# Marker claims added around each member's history: procedure code and the
# default first and last marker days.
PAD_PROCEDURE = "0"
PAD_BEGIN = "20120101"
PAD_END = "2161231"


def phase(prev: Column, current: Column, nxt: Column) -> Column:
    """Stay phase of a day from its own and its neighbours' hospital flags."""
    return (
        F.when(current & ~prev & nxt, F.lit("firstDay"))
        .when(current & prev & nxt, F.lit("midDay"))
        .when(current & prev & ~nxt, F.lit("lastDay"))
        .when(current & ~prev & ~nxt, F.lit("1day"))
    )


def hospital_flag() -> Column:
    """Aggregate: some claim of the day has a hospital number."""
    return F.bool_or(has_value(F.col("hnummer"))).alias("hospital")


def flag_hospital_days(care: DataFrame) -> DataFrame:
    """One row per care member-day with its hospital flag."""
    return care.select("lidano", "baDat", "hnummer").groupBy("lidano", "baDat").agg(hospital_flag())


def care_member_days(care: DataFrame) -> DataFrame:
    """Care member-days: hospital flag, claim count and cost sums (_tt, _pp)."""
    return (
        with_cost_parts(care, "lidano", "baDat", "hnummer")
        .groupBy("lidano", "baDat")
        .agg(hospital_flag(), F.count(F.lit(1)).alias("claims"), *cost_sums())
    )


def pharmacy_member_days(pharmacy: DataFrame) -> DataFrame:
    """Pharmacy member-days: claim count and cost sums (_tt, _pp)."""
    return (
        with_cost_parts(pharmacy, "lidano", "baDat")
        .groupBy("lidano", "baDat")
        .agg(F.count(F.lit(1)).alias("claims"), *cost_sums())
    )


def _member_window() -> Window:
    return Window.partitionBy("lidano").orderBy("baDat")


def with_stay_phases(days: DataFrame) -> DataFrame:
    """Adds `phase` to member-days with a `hospital` flag, per member."""
    w = _member_window()
    columns = days.columns
    staged = days.select(
        *columns,
        F.lag("hospital", 1, False).over(w).alias("_prev"),
        F.lead("hospital", 1, False).over(w).alias("_next"),
    )
    return staged.select(
        *columns, phase(F.col("_prev"), F.col("hospital"), F.col("_next")).alias("phase")
    )


def _range_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_stay_phases_across_members(days: DataFrame, partitions: int | None = None) -> DataFrame:
    """Adds `phase` with one stay window over all members' days.

    Rows ordered by (lidano, baDat) form one sequence; the first and last
    rows of the sequence have a missing neighbour and are dropped.

    1. Per member (window on lidano): neighbours inside the member, and the
       member's first and last flags. The windowed member-days are written
       to the shared folder so that the claims are aggregated once for both
       uses.
    2. Members are range-partitioned by lidano and written out, so the range
       assignment is fixed even if executors are lost. Inside each range a
       window gives each member the previous member's last flag and the next
       member's first flag.
    3. Each range contributes one edge row; the edges (at most `partitions`
       rows) are ordered to link neighbouring ranges and broadcast back.
    """
    spark = days.sparkSession
    partitions = partitions or _range_partitions(spark)
    w = _member_window()
    columns = days.columns
    d = days.select(
        *columns,
        F.lag("hospital").over(w).alias("_prev_in"),
        F.lead("hospital").over(w).alias("_next_in"),
    )
    d = materialize(d)
    members = d.groupBy("lidano").agg(
        F.min_by("hospital", "baDat").alias("_first_h"),
        F.max_by("hospital", "baDat").alias("_last_h"),
    )
    ranged = materialize(
        members.repartitionByRange(partitions, "lidano").select("*", F.spark_partition_id().alias("_part"))
    )
    wp = Window.partitionBy("_part").orderBy("lidano")
    local = ranged.select(
        "lidano",
        "_part",
        F.lag("_last_h").over(wp).alias("_prev_m"),
        F.lead("_first_h").over(wp).alias("_next_m"),
    )
    edges = ranged.groupBy("_part").agg(
        F.min_by("_first_h", "lidano").alias("_part_first"),
        F.max_by("_last_h", "lidano").alias("_part_last"),
    )
    in_order = Window.orderBy("_part")
    links = edges.select(
        "_part",
        F.lag("_part_last").over(in_order).alias("_before"),
        F.lead("_part_first").over(in_order).alias("_after"),
    )
    neighbours = local.join(F.broadcast(links), "_part").select(
        "lidano",
        F.coalesce("_prev_m", "_before").alias("_prev_member"),
        F.coalesce("_next_m", "_after").alias("_next_member"),
    )
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_member"))
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_member"))
    linked = d.join(neighbours, "lidano").select(*columns, prev.alias("_prev"), nxt.alias("_next"))
    return linked.filter(F.col("_prev").isNotNull() & F.col("_next").isNotNull()).select(
        *columns, phase(F.col("_prev"), F.col("hospital"), F.col("_next")).alias("phase")
    )


def hospital_stay_phases(care: DataFrame, compat: bool = False) -> DataFrame:
    """(lidano, baDat, hospital, phase) per care member-day."""
    days = flag_hospital_days(care)
    phased = with_stay_phases_across_members(days) if compat else with_stay_phases(days)
    return phased.select("lidano", "baDat", "hospital", "phase")


def merged_member_days(days: DataFrame) -> DataFrame:
    """Member-days that were summed up in parts, each once. A day keeps a flag
    (`hospital`, `changed`) that one of its parts has."""
    flags = [F.bool_or(c).alias(c) for c in ("hospital", "changed") if c in days.columns]
    sums = [F.sum("claims").alias("claims"), sum_cents("_tt").alias("_tt"), sum_cents("_pp").alias("_pp")]
    return days.groupBy("lidano", "baDat").agg(*flags, *sums)


def timeline_of_days(days: DataFrame, compat: bool = False) -> DataFrame:
    """The timeline of care or pharmacy member-days."""
    date = F.col("baDat").alias("date")
    if "hospital" not in days.columns:
        return days.select("lidano", date, "claims", *cost_columns(compat))
    phased = with_stay_phases_across_members(days) if compat else with_stay_phases(days)
    return phased.select("lidano", date, "hospital", "phase", *cost_columns(compat))


def timeline_changes(days: DataFrame) -> DataFrame:
    """The timeline rows that the parts of member-days marked `changed` add or
    change: those of their days and, as phases may change, of the care days just
    before and after.

    `days` holds all parts of each day, and for care all days of each member.
    """
    if "hospital" not in days.columns:
        return timeline_of_days(merged_member_days(days).filter("changed"))
    # All of a member's days lie together, so neither step below shuffles again.
    merged, w = merged_member_days(days.repartition("lidano")), _member_window()
    near = F.col("changed") | F.lag("changed", 1, False).over(w) | F.lead("changed", 1, False).over(w)
    phased = with_stay_phases(merged.withColumn("changed", near)).filter("changed")
    return phased.select("lidano", F.col("baDat").alias("date"), "hospital", "phase", *cost_columns())


def care_timeline(care: DataFrame, compat: bool = False) -> DataFrame:
    """Daily care timeline over the whole history.

    Columns: lidano, date, hospital, phase, totaal, perstus (patient), ziv
    (insurer). Filters for members and days belong after this step, so
    that filtering never changes a phase (see `ClaimsDataset.care_timeline`).
    """
    return timeline_of_days(care_member_days(care), compat)


def pharmacy_timeline(pharmacy: DataFrame, compat: bool = False) -> DataFrame:
    """Daily pharmacy timeline: lidano, date, claims, totaal, perstus, ziv."""
    return timeline_of_days(pharmacy_member_days(pharmacy), compat)


def pharmacy_activity(pharmacy: DataFrame, lidano: str, start=None, end=None) -> DataFrame:
    """One member's number of pharmacy claims per day, optionally in a range."""
    rows = pharmacy.filter(F.col("lidano") == F.lit(lidano))
    if start is not None:
        rows = rows.filter(F.col("baDat") >= F.lit(str(start)))
    if end is not None:
        rows = rows.filter(F.col("baDat") <= F.lit(str(end)))
    return rows.groupBy("lidano", "baDat").agg(F.count(F.lit(1)).alias("claims")).select(
        "lidano", F.col("baDat").alias("date"), "claims"
    )


def pad_care_claims(care: DataFrame, begin: str = PAD_BEGIN, end: str = PAD_END) -> DataFrame:
    """Care claims plus a begin and an end marker claim per member.

    Markers carry procedure '0' and no optional field.
    """
    markers = care.select("lidano").distinct().select(
        "lidano",
        F.explode(F.array(F.lit(str(begin)), F.lit(str(end)))).alias("baDat"),
        F.lit(PAD_PROCEDURE).alias("prestatie"),
    )
    return care.unionByName(markers, allowMissingColumns=True).select(*care.columns)


def hospital_stay_episodes(care: DataFrame) -> DataFrame:
    """One row per stay: a maximal run of a member's recorded hospital days.

    The run number is a running count of stay starts over the member's days,
    so the grouping that follows reuses the window's partitioning (no extra
    shuffle).
    """
    days = care_member_days(care)
    w = _member_window()
    starts = F.col("hospital") & ~F.lag("hospital", 1, False).over(w)
    run = F.sum(F.when(starts, 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        days.select("*", run.alias("_run"))
        .filter("hospital")
        .groupBy("lidano", "_run")
        .agg(
            F.min("baDat").alias("first_day"),
            F.max("baDat").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.sum("_tt").alias("_tt"),
            F.sum("_pp").alias("_pp"),
        )
        .select("lidano", "first_day", "last_day", "days", *cost_columns())
    )


def hospital_days_per_member_year(care: DataFrame) -> DataFrame:
    """Per member and year: recorded hospital days and stays begun that year."""
    return (
        hospital_stay_phases(care)
        .filter("hospital")
        .groupBy("lidano", year_of(F.col("baDat")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("hospital_days"),
            F.count_if(F.col("phase").isin("firstDay", "1day")).alias("stays"),
        )
    )


# Hospital days at most this many calendar days apart belong to one admission:
# not every day in hospital has a claim.
ADMISSION_GAP_DAYS = 3
# An admission that begins at most this many calendar days after the last day
# of the previous one counts as a readmission.
READMISSION_DAYS = 30


def hospital_readmissions(
    care: DataFrame, within_days: int = READMISSION_DAYS, admission_gap: int = ADMISSION_GAP_DAYS
) -> DataFrame:
    """Every hospital admission with the gap to the member's previous one.

    An admission is a run of hospital days of which each is at most
    `admission_gap` calendar days after the one before it, whatever other days
    are recorded in between; days that are not real yyyyMMdd days are left out.
    previous_last_day is the last day of the previous admission and gap_days
    the calendar days since then (NULL for the first); readmission is true when
    gap_days is at most `within_days`. Both windows run over member-days, never
    over claims.
    """
    days = care_member_days(care).select("*", calendar_day(F.col("baDat")).alias("_day")).filter("hospital and _day is not null")
    w = _member_window()
    apart = F.datediff("_day", F.lag("_day").over(w))
    run = F.count_if(F.coalesce(F.col("_apart") > admission_gap, F.lit(True))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    admissions = (
        days.select("*", apart.alias("_apart"))
        .select("*", run.alias("_run"))
        .groupBy("lidano", "_run")
        .agg(
            F.min("baDat").alias("first_day"),
            F.max("baDat").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            F.min_by("_apart", "baDat").alias("gap_days"),
            F.sum("_tt").alias("_tt"),
        )
    )
    previous = F.lag("last_day").over(Window.partitionBy("lidano").orderBy("first_day"))
    return admissions.select(
        "lidano",
        "first_day",
        "last_day",
        "days",
        cents_to_money(F.col("_tt")).alias("totaal"),
        previous.alias("previous_last_day"),
        "gap_days",
        F.coalesce(F.col("gap_days") <= within_days, F.lit(False)).alias("readmission"),
    )
