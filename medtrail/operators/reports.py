"""Reports over whole claim tables: costs with all subtotals, repeated claims,
and prescribers who stand out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import cents, cents_to_money, quantity, weighted_cents
from ..functions.text import calendar_day, has_value, year_of
from ..layouts import CARE, LAYOUTS, PHARMACY
from ..sources.claim_files import first_receipts
from ..sources.tables import materialize, tasks_for
from .amounts import cost_columns, cost_sums, with_cost_parts
from .enrich import probe_key
from .medication import classified
from .screening import NOT_AVAILABLE, claim_classes


def cost_cube(care: DataFrame, pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Claims, members and costs by year, source and drug class, with every
    subtotal over one, two or all three of them (NULL where summed over).

    Claims are first added up per member, year, source and class. Only those
    sums are repeated for the eight kinds of total, where all sums of a member
    lie together: so each member is counted once without another shuffle.
    """
    key = probe_key("farmprod", ["lidano", "baDat"]).alias("_key")
    parts = [
        with_cost_parts(claims, "lidano", year_of(F.col("baDat")).alias("year"), F.lit(source).alias("source"), key)
        for source, claims in (("care", care), ("pharmacy", pharmacy))
    ]
    classes = atc_dict.select(F.col("product").alias("_key"), "atc")
    tasks, by = tasks_for(care, pharmacy), ["year", "source", "atc"]
    sums = (
        reduce(DataFrame.unionByName, parts)
        .join(classes, "_key", "left")
        .withColumn("atc", F.coalesce("atc", F.lit(NOT_AVAILABLE)))
        .drop("_key")
        .repartition(tasks, "lidano", *by)
        .groupBy("lidano", *by)
        .agg(F.count(F.lit(1)).alias("claims"), *cost_sums())
    )
    # `over` tells a subtotal from a part whose own value is NULL.
    totals = [
        F.struct(F.lit(over).alias("over"), *(F.when(F.lit(not over >> at & 1), F.col(c)).alias(c) for at, c in enumerate(by)))
        for over in range(8)
    ]
    added = [F.sum(c).alias(c) for c in ("claims", "_tt", "_pp")]
    return (
        sums.repartition(tasks, "lidano")
        .select("lidano", "claims", "_tt", "_pp", F.explode(F.array(*totals)).alias("total"))
        .select("lidano", "claims", "_tt", "_pp", "total.*")
        .groupBy("lidano", "over", *by)
        .agg(*added)
        .groupBy("over", *by)
        .agg(F.count("lidano").alias("members"), *added)
        .select(*by, "claims", "members", *cost_columns())
    )


def repeated_claims(care: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Claims that occur more than once, all fields alike ('' and NULL too),
    with the cost that the extra copies add.

    Equal rows are counted where they are read, so a claim with very many copies
    reaches the shuffle as one row per task.
    """

    def copies(source: str, claims: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        total = F.greatest(cents("bed"), cents("perstus"))
        extra = lambda part: cents_to_money(weighted_cents(weighted_cents(part, quantity("gev")), F.col("copies") - 1))
        return (
            claims.groupBy(*(F.coalesce(c, F.lit("")).alias(c) for c in columns))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter("copies > 1")
            .select(
                F.lit(source).alias("source"), "lidano", "baDat", "prestatie", "farmprod", "verstrNr", "copies",
                extra(total).alias("extra_totaal"), extra(total - cents("perstus")).alias("extra_ziv"),
            )
        )

    return copies("care", care, CARE.columns).unionByName(copies("pharmacy", pharmacy, PHARMACY.columns))


def medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of `value` for each `key`: (key, median).

    Different values are counted and dealt out by ranges, so no task holds all
    values of a key. The counts of the ranges, one row for each key and range,
    tell where the middle lies.
    """
    counted = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    # Written once, so that the ranges stay as they are if executors are lost.
    ranged = materialize(counted.repartitionByRange(key, value).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(key)
    ranges = ranged.groupBy(key, "range").agg(F.sum("n").alias("in_range")).select(
        key, "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"), F.sum("in_range").over(everything).alias("all")
    )
    inside = Window.partitionBy(key, "range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("up_to", F.sum("n").over(inside)).join(ranges, [key, "range"])
    reached = F.col("before") + F.col("up_to")
    from_place = lambda place: F.min(F.when(reached >= place, F.col(value)))
    middle = (from_place(F.ceil(F.col("all") / 2)) + from_place(F.floor(F.col("all") / 2) + 1)) / 2
    return placed.groupBy(key).agg(middle.alias("median"))


def unusual_prescribers(
    pharmacy: DataFrame, atc_dict: DataFrame, least_claims: int = 10, limit: float = 3.5
) -> DataFrame:
    """Per prescriber and drug group (the first character of the class): claims,
    the number to be expected from all that the prescriber prescribes, and how
    far that is from what is usual among the peers.

    The deviation from the expected number is put on one scale for large and
    small prescribers (z), then compared with the median and the median
    deviation of the group, which a few extreme prescribers hardly move.
    Prescribers with fewer than `least_claims` claims are not compared.
    """
    sold = pharmacy.filter(has_value(F.col("voorsNr")) & has_value(F.col("farmprod"))).select("voorsNr", F.col("farmprod").alias("product"))
    groups = (
        sold.join(classified(atc_dict), "product")
        .groupBy("voorsNr", F.substring("atc", 1, 1).alias("drug_group"))
        .agg(F.count(F.lit(1)).alias("claims"))
        .groupBy("voorsNr")
        .agg(F.sum("claims").alias("n"), F.map_from_entries(F.collect_list(F.struct("drug_group", "claims"))).alias("own"))
        .filter(F.col("n") >= least_claims)
    )
    compared = materialize(groups)
    # One row per first character of a class.
    totals = compared.select(F.explode("own").alias("drug_group", "claims")).groupBy("drug_group").agg(F.sum("claims").alias("claims")).collect()
    everything = sum(r["claims"] for r in totals)
    shares = [F.struct(F.lit(r["drug_group"]).alias("drug_group"), F.lit(r["claims"] / everything).alias("p")) for r in totals]
    expected, p = F.col("n") * F.col("p"), F.col("p")
    rows = (
        compared.select("voorsNr", "n", "own", F.explode(F.array(*shares) if shares else F.expr("array() :: array<struct<drug_group string, p double>>")).alias("g"))
        .select("voorsNr", "n", "g.*", F.coalesce(F.try_element_at("own", F.col("g.drug_group")), F.lit(0).cast("bigint")).alias("claims"))
        .select("voorsNr", "drug_group", "claims", expected.alias("expected"), F.when(p < 1, (F.col("claims") - expected) / F.sqrt(expected * (1 - p))).alias("z"))
    )
    centre = medians(rows.filter("z is not null"), "drug_group", "z").withColumnRenamed("median", "m")
    centred = materialize(rows.join(centre, "drug_group", "left").withColumn("off", F.abs(F.col("z") - F.col("m"))))
    spread = medians(centred.filter("off is not null"), "drug_group", "off").withColumnRenamed("median", "d")
    score = F.when(F.col("d") > 0, (F.col("z") - F.col("m")) / (1.4826 * F.col("d")))
    return centred.join(spread, "drug_group", "left").select(
        "voorsNr", "drug_group", "claims", "expected", score.alias("score"), F.coalesce(score > limit, F.lit(False)).alias("unusual")
    )


def prescriber_drug_class_profile(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Per prescriber, year and drug class ('NA' unresolved): claims and members."""
    named = pharmacy.filter(has_value(F.col("voorsNr")))
    return claim_classes(named, atc_dict, "voorsNr").groupBy("voorsNr", "year", "atc").agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("lidano").alias("members")
    )


def late_cost_forecast(checked: DataFrame) -> DataFrame:
    """The final cost of each service month, from what has been delivered so far.

    `checked` are validated delivery lines. Earlier months tell how much the cost
    of a month still grows from one month of delay to the next; each month is
    multiplied by the growth that it has yet to see. Lines are reduced to one row
    per kind, service month and delay first.
    """
    first, parts = first_receipts(checked.filter("valid")), []
    for kind, layout in LAYOUTS.items():
        fields = F.split(F.regexp_replace("line", r"\r\z", ""), "\t", -1)
        columns = [F.get(fields, layout.position(c)).alias(c) for c in ("baDat", "bed", "perstus", "gev")]
        parts.append(with_cost_parts(first.filter(F.col("kind") == kind).select("kind", "received_at", *columns), "kind", "received_at", "baDat"))
    month = lambda day: 12 * F.year(day) + F.month(day) - 1
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    cells = (
        reduce(DataFrame.unionByName, parts)
        .select("kind", calendar_day(F.col("baDat")).alias("day"), received.alias("received"), "_t", "_p", "_g")
        .filter("day <= received")
        .groupBy("kind", month(F.col("day")).alias("month"), (month(F.col("received")) - month(F.col("day"))).alias("delay"))
        .agg(cost_sums()[0])
    )
    cells = materialize(cells)
    # From here on there is one row per kind, month and delay.
    latest = cells.agg(F.max(F.col("month") + F.col("delay"))).first()[0] or 0
    seen = cells.select("kind", "month").distinct().withColumn("delay", F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("month"))))
    in_order = Window.partitionBy("kind", "month").orderBy("delay")
    grown = seen.join(cells, ["kind", "month", "delay"], "left").withColumn("cost", F.coalesce(F.sum("_tt").over(in_order), F.lit(0)))
    steps = grown.withColumn("next", F.lead("cost").over(in_order)).filter("next is not null").groupBy("kind", "delay")
    growth = steps.agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("cost")), F.lit(1.0)).alias("growth"))
    per_kind = growth.groupBy("kind").agg(F.array_sort(F.collect_list(F.struct("delay", "growth"))).alias("growths"))
    to_come = F.filter("growths", lambda g: g["delay"] >= F.col("delay"))
    known = grown.filter(F.col("month") + F.col("delay") == latest).join(per_kind, "kind", "left")
    factor = F.coalesce(F.aggregate(to_come, F.lit(1.0), lambda product, g: product * g["growth"]), F.lit(1.0))
    return known.select(
        "kind",
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("month"),
        cents_to_money("cost").alias("known"),
        (F.col("cost") / 100 * factor).alias("expected"),
    )
