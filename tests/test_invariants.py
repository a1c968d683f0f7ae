"""Laws that hold on any data, and plan properties that matter at scale."""

from pyspark.sql import functions as F

from medtrail.operators import timelines
from medtrail.plans import queries as q
from medtrail.sources import tables


def test_cost_split_adds_up(spark, data_root):
    df = q.daily_amounts(spark, f"{data_root}/odd")
    assert df.filter(F.col("totaal") != F.col("perstus") + F.col("ziv")).count() == 0


def test_phase_laws(spark, data_root):
    phased = q.hospital_stay_phases(spark, f"{data_root}/odd")
    per = phased.groupBy("lidano").agg(
        F.count_if(F.col("phase") == "firstDay").alias("f"), F.count_if(F.col("phase") == "lastDay").alias("l")
    )
    assert per.filter(F.col("f") != F.col("l")).count() == 0
    assert phased.filter(F.col("hospital") & F.col("phase").isNull()).count() == 0
    assert phased.filter(~F.col("hospital") & F.col("phase").isNotNull()).count() == 0


def test_history_sizes_add_up(spark, data_root):
    folder = f"{data_root}/odd"
    days = timelines.care_member_days(tables.care_claims(spark, folder))
    assert days.agg(F.sum("claims")).first()[0] == tables.care_claims(spark, folder).count()


def test_enrichment_keeps_row_count(spark, data_root):
    folder = f"{data_root}/odd"
    assert q.add_drug_attributes(spark, folder).count() == tables.pharmacy_claims(spark, folder).count()
    assert q.care_events_all_days(spark, folder).count() == tables.care_claims(spark, folder).count()


def test_compat_window_independent_of_partitioning(spark, data_root):
    days = timelines.flag_hospital_days(tables.care_claims(spark, f"{data_root}/odd"))
    one = timelines.with_stay_phases_across_members(days, partitions=1)
    many = timelines.with_stay_phases_across_members(days, partitions=13)
    cols = ["lidano", "baDat", "phase"]
    assert sorted(one.select(cols).collect()) == sorted(many.select(cols).collect())


def test_approx_distinct_within_bound(spark, data_root):
    folder = f"{data_root}/sf0.01"
    approx = {r["year"]: r["members"] for r in q.approx_distinct_members_per_year(spark, folder).collect()}
    ids = tables.care_claims(spark, folder).select("baDat", "lidano").union(
        tables.pharmacy_claims(spark, folder).select("baDat", "lidano"))
    exact = {r["year"]: r["n"] for r in ids.groupBy(F.substring("baDat", 1, 4).alias("year"))
             .agg(F.count_distinct("lidano").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_approx_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = q.approx_daily_cost_quantiles(spark, folder).collect()
    days = q.daily_amounts(spark, folder)
    assert len(got) == 6
    for r in got:
        values = sorted(float(x["totaal"]) for x in days.filter(F.col("source") == r["source"]).collect())
        n = len(values)
        below = sum(1 for v in values if v < r["value"])
        at_most = sum(1 for v in values if v <= r["value"])
        assert below <= (r["q"] + 0.01) * n and at_most >= (r["q"] - 0.01) * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (q.care_timeline, q.screen_baskets, q.care_events_all_days, q.interpret_all_days):
        plan = _plan(job(spark, folder))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_member_filter_reaches_scan(spark, data_root):
    plan = _plan(q.pharmacy_activity(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(lidano), EqualTo(lidano,L0000000000)]" in plan


def test_export_is_valid_json(spark, data_root):
    import json

    rows = q.export_care_timeline_json(spark, f"{data_root}/sf0.001").collect()
    assert rows
    for r in rows[:200]:
        rec = json.loads(r["json"])
        assert rec["lidano"] == r["lidano"] and rec["date"] == r["date"]
        assert isinstance(rec["meta"]["hospital"], bool)


def test_lookups_without_broadcast(spark, data_root):
    """The shuffled-join path (dictionaries too large to broadcast) gives the
    same result, and claims without a product code do not share one task."""
    from compare import diff, duck
    from medtrail.plans import reference_sql as sql

    folder = f"{data_root}/odd"
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = q.care_events_all_days(spark, folder)
        plan = _plan(df)
        assert "SortMergeJoin" in plan
        assert diff(df, duck(folder), sql.CARE_EVENTS_ALL_DAYS_SQL) is None
        from medtrail.operators.enrich import probe_key
        from medtrail.sources import tables as t

        care = t.care_claims(spark, folder)
        keyed = care.select(probe_key("farmprod", care.columns).alias("k")).repartition(8, "k")
        sizes = [r["n"] for r in keyed.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
        assert max(sizes) < 0.5 * sum(sizes)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_claims_are_reduced_before_the_first_shuffle(spark, data_root):
    """The scan of claims feeds a partial aggregate, not an exchange, so a
    very active member is reduced inside each scan task."""
    import re

    folder = f"{data_root}/sf0.001"
    for job in (q.care_timeline, q.daily_amounts, q.yearly_drug_baskets, q.dataset_info, q.member_year_costs):
        plan = _plan(job(spark, folder))
        lines = [line.strip(" :+-") for line in plan.splitlines()]
        scans = [i for i, line in enumerate(lines) if line.startswith("FileScan parquet")
                 and ("care_claims" in line or "pharmacy_claims" in line)]
        assert scans, job.__name__
        for i in scans:
            above = [x for x in lines[:i] if re.match(r"(Exchange|HashAggregate|ObjectHashAggregate|SortAggregate)", x)]
            assert above and not above[-1].startswith("Exchange"), (job.__name__, above[-1:] if above else None)


def test_screening_reads_the_claims_once(spark, data_root):
    """The plan that ran, with one scan of the claims and no reused stages."""
    for job in (q.screen_baskets, q.screen_drug_combinations, q.screen_drug_combinations_matches_only):
        found = job(spark, f"{data_root}/sf0.001")
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert sum("FileScan" in x and "pharmacy_claims" in x for x in plan.splitlines()) == 1
