"""Library entry points beyond the registered jobs: free-form basket
predicates, load predicates and the generic JSON export."""

import json

from pyspark.sql import functions as F

import golden
from medtrail.operators import screening
from medtrail.plans.dataset import ClaimsDataset
from medtrail.sources import claim_files, tables
from medtrail.sources.export import export_pharmacy_timeline_json


BUILTIN_AS_PREDICATES = [
    ("2", "Test filter with known ATC code N02BA01", lambda a: F.array_contains(a, "N02BA01")),
    (
        "Min_3a Co-trimoxazol met coumarines",
        "Effect van coumarines wordt versterkt met risico op bloeding",
        lambda a: F.array_contains(a, "J01EE01")
        & (F.array_contains(a, "B01AA04") | F.array_contains(a, "B01AA07")),
    ),
]


def test_predicates_agree_with_group_rules(spark, data_root):
    ds = ClaimsDataset.from_folder(spark, f"{data_root}/odd")
    by_groups = {(r["year"], r["lidano"]): r["comments"] for r in ds.screen_drug_combinations().collect()}
    by_predicates = {
        (r["year"], r["lidano"]): r["comments"]
        for r in screening.screen_with_predicates(ds.yearly_drug_baskets(), BUILTIN_AS_PREDICATES).collect()
    }
    assert by_groups == by_predicates


def test_load_predicate(spark, data_root):
    lines = tables.read_table(spark, f"{data_root}/sf0.001", "claim_file_lines")
    year = F.substring("baDat", 1, 4) == "2012"
    some = claim_files.load_claim_lines(lines, "care", predicate=year)
    every = claim_files.load_claim_lines(lines, "care")
    assert some.count() == every.filter(year).count()


def test_pharmacy_json_export(spark, scratch):
    ds = golden.dataset(spark)
    rows = export_pharmacy_timeline_json(ds.pharmacy_timeline(), f"{scratch}/out").collect()
    assert len(rows) == 6
    for r in rows:
        rec = json.loads(r["json"])
        assert rec["meta"] == {} and rec["lidano"] == r["lidano"]
    day = {(r["lidano"], r["date"]): json.loads(r["json"]) for r in rows}[("A", "20120301")]
    assert (day["claims"], day["totaal"], day["perstus"], day["ziv"]) == (2, 36.0, 9.0, 27.0)


def test_year_partitions_are_pruned(spark, data_root, scratch):
    from medtrail.operators import filters

    path = f"{scratch}/care_by_year"
    tables.write_claims_by_year(tables.care_claims(spark, f"{data_root}/sf0.001"), path)
    stored = tables.read_claims_by_year(spark, path, "care")
    picked = filters.filter_date_range(stored, "20120302", "20121231")
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(isnull(year" in plan and "(year#" in plan and "<= 2012)" in plan
    plain = filters.filter_date_range(tables.care_claims(spark, f"{data_root}/sf0.001"), "20120302", "20121231")
    assert sorted(map(tuple, picked.drop("year").collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr
    )
    wide = filters.filter_date_range(stored, "", "99999999")
    assert wide.count() == tables.care_claims(spark, f"{data_root}/sf0.001").count()


def test_text_line_numbers(spark, scratch):
    import os

    from medtrail.sources import catalogs

    folder = f"{scratch}/catalog"
    os.makedirs(folder)
    # Invented catalog lines, long enough to span several file splits.
    lines = ["cnk;name;pack;firm;atc"] + [f"{1000 + i};Drug {i};;;A{i % 7:02d}" for i in range(20000)]
    with open(f"{folder}/legacy.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    saved = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        numbered = tables.read_text_lines(spark, folder)
        got = {r["line_no"]: r["line"] for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", saved)
    assert got == dict(enumerate(lines))
    entries = catalogs.load_legacy_drug_catalog(numbered.select("line_no", "line"))
    assert entries.count() == 20000
