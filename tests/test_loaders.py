"""Claim file and code file loaders on malformed input.

Every line below is made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import golden
from medtrail.operators import amounts
from medtrail.sources import catalogs, claim_files

T0 = dt.datetime(2013, 1, 5, 10, 0, 0)


def _file_lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no bigint, received_at timestamp, line string")


CARE_HEADER = "lidano\tbaDat\tprestatie\tfarmprod\tbed\tgev"


def test_care_loader_positions_and_short_rows(spark):
    lines = _file_lines(spark, [
        ("care_201301_1.tsv", 0, T0, CARE_HEADER),
        ("care_201301_1.tsv", 1, T0, "M1\t20120101\t100001"),
        ("care_201301_1.tsv", 2, T0, "M2\t20120102"),
        ("care_201301_1.tsv", 3, T0, ""),
        ("care_201301_1.tsv", 4, T0, "M3\t20120103\t100001\t\t12.50\t1\t\t\t\t\t\t\t\t\t\textra\tmore"),
        ("care_201301_1.tsv", 5, T0, " \t\"20120104\"\t\t\t1,5"),
        ("care_201301_1.tsv", 6, T0, "M4\t20120105\t\t\t\t"),
        ("pharmacy_201301_1.tsv", 1, T0, "P1\t750001\t123\t0\t20120101"),
    ])
    rows = {r["lidano"]: r for r in claim_files.load_claim_lines(lines, "care").collect()}
    assert set(rows) == {"M1", "M3", " "}
    assert rows["M1"]["farmprod"] is None and rows["M1"]["prestatie"] == "100001"
    assert rows["M3"]["bed"] == "12.50" and rows["M3"]["voorsSpec"] is None
    assert rows[" "]["baDat"] == '"20120104"' and rows[" "]["prestatie"] == "" and rows[" "]["bed"] == "1,5"
    rejected = {r["line_no"]: r["reason"] for r in claim_files.rejected_claim_lines(lines, "care").collect()}
    assert rejected == {2: "short", 3: "blank", 6: "short"}


def test_unreadable_amount_fails_the_amount_job(spark):
    care = golden.care_df(spark, [("M1", "20120101", "100001", None, "1,5", "1", None, None)])
    with pytest.raises(PySparkException):
        amounts.daily_amounts(care, "care").collect()
    care = golden.care_df(spark, [("M1", "20120101", "100001", None, "5", "1.0", None, None)])
    with pytest.raises(PySparkException):
        amounts.daily_amounts(care, "care").collect()


def test_negative_amount_without_share_totals_zero(spark):
    care = golden.care_df(spark, [("M1", "20120101", "100001", None, "-5", "1", None, None)])
    row = amounts.split_claim_amounts(care, "care").first()
    assert float(row["totaal"]) == 0.0 and float(row["ziv"]) == 0.0


def test_catalog_keys(spark):
    lines = golden.lines_df(spark, [
        "cnk;name;pack;firm;atc",
        " 12;Space;;;A",
        "1.6;Dot;;;A",
        "2147483648;Big;;;A",
        "2147483647;Max;;;A",
        "+0042;Plus;;;A",
        '"77";"Quoted;name";;;B',
    ])
    got = {r["product"]: (r["name"], r["atc"]) for r in catalogs.load_legacy_drug_catalog(lines).collect()}
    assert got == {"2147483647": ("Max", "A"), "42": ("Plus", "A"), "77": ("Quoted", "")}


def test_procedure_header_counts_and_last_line_wins(spark):
    lines = golden.lines_df(spark, ['"code"|"v"|"c"|"omschrijving"|"d"', '"1"|||"Eerste"', '"1"|||"Tweede|deel"'])
    got = dict((r["code"], r["description"]) for r in catalogs.load_procedure_dictionary(lines).collect())
    assert got == {"code": "omschrijving", "1": "Tweede"}


def test_short_procedure_line_fails(spark):
    lines = golden.lines_df(spark, ['"1"|||"Eerste"', '"2"|x'])
    with pytest.raises(PySparkException):
        catalogs.load_procedure_dictionary(lines).collect()


def test_validation_reasons(spark):
    lines = _file_lines(spark, [
        ("care_1.tsv", 1, T0, "\r"),
        ("care_1.tsv", 2, T0, "M1\t20120101"),
        ("care_1.tsv", 3, T0, "M1\t20120101\t1\t\t12,50"),
        ("care_1.tsv", 4, T0, "M1\t20120101\t1\t\t\"12.50\""),
        ("care_1.tsv", 5, T0, "M1\t20120101\t1\t\t12.50\t1.0"),
        ("care_1.tsv", 6, T0, "M1\t20120101\t1\t\t-12.50\t-2\t\t\t\t\t3\r"),
        ("pharmacy_1.tsv", 1, T0, "P1\t1\t2\t3"),
        ("pharmacy_1.tsv", 2, T0, "P1\t1\t2\t3\t20120101\t\t9.99\t1\t1.00\textra"),
    ])
    got = {(r["file"], r["line_no"]): (r["kind"], r["valid"], r["reason"])
           for r in claim_files.validate_deliveries(lines).collect()}
    assert got == {
        ("care_1.tsv", 1): ("care", False, "blank"),
        ("care_1.tsv", 2): ("care", False, "short"),
        ("care_1.tsv", 3): ("care", False, "bad_number"),
        ("care_1.tsv", 4): ("care", False, "bad_number"),
        ("care_1.tsv", 5): ("care", False, "bad_number"),
        ("care_1.tsv", 6): ("care", True, None),
        ("pharmacy_1.tsv", 1): ("pharmacy", False, "short"),
        ("pharmacy_1.tsv", 2): ("pharmacy", True, None),
    }
    parsed = claim_files.parse_delivered_lines(claim_files.validate_deliveries(lines), "care").first()
    assert parsed["perstus"] == "3" and parsed["hnummer"] == "" and parsed["voorsNr"] is None


def test_text_files_round_trip(spark, scratch):
    care = golden.care_df(spark)
    from medtrail.layouts import CARE
    path = f"{scratch}/care_text"
    header = "\t".join(CARE.columns)
    body = care.select(F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in CARE.columns]).alias("v"))
    spark.createDataFrame([(header,)], "v string").unionByName(body).coalesce(1).write.text(path)
    back = claim_files.read_claim_text_files(spark, path, "care")
    expect = sorted(tuple(r) for r in care.fillna("").collect())
    assert sorted(tuple(r) for r in back.fillna("").collect()) == expect


def test_validated_deliveries_are_written(spark, scratch, data_root):
    from medtrail.sources import tables

    lines = tables.read_table(spark, f"{data_root}/odd", "claim_file_lines")
    checked = claim_files.validate_deliveries(lines)
    stored = claim_files.write_validated_deliveries(checked, f"{scratch}/out")
    assert stored.count() == lines.filter("line_no > 0").count()
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantine.count() == stored.filter("NOT valid").count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    care = spark.read.parquet(f"{scratch}/out/care")
    assert care.count() == stored.filter("valid AND kind = 'care'").count()


def test_pharmacy_loader_keeps_empty_leading_fields(spark):
    lines = _file_lines(spark, [("pharmacy_201301_1.tsv", 1, T0, "P1\t750001\t\t\t20120101\t\t4.00")])
    row = claim_files.load_claim_lines(lines, "pharmacy").first()
    assert (row["farmprod"], row["modn"], row["dateInd"], row["bed"]) == ("", "", None, "4.00")


def test_code_files_keep_empty_fields_at_the_end(spark):
    procedures = catalogs.load_procedure_dictionary(golden.lines_df(spark, ['"9"|v|c||']))
    assert [tuple(r) for r in procedures.collect()] == [("9", "")]
    entry = catalogs.load_legacy_drug_catalog(golden.lines_df(spark, ["title", "12;N;p;f;;;"])).first()
    assert (entry["name"], entry["atc"]) == ("N", "")


def test_large_amounts_add_up(spark):
    care = golden.care_df(spark, [("M1", "20120101", "1", None, "1000000000000.00", "2", None, None)])
    assert str(amounts.daily_amounts(care, "care").first()["totaal"]) == "2000000000000.00"


def test_delivered_text_files_become_a_data_folder(spark, scratch):
    """Two care files, one of them sent twice, and one pharmacy file; all lines are made up."""
    import os

    from golden import CURRENT_LINES, LEGACY_LINES, PROCEDURE_LINES
    from medtrail.plans import queries
    from medtrail.plans.dataset import ClaimsDataset

    first = "titles\nA\t20120301\t424104\t\t10.00\t1\tH1\nA\t20120302\t1\t\t1,5\t1\r\n\nA\t2012\nA\t20120303\t1\r\n"
    sent = [
        ("2012-05-01 00:00:00", "care_1.tsv", first),
        ("2012-04-01 10%3A00%3A00.5", "care_1.tsv", first),
        ("2012-04-01 00:00:00", "care_2.tsv", "\nA\t20120303\t1\t\t2\t1\tH1\n"),
        ("2012-04-01 00:00:00", "pharmacy_1.tsv", "x\nA\t1\t456\t\t20120301\t\t3\t1\t1\nB\t1\t2642619\t\t20120301\t\t3\t1\t1\textra\n"),
    ]
    files = {f"deliveries/received_at={at}/name={name}/lines.txt": text for at, name, text in sent}
    files |= {"old": "\n".join(LEGACY_LINES), "new": "\n".join(CURRENT_LINES), "codes": "\n".join(PROCEDURE_LINES)}
    for path, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        with open(f"{scratch}/{path}", "w", newline="") as f:
            f.write(text)
    out = f"{scratch}/loaded"
    ds = ClaimsDataset.load_deliveries(spark, out, f"{scratch}/deliveries", f"{scratch}/old", f"{scratch}/new", f"{scratch}/codes")
    days = {(r["lidano"], r["date"]): r for r in ds.member_history().collect()}
    assert {k: (r["hospital"], r["phase"], str(r["totaal"])) for k, r in days.items()} == {
        ("A", "20120301"): (True, "firstDay", "13.00"),
        ("A", "20120303"): (True, "lastDay", "2.00"),
        ("B", "20120301"): (False, None, "3.00"),
    }
    one = days["A", "20120301"]
    assert (one["procedures"], one["atcs"], one["drugs"]) == (["Caesarean"], ["J01EE01"], ["Cotrim"])
    left_out = spark.read.parquet(f"{out}/left_out_lines.parquet")
    assert sorted((r["file"], r["line_no"], r["reason"]) for r in left_out.collect()) == [
        ("care_1.tsv", 2, "bad_number"), ("care_1.tsv", 3, "blank"), ("care_1.tsv", 4, "short"),
    ]
    assert queries.dataset_info(spark, out).first()["nrGezo"] == 3
    assert queries.screen_drug_combinations(spark, out).count() == 2
