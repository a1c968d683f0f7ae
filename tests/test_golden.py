"""Hand-derived results on the invented dataset of golden.py."""

from decimal import Decimal

import pytest

import golden
from medtrail.operators import timelines


@pytest.fixture(scope="module")
def ds(spark):
    return golden.dataset(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dictionaries(ds):
    atc = dict(_rows(ds.atc_dictionary, "product", "atc"))
    names = dict(_rows(ds.name_dictionary, "product", "name"))
    assert atc == {
        "123": "N02BA01", "456": "J01EE01", "457": "J01EE01", "789": "B01AA07",
        "900": "-", "2642619": "B01AA04",
    }
    assert names == {
        "123": "Old aspirin", "456": "Cotrim", "457": "Cotrim forte", "555": "No class",
        "900": "Dash", "2642619": "Anticoag",
    }


def test_care_timeline_default(ds):
    got = _rows(ds.care_timeline(), "lidano", "date", "hospital", "phase", "totaal", "perstus", "ziv")
    d = Decimal
    assert got == [
        ("A", "20120105", False, None, d("30.00"), d("5.00"), d("25.00")),
        ("A", "20120301", True, "firstDay", d("430.00"), d("46.00"), d("384.00")),
        ("A", "20120302", True, "midDay", d("100.00"), d("0.00"), d("100.00")),
        ("A", "20120310", True, "lastDay", d("15.00"), d("15.00"), d("0.00")),
        ("A", "20120401", False, None, d("0.00"), d("0.00"), d("0.00")),
        ("A", "20120601", True, "1day", d("50.00"), d("10.00"), d("40.00")),
        ("AB", "20120110", True, "1day", d("60.00"), d("0.00"), d("60.00")),
        ("AB", "20120111", False, None, d("-60.00"), d("-6.00"), d("-54.00")),
        ("B", "20130101", False, None, d("30.00"), d("30.00"), d("0.00")),
    ]


@pytest.mark.parametrize("partitions", [1, 2, 3, 7])
def test_care_timeline_compat_any_partitioning(ds, partitions):
    days = timelines.care_member_days(ds.care)
    phased = timelines.with_stay_phases_across_members(days, partitions=partitions)
    got = _rows(phased, "lidano", "baDat", "phase")
    assert got == [
        ("A", "20120301", "firstDay"),
        ("A", "20120302", "midDay"),
        ("A", "20120310", "lastDay"),
        ("A", "20120401", None),
        ("A", "20120601", "firstDay"),
        ("AB", "20120110", "lastDay"),
        ("AB", "20120111", None),
    ]


def test_care_timeline_compat_swaps_shares(ds):
    got = {(r["lidano"], r["date"]): (r["perstus"], r["ziv"]) for r in ds.care_timeline(compat=True).collect()}
    assert got[("A", "20120301")] == (Decimal("384.00"), Decimal("46.00"))


def test_filter_keeps_phase(ds):
    rows = ds.care_timeline(lidano="A", start="20120302").orderBy("date").collect()
    assert rows[0]["phase"] == "midDay"


def test_member_pattern_is_anchored(ds):
    got = {r["lidano"] for r in ds.care_timeline(lidano="A|B").collect()}
    assert got == {"A", "B"}


def test_pharmacy_timeline(ds):
    got = _rows(ds.pharmacy_timeline(), "lidano", "date", "claims", "totaal", "perstus", "ziv")
    d = Decimal
    assert got == [
        ("A", "20120301", 2, d("36.00"), d("9.00"), d("27.00")),
        ("A", "20121120", 1, d("8.00"), d("1.00"), d("7.00")),
        ("A", "20130102", 1, d("4.00"), d("4.00"), d("0.00")),
        ("C", "20111231", 1, d("8.00"), d("1.00"), d("7.00")),
        ("C", "20120101", 2, d("13.00"), d("1.00"), d("12.00")),
        ("C", "20120202", 1, d("0.00"), d("0.00"), d("0.00")),
    ]


def test_screening(ds):
    baskets = {(r["year"], r["lidano"]): r["atcs"] for r in ds.yearly_drug_baskets().collect()}
    assert baskets == {
        ("2011", "C"): ["J01EE01"],
        ("2012", "A"): ["B01AA04", "B01AA04", "J01EE01"],
        ("2012", "C"): ["B01AA07", "NA", "NA"],
        ("2013", "A"): ["N02BA01"],
    }
    screened = {(r["year"], r["lidano"]): r["comments"] for r in ds.screen_drug_combinations().collect()}
    assert screened[("2011", "C")] == []
    assert screened[("2012", "C")] == []
    assert screened[("2012", "A")] == ["Effect van coumarines wordt versterkt met risico op bloeding"]
    assert screened[("2013", "A")] == ["Test filter with known ATC code N02BA01"]
    only = {(r["year"], r["lidano"]) for r in ds.screen_drug_combinations(only_matches=True).collect()}
    assert only == {("2012", "A"), ("2013", "A")}


def test_care_events(ds):
    rows = {r["prestatie"]: r for r in ds.care_events("A", "20120301").collect()}
    c = rows["424104"]
    assert (c["prestatieDesc"], c["atc"], c["name"], c["totaal"], c["ziv"], c["gev"]) == (
        "Caesarean", "", "", Decimal("400.00"), Decimal("360.00"), 1)
    c = rows["100001"]
    assert (c["prestatieDesc"], c["atc"], c["name"], c["totaal"], c["ziv"], c["gev"]) == (
        "", "N02BA01", "Old aspirin", Decimal("10.00"), Decimal("8.00"), 3)
    compat = ds.care_events("A", "20120301", compat=True)
    assert "nom2" in compat.columns and "norm2" not in compat.columns


def test_pharmacy_events_zero_padded_code(ds):
    rows = {r["farmprod"]: r for r in ds.pharmacy_events("C", "20120101").collect()}
    assert (rows["789"]["atc"], rows["789"]["name"]) == ("B01AA07", "")
    assert (rows["0000123"]["atc"], rows["0000123"]["name"]) == ("", "")


def test_interpret_day(ds):
    got = [(r["section"], r["text"]) for r in ds.interpret_day("A", "20120301").collect()]
    assert got == [
        ("care", "bevalling met keizersnede"),
        ("pharmacy", "Antithrombotic medication?"),
        ("link", "https://www.whocc.no/atc_ddd_index/?code=B01AA04&showdescription=yes"),
    ]


def test_info_and_padding(ds):
    info = ds.dataset_info().first()
    assert (info["n_persons"], info["nrGezo"], info["nrFarma"]) == (4, 10, 8)
    assert timelines.pad_care_claims(ds.care).count() == 16
    assert sorted(r["lidano"] for r in ds.list_members().collect()) == ["A", "AB", "B", "C"]


def test_stay_episodes(ds):
    got = _rows(timelines.hospital_stay_episodes(ds.care), "lidano", "first_day", "last_day", "days", "totaal")
    assert got == [
        ("A", "20120301", "20120310", 3, Decimal("545.00")),
        ("A", "20120601", "20120601", 1, Decimal("50.00")),
        ("AB", "20120110", "20120110", 1, Decimal("60.00")),
    ]


def test_readmissions(ds, spark):
    got = _rows(timelines.hospital_readmissions(ds.care), "lidano", "first_day", "last_day", "days", "previous_last_day", "gap_days", "readmission")
    assert got == [
        ("A", "20120301", "20120302", 2, None, None, False),
        ("A", "20120310", "20120310", 1, "20120302", 8, True),
        ("A", "20120601", "20120601", 1, "20120310", 83, False),
        ("AB", "20120110", "20120110", 1, None, None, False),
    ]
    # An outpatient claim in between does not end an admission; an unreal day is no day in hospital.
    care = golden.care_df(spark, [
        ("M", "20130101", "1", None, "1", "1", "H", None),
        ("M", "20130102", "1", None, "1", "1", None, None),
        ("M", "20130104", "1", None, "1", "1", "H", None),
        ("M", "20130199", "1", None, "1", "1", "H", None),
    ])
    assert _rows(timelines.hospital_readmissions(care), "first_day", "last_day", "days") == [("20130101", "20130104", 2)]


def test_cohort_as_list_or_table(ds, spark):
    from medtrail.operators import filters

    as_list = filters.filter_cohort(ds.care, ["AB", "B"])
    as_table = filters.filter_cohort(ds.care, spark.createDataFrame([("AB",), ("B",), ("B",)], "lidano string"))
    assert sorted(r["baDat"] for r in as_list.collect()) == ["20120110", "20120111", "20130101"]
    assert sorted(map(tuple, as_list.collect()), key=repr) == sorted(map(tuple, as_table.collect()), key=repr)


def test_claims_of_a_large_cohort_are_not_sorted(ds, spark, monkeypatch):
    from medtrail.operators import filters

    cohort = spark.createDataFrame([("AB",), ("B",), ("B",)], "lidano string")
    few = filters.filter_cohort(ds.care, cohort)
    monkeypatch.setattr(filters, "SENT_MEMBERS", 1)
    many = filters.filter_cohort(ds.care, cohort)
    plans = [rows._jdf.queryExecution().executedPlan().toString() for rows in (few, many)]
    assert "BroadcastHashJoin" in plans[0] and "ShuffledHashJoin" in plans[1] and "Sort " not in plans[1]
    assert sorted(map(tuple, few.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr) != []


def test_polypharmacy(ds):
    from medtrail.operators import screening

    got = _rows(screening.yearly_polypharmacy(ds.pharmacy, ds.atc_dictionary, threshold=2),
                "year", "lidano", "claims", "classes", "polypharmacy")
    assert got == [
        ("2011", "C", 1, 1, False),
        ("2012", "A", 3, 2, True),
        ("2012", "C", 3, 1, False),
        ("2013", "A", 1, 1, False),
    ]


def test_unknown_class_is_no_class(spark):
    from medtrail.operators import screening

    pharmacy = golden.pharmacy_df(spark, [("M", "20120101", "1", p, "1", "1", "1") for p in ("1", "2", "3", "4", None)])
    classes = spark.createDataFrame([("1", "-"), ("2", ""), ("3", "A"), ("4", "B")], "product string, atc string")
    assert _rows(screening.yearly_polypharmacy(pharmacy, classes), "claims", "classes") == [(5, 2)]


def test_previews_show_different_rows_of_their_datasets(ds, spark):
    import json

    care = golden.care_df(spark, [golden.CARE_ROWS[0]] * 25 + golden.CARE_ROWS)
    loaded = type(ds)(spark, care, ds.pharmacy, ds.legacy_lines, ds.current_lines, ds.procedure_lines)
    shown = [(r["dataset"], r["row"]) for r in loaded.preview_tables().collect()]
    assert len(set(shown)) == len(shown)
    sizes = {"care_claims": 2, "pharmacy_claims": 2, "care_history": 2, "pharmacy_history": 2, "atc_dictionary": 2, "procedure_dictionary": 2}
    assert {d: [x for x, _ in shown].count(d) for d in sizes} == sizes
    whole = {"care_claims": care, "pharmacy_claims": ds.pharmacy, "care_history": loaded.care_history(),
             "pharmacy_history": ds.pharmacy_history(), "atc_dictionary": ds.atc_dictionary, "procedure_dictionary": ds.procedures}
    for name, df in whole.items():
        rows = {json.dumps(r.asDict(), default=str, sort_keys=True) for r in df.collect()}
        for dataset, row in shown:
            if dataset == name:
                found = {k: f"{v:.2f}" if isinstance(v, float) else v for k, v in json.loads(row).items()}
                assert json.dumps(found, sort_keys=True) in rows


def test_dataset_from_text_files(ds, spark, scratch):
    paths = {name: f"{scratch}/{name}.txt" for name in ("care", "pharmacy", "legacy_catalog", "current_catalog", "procedures")}
    contents = {"legacy_catalog": golden.LEGACY_LINES, "current_catalog": golden.CURRENT_LINES, "procedures": golden.PROCEDURE_LINES}
    for kind, claims in (("care", ds.care), ("pharmacy", ds.pharmacy)):
        contents[kind] = ["any\ttitles"] + ["\t".join(x or "" for x in r) for r in claims.collect()]
    for name, path in paths.items():
        with open(path, "w") as f:
            f.write("\n".join(contents[name]) + "\n")
    loaded = type(ds).from_files(spark, **paths)
    for rows in (lambda d: d.care_timeline(), lambda d: d.pharmacy_timeline(), lambda d: d.screen_drug_combinations(), lambda d: d.procedures):
        assert sorted(map(repr, rows(loaded).collect())) == sorted(map(repr, rows(ds).collect()))
