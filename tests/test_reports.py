"""Hand-derived cases for care paths and reports. All rows are made up."""

import itertools
import random
import re
import statistics
from decimal import Decimal

import golden
from medtrail.operators import care_paths, reports
from medtrail.sources import tables


def has_path(days, path):
    """Whether the codes of `path` were claimed in order, each on a later day."""
    at = ""
    for code in path:
        later = [d for d, c in days if c == code and d > at]
        if not later:
            return False
        at = min(later)
    return True


def test_frequent_sequences_equal_brute_force(spark):
    draw = random.Random(2)
    rows = [(f"M{m}", f"201201{draw.randint(1, 20):02d}", draw.choice("aaabbcd")) for m in range(12) for _ in range(draw.randint(1, 9))]
    rows += [("X", "20129999", "a"), ("M1", "20120101", "")]
    care = golden.care_df(spark, [(who, day, code, None, None, None, None, None) for who, day, code in rows + rows[:5]])
    members = {m: [(d, c) for who, d, c in rows if who == m and c] for m in {r[0] for r in rows} - {"X"}}
    for share, least in (("0.25", 3), ("0.5", 6)):
        wanted, n = {}, len(members)
        for length in range(2, 8):
            for path in itertools.product("abcd", repeat=length):
                count = sum(has_path(days, path) for days in members.values())
                if count >= least:
                    wanted[path] = (count, count / n)
        got = care_paths.frequent_care_sequences(care, share).collect()
        assert {tuple(r["procedures"]): (r["members"], r["share"]) for r in got} == wanted and len(got) == len(wanted) > 0
    assert care_paths.frequent_care_sequences(care.limit(0)).collect() == []


def test_histories_are_stored_once_for_all_lengths(spark, monkeypatch):
    """Longer sequences add no rows per member to what is stored."""
    kept = []
    monkeypatch.setattr(care_paths, "materialize", lambda rows: kept.append(tables.materialize(rows)) or kept[-1])
    care = golden.care_df(spark, [(who, f"2012010{day}", code, None, None, None, None, None) for who in "MN" for day, code in enumerate("abcde", 1)])
    found = care_paths.frequent_care_sequences(care, "1").collect()
    assert len(found) == 2**5 - 5 - 1 and [rows.count() for rows in kept] == [2]


def test_cube_counts_members_once(spark):
    care = golden.care_df(spark, [("M", "20120101", "1", "7", "10", "1", None, "2"), ("M", "20130101", "1", None, "5", "2", None, None)])
    pharmacy = golden.pharmacy_df(spark, [("M", "20120101", "1", "7", "3", "1", "3"), ("N", "20120101", "1", "8", "1", "1", "0")])
    classes = spark.createDataFrame([("7", "A"), ("8", None)], "product string, atc string")
    rows = reports.cost_cube(care, pharmacy, classes).collect()
    cube = {(r["year"], r["source"], r["atc"]): (r["claims"], r["members"], r["totaal"], r["ziv"]) for r in rows}
    assert len(cube) == len(rows)
    assert cube[None, None, None] == (4, 2, Decimal("24.00"), Decimal("19.00"))
    assert cube["2012", None, "A"] == (2, 1, Decimal("13.00"), Decimal("8.00"))
    assert cube[None, "care", "NA"] == (1, 1, Decimal("10.00"), Decimal("10.00"))
    assert sum(c for (y, s, a), (c, *_) in cube.items()) == 8 * 4
    assert reports.cost_cube(care.limit(0), pharmacy.limit(0), classes).count() == 0


def test_cube_uses_more_tasks_for_more_claims(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    care = golden.care_df(spark, [(f"M{k}", "20120101", "1", None, "10", "1", None, "2") for k in range(20)])
    classes = spark.createDataFrame([("7", "A")], "product string, atc string")
    cube = reports.cost_cube(care, golden.pharmacy_df(spark).limit(0), classes)
    assert re.search(r"hashpartitioning\(lidano#\d+, 11\)", cube._jdf.queryExecution().toString())
    assert {r["members"] for r in cube.collect()} == {20}


def test_repeated_claims_treat_null_as_empty(spark):
    one = ("M", "20120101", "1", None, "10.00", "-2", None, "12.5")
    care = golden.care_df(spark, [one] * 3 + [("M", "20120101", "1", "", "10.00", "-2", "", "12.5"), ("M", "20120101", "1", None, "10.0", "-2", None, "12.5")])
    got = reports.repeated_claims(care, golden.pharmacy_df(spark).limit(0)).collect()
    assert [tuple(r) for r in got] == [("care", "M", "20120101", "1", "", "", 4, Decimal("-75.00"), Decimal("0.00"))]


def test_medians(spark):
    draw = random.Random(1)
    rows = [(k, draw.choice([0.5, draw.random()])) for k in "abbcccc" for _ in range(draw.randint(1, 99))] + [("d", 3.0)]
    wanted = {k: statistics.median(v for x, v in rows if x == k) for k in "abcd"}
    df = spark.createDataFrame(rows, "k string, v double")
    assert {r["k"]: r["median"] for r in reports.medians(df, "k", "v").collect()} == wanted


def test_outliers_among_prescribers(spark):
    """Forty ordinary prescribers, one who prescribes group B only, and one with few claims."""
    draw = random.Random(4)
    sold = [(f"P{k}", draw.choice("1112")) for k in range(40) for _ in range(60)]
    sold += [("odd", "2")] * 60 + [("small", "2")] * 9 + [("", "2"), (None, "1")]
    pharmacy = golden.pharmacy_df(spark, [("M", "2012", "1", p, None, None, None) for _, p in sold]).limit(0)
    rows = spark.createDataFrame([(who, p) for who, p in sold], "voorsNr string, farmprod string")
    pharmacy = pharmacy.unionByName(rows, allowMissingColumns=True)
    classes = spark.createDataFrame([("1", "A1"), ("2", "B1")], "product string, atc string")
    got = {(r["voorsNr"], r["drug_group"]): r for r in reports.unusual_prescribers(pharmacy, classes).collect()}
    assert len(got) == 82 and {k for k, r in got.items() if r["unusual"]} == {("odd", "B")}
    assert got["odd", "A"]["claims"] == 0 and got["odd", "A"]["expected"] + got["odd", "B"]["expected"] == 60
    only_a = reports.unusual_prescribers(pharmacy.filter("farmprod = '1'"), classes).collect()
    assert only_a and all(r["score"] is None and not r["unusual"] for r in only_a)
    assert reports.unusual_prescribers(pharmacy.limit(0), classes).count() == 0
