"""Hand-derived cases for jobs that follow medication over time. All members,
products and rules are made up for the tests."""

import itertools
import random
import re

import pytest

import golden
from medtrail.operators import baskets, medication
from medtrail.sources import tables

CLASSES = {"1": "A01", "2": "B02", "3": "C03", "4": "-", "5": "", "6": "A01"}


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame(list(CLASSES.items()), "product string, atc string")


@pytest.fixture(scope="module")
def rules(spark):
    rows = [("R", 1, 1, "A01", "b"), ("R", 1, 2, "B02", "a"), ("R", 1, 2, "C03", "a"), ("S", 2, 1, "C03", "c"), ("S", 2, 2, "C03", "c")]
    return spark.createDataFrame(rows, "rule_id string, rule_order int, group_no int, atc string, comment string")


def dispensed(spark, *rows):
    return golden.pharmacy_df(spark, [(who, day, "1", product, "1", "1", "1") for who, day, product in rows])


def stays(spark, *rows):
    return golden.care_df(spark, [(who, day, "1", None, "1", "1", hospital, None) for who, day, hospital in rows])


def alerts(df):
    return sorted((r["lidano"], r["date"], r["rule_id"], r["comment"], tuple(r["atcs"]), r["linked"]) for r in df.collect())


def test_alerts_cover_exactly_ninety_days_across_a_year(spark, classes, rules):
    sold = dispensed(
        spark,
        ("M", "20121201", "1"), ("M", "20130228", "2"),  # the 90th day, counted from the first
        ("N", "20121201", "1"), ("N", "20130301", "2"),  # one day later
        ("O", "20130101", "3"), ("O", "20130101", "3"), ("O", "20130131", None), ("O", "20130199", "1"),
        ("L0000000000", "20130101", "2"), ("L0000000000", "20130101", "6"), ("L0000000000", "20130102", "4"),
    )
    assert alerts(medication.dated_interaction_alerts(sold, classes, rules)) == [
        ("L0000000000", "20130101", "R", "a", ("A01", "B02"), False),
        ("M", "20130228", "R", "a", ("A01", "B02"), True),
        ("O", "20130101", "S", "c", ("C03",), True),
    ]


def test_changes_count_ninety_days_on_either_side_of_a_stay(spark, classes):
    care = stays(spark, ("M", "20130601", "H"), ("M", "20130603", "H"), ("M", "20130604", None), ("M", "20130610", "H"), ("N", "20130699", "H"))
    sold = dispensed(
        spark, ("M", "20130303", "1"), ("M", "20130302", "2"), ("M", "20130602", "2"), ("M", "20130901", "3"), ("M", "20130901", "3"),
        ("M", "20130902", "1"), ("M", "20130603", "4"), ("N", "20130601", "1"),
    )
    got = medication.medication_changes_around_stays(care, sold, classes).drop("lidano", "linked").collect()
    assert sorted(map(tuple, got)) == [
        ("20130601", "20130603", "A01", 1, 0, "stopped"),
        ("20130601", "20130603", "C03", 0, 2, "started"),
        ("20130610", "20130610", "A01", 0, 1, "started"),
        ("20130610", "20130610", "B02", 1, 0, "stopped"),
        ("20130610", "20130610", "C03", 0, 2, "started"),
    ]


def test_a_member_with_most_claims_is_spread_over_bins(spark, classes):
    days = [f"2012{m:02d}{d:02d}" for m in range(1, 13) for d in range(1, 29)]
    sold = dispensed(spark, *[("L0000000000", day, "1") for day in days for _ in range(5)], ("M", "20120110", "1"))
    care = stays(spark, *[("L0000000000", day, "H" if k % 2 else None) for k, day in enumerate(days)])
    got = medication.medication_changes_around_stays(care, sold, classes)
    by_stay = {r["first_day"]: (r["before"], r["after"]) for r in got.collect()}
    # The 90 days before 20120702 begin on 20120403, those after it end on 20120930.
    assert len(by_stay) == len(days) // 2 and by_stay["20120702"] == (5 * (26 + 28 + 28 + 1), 5 * (26 + 28 + 28))


def test_last_drugs_ignore_the_day_of_admission(spark):
    drugs = spark.createDataFrame(
        [("1", "A01", "Pill", True, True), ("6", "A01", "", True, True), ("7", "A01", "Drops", True, True), ("2", "B02", None, True, False), ("4", "-", "x", True, True)],
        "product string, atc string, name string, has_atc boolean, has_name boolean",
    )
    sold = dispensed(
        spark, ("M", "20120105", "1"), ("M", "20130104", "7"), ("M", "20130104", "6"), ("M", "20130104", "1"), ("M", "20130105", "1"),
        ("M", "20130105", "2"), ("M", "20120101", "4"), ("N", "20130105", "1"),
    )
    care = stays(spark, ("M", "20130105", "H"), ("M", "20130106", None), ("M", "20130107", "H"), ("N", "20130105", "H"), ("O", "20130105", "H"))
    got = medication.last_drugs_before_admission(care, sold, drugs).drop("linked").collect()
    assert sorted(tuple(r) for r in got) == [
        ("M", "20130105", "A01", "20130104", 1, ["Drops", "Pill"]),
        ("M", "20130107", "A01", "20130105", 2, ["Pill"]),
        ("M", "20130107", "B02", "20130105", 2, []),
    ]


def test_class_pairs_and_lift(spark, classes):
    sold = dispensed(spark, ("M", "20120101", "1"), ("M", "20120909", "2"), ("M", "20120909", "2"), ("N", "20120101", "1"), ("N", "20120101", "4"),
                     ("O", "2012", "2"), ("O", "20130101", "1"), ("P", "20120505", None))
    got = baskets.codispensed_drug_classes(sold, classes).collect()
    assert [tuple(r) for r in got] == [("2012", "A01", "B02", 1, 2, 2, 0.75)]


def test_pairs_of_a_large_set_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 10)
    monkeypatch.setattr(baskets, "PAIRS_PER_SHARE", 4)
    owned = {"A": range(9), "B": range(3, 8), None: range(2), "": (1, 4), "C": (5,)}
    names = spark.createDataFrame([(str(k), f"C{k}") for k in range(9)], "product string, atc string")
    sold = dispensed(spark, *[(who, "2012", str(c)) for who, own in owned.items() for c in own for _ in range(2)], ("A", None, "1"), ("A", None, "2"))
    got = baskets.codispensed_drug_classes(sold, names)
    holders = lambda *classes: sum(set(classes) <= set(own) for own in owned.values())
    wanted = [
        ("2012", f"C{a}", f"C{b}", both, holders(a), holders(b), both * 5 / (holders(a) * holders(b)))
        for a, b in itertools.combinations(range(9), 2)
        if (both := holders(a, b))
    ]
    assert sorted(map(tuple, got.collect())) == wanted
    # 48 pairs (36, 10, 1 and 1) of 10 a task.
    assert re.search(r"hashpartitioning\(year#\d+, lidano#\d+, share#\d+L?, 5\)", got._jdf.queryExecution().toString())


def test_similar_baskets_are_found(spark):
    draw = random.Random(5)
    owned = {f"M{k}": set(draw.choices(range(40), k=draw.randint(1, 9))) for k in range(400)}
    owned |= {f"C{k}": {1, 2, 3, 4} for k in range(20)}
    names = spark.createDataFrame([(str(k), f"C{k:02d}") for k in range(40)], "product string, atc string")
    sold = dispensed(spark, *[(who, "2012", str(c)) for who, own in owned.items() for c in own for _ in range(2)])
    wanted = {}
    for (a, x), (b, y) in itertools.combinations(sorted(owned.items()), 2):
        if min(len(x), len(y)) >= 3 and 2 * len(x & y) >= len(x | y):
            wanted[a, b] = (len(x & y), len(x & y) / len(x | y))
    rows = baskets.members_with_similar_baskets(sold, names).collect()
    found = {(r["lidano_1"], r["lidano_2"]): (r["shared"], r["similarity"]) for r in rows}
    assert len(found) == len(rows) and all(wanted[pair] == found[pair] for pair in found)
    assert len(found) >= 0.9 * len(wanted) and len(wanted) > 200


@pytest.mark.parametrize("similarity, least_classes", [(0.5, 3), (0.4, 1), (0.7, 2)])
def test_no_pair_of_usual_baskets_is_missed(spark, similarity, least_classes):
    draw = random.Random(7)
    owned = {f"M{k}": frozenset(draw.choices(range(14), k=draw.randint(1, 12))) for k in range(250)}
    names = spark.createDataFrame([(str(k), f"C{k:02d}") for k in range(14)], "product string, atc string")
    sold = dispensed(spark, *[(who, "2012", str(c)) for who, own in owned.items() for c in own])
    wanted = {
        (a, b)
        for (a, x), (b, y) in itertools.combinations(sorted(owned.items()), 2)
        if min(len(x), len(y)) >= least_classes and len(x & y) / len(x | y) >= similarity
    }
    rows = baskets.members_with_similar_baskets(sold, names, similarity, least_classes).collect()
    assert sorted((r["lidano_1"], r["lidano_2"]) for r in rows) == sorted(wanted)


def test_large_baskets_are_compared(spark):
    """Baskets above the size up to which shared classes are combined."""
    most = baskets.WIDE
    owned = {"A": range(most + 10), "B": range(5, most + 12), "C": range(most - 5), "D": range(100, 103 + most)}
    names = spark.createDataFrame([(str(k), f"C{k:03d}") for k in range(200)], "product string, atc string")
    sold = dispensed(spark, *[(who, "2012", str(c)) for who, own in owned.items() for c in own])
    rows = baskets.members_with_similar_baskets(sold, names).collect()
    assert sorted((r["lidano_1"], r["lidano_2"], r["shared"]) for r in rows) == [("A", "B", most + 5), ("A", "C", most - 5)]


def test_more_claims_are_grouped_by_more_tasks(spark, classes, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 2)
    kept = []
    monkeypatch.setattr(baskets, "materialize", lambda rows: kept.append(rows) or tables.materialize(rows))
    sold = dispensed(spark, *[(f"M{k}", "2012", str(k % 2 + 1)) for k in range(20)])
    baskets.codispensed_drug_classes(sold, classes).collect()
    assert re.search(r"hashpartitioning\(year#\d+, lidano#\d+, 11\)", kept[0]._jdf.queryExecution().toString())


def test_nothing_to_find(spark, classes, rules):
    none, no_care = dispensed(spark, ("M", "x", "1")).limit(0), stays(spark, ("M", "x", None)).limit(0)
    assert medication.dated_interaction_alerts(none, classes, rules).count() == 0
    assert medication.medication_changes_around_stays(no_care, none, classes).count() == 0
    assert baskets.codispensed_drug_classes(none, classes).count() == 0
    assert baskets.members_with_similar_baskets(none, classes).count() == 0
