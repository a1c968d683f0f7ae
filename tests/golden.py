"""A small invented claims dataset with hand-derived expected results.

All member ids, codes, names and amounts are made up for the tests.
"""

from medtrail.layouts import CARE, PHARMACY
from medtrail.plans.dataset import ClaimsDataset

CARE_ROWS = [
    # lidano, baDat, prestatie, farmprod, bed, gev, hnummer, perstus
    ("A", "20120105", "301011", None, "30.00", "1", None, "5.00"),
    ("A", "20120301", "424104", None, "400.00", "1", "H1", "40.00"),
    ("A", "20120301", "100001", "123", "10.00", "3", None, "2.00"),
    ("A", "20120302", "100001", None, "100.00", "1", "H1", None),
    ("A", "20120310", "100001", None, None, "2", "H1", "7.50"),
    ("A", "20120401", "999999", None, "20.00", None, None, "4.00"),
    ("A", "20120601", "100001", None, "50.00", "1", "H2", "10.00"),
    ("AB", "20120110", "100001", None, "60.00", "1", "H3", "0"),
    ("AB", "20120111", "100001", None, "60.00", "-1", None, "6.00"),
    ("B", "20130101", "301011", None, "25.00", "1", None, "30.00"),
]

PHARMACY_ROWS = [
    # lidano, baDat, prestatie, farmprod, bed, gev, perstus
    ("A", "20120301", "750001", "2642619", "12.00", "2", "3.00"),
    ("A", "20120301", "750001", "2642619", "12.00", "1", "3.00"),
    ("A", "20121120", "750001", "456", "8.00", "1", "1.00"),
    ("A", "20130102", "750001", "123", "4.00", "1", "4.00"),
    ("C", "20111231", "750001", "456", "8.00", "1", "1.00"),
    ("C", "20120101", "750001", "789", "9.00", "1", None),
    ("C", "20120101", "750001", "0000123", "4.00", "1", "1.00"),
    ("C", "20120202", "750001", None, None, None, None),
]

LEGACY_LINES = [
    "cnk;name;pack;firm;atc;category;price",
    "0000123;Old aspirin;;;N02BA01",
    "456;Old cotrim;;;X00XX00",
    "789;-;;;B01AA07",
    "555;No class;;;-",
    "abc;Junk;;;A00AA00",
    "777;Withdrawn;;;A01AA01",
    "777;-;;;-",
]

CURRENT_LINES = [
    "id\tname\tfirm\tform\tatc\tddd\tunit\tcnk1\tcnk2\tcnk3\tcnk4\tremark",
    "1\tCotrim\t\t\tJ01EE01\t\t\t456\t457\t\tn/a",
    "2\tAnticoag\t\t\tB01AA04\t\t\t2642619",
    "3\tCotrim forte\t\t\tJ01EE01\t\t\t0457",
    "4\tDash\t\t\t-\t\t\t900",
]

PROCEDURE_LINES = ['"424104"|||"Caesarean"', '"301011"|||"Dental visit"']


def care_df(spark, rows=CARE_ROWS):
    full = []
    for lidano, day, code, product, bed, gev, hnummer, perstus in rows:
        rec = dict.fromkeys(CARE.columns)
        rec.update(lidano=lidano, baDat=day, prestatie=code, farmprod=product, bed=bed, gev=gev,
                   hnummer=hnummer, perstus=perstus)
        full.append(tuple(rec[c] for c in CARE.columns))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in CARE.columns))


def pharmacy_df(spark, rows=PHARMACY_ROWS):
    full = []
    for lidano, day, code, product, bed, gev, perstus in rows:
        rec = dict.fromkeys(PHARMACY.columns)
        rec.update(lidano=lidano, baDat=day, prestatie=code, farmprod=product, bed=bed, gev=gev, perstus=perstus)
        full.append(tuple(rec[c] for c in PHARMACY.columns))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in PHARMACY.columns))


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def dataset(spark):
    return ClaimsDataset(
        spark,
        care=care_df(spark),
        pharmacy=pharmacy_df(spark),
        legacy_lines=lines_df(spark, LEGACY_LINES),
        current_lines=lines_df(spark, CURRENT_LINES),
        procedure_lines=lines_df(spark, PROCEDURE_LINES),
    )
