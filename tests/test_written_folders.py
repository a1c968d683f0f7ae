"""Jobs that write do so in the folders that the caller names."""

import glob

import pytest

import golden
from compare import diff, duck
from medtrail.operators import research
from medtrail.plans import queries as q
from medtrail.plans import reference_sql as sql

SECRET = b"made up for the test"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_research_extract(spark, data_root, scratch, scale):
    folder, out = f"{data_root}/{scale}", f"{scratch}/{scale}"
    q.release_research_extract(spark, folder, SECRET, f"{out}/extract", f"{out}/ids")
    extract, ids = spark.read.parquet(f"{out}/extract"), spark.read.parquet(f"{out}/ids")
    assert extract.columns == ["source", "person", "day", "code", "hospital", "totaal", "linked"]
    assert ids.count() == ids.select("lidano").distinct().count() == ids.select("person").distinct().count()
    known = extract.join(ids, "person").select("source", "lidano", "day", "code", "hospital", "totaal", "linked")
    problem = diff(known, duck(folder), sql.RESEARCH_EXTRACT_BEFORE_RENAMING_SQL)
    assert problem is None, problem


def test_research_ids_depend_on_the_secret(spark):
    care = golden.care_df(spark, [(who, "20120131", "1", None, "1", "1", None, None) for who in ("M", "m", "", None)])
    drugs = golden.pharmacy_df(spark, [("M", "20120101", "1", "7", "3", "1", "3"), ("N", "20129999", "1", "8", "1", "1", "0")])
    ids = lambda secret: {r["lidano"]: r["person"] for r in research.research_ids(care, drugs, secret).collect()}
    first = ids(SECRET)
    assert first == ids(SECRET) and first[None] is None and len(set(first.values())) == 5
    assert not set(first.values()) & set(ids(b"another").values()) - {None}
    classes = spark.createDataFrame([("7", "A")], "product string, atc string")
    rows = research.research_extract(care, drugs, classes, research.research_ids(care, drugs, SECRET), least_members=2).collect()
    got = sorted((r["source"], r["person"] or "", r["day"], r["code"]) for r in rows if r["person"] in (None, first["M"], first["N"]))
    wanted = [("care", "", None, "1"), ("care", first["M"], 30, "1"), ("pharmacy", first["M"], 0, "rare"), ("pharmacy", first["N"], None, "rare")]
    assert got == sorted(wanted)
