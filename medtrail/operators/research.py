"""Claims as researchers may have them: new member ids, days counted from each
member's first claim, and no codes that few members share."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import cents, cents_to_money, quantity, weighted_cents
from ..functions.text import calendar_day, has_value
from ..layouts import UNLINKED_MEMBER
from .enrich import probe_key
from .screening import NOT_AVAILABLE

RARE = "rare"


def research_ids(care: DataFrame, pharmacy: DataFrame, secret: bytes) -> DataFrame:
    """(lidano, person, first_day): a new id for each member of either table,
    and the first real calendar day with a claim.

    `person` is a keyed hash (HMAC-SHA256, 128 bits of it) of lidano: the same
    secret gives the same ids again, and nobody can derive or test them without
    it. The secret stays out of plans and logs, as only the function that runs
    in the tasks holds it.
    """

    @F.arrow_udf("string")
    def person(members: pa.Array) -> pa.Array:
        return pa.array([hmac.digest(secret, m.encode(), "sha256").hex()[:32] if m is not None else None for m in members.to_pylist()], pa.string())

    days = care.select("lidano", "baDat").unionByName(pharmacy.select("lidano", "baDat"))
    members = days.groupBy("lidano").agg(F.min(calendar_day(F.col("baDat"))).alias("first_day"))
    return members.select("lidano", person("lidano").alias("person"), "first_day")


def research_extract(
    care: DataFrame, pharmacy: DataFrame, atc_dict: DataFrame, ids: DataFrame, least_members: int = 10
) -> DataFrame:
    """One row per claim: source, person, day, code, hospital, totaal, linked.

    `ids` come from `research_ids`. `code` is the procedure of a care claim and
    the drug class of a dispensed product; one that fewer than `least_members`
    members have in its source becomes 'rare'. `linked` is false for the claims
    that are filed under one id for many people. A claim without a member stays,
    without person and day.

    The ids are joined to the claims by member. One side has a single row per
    member, so Spark may split a member with very many claims over many tasks.
    """
    cost = cents_to_money(weighted_cents(F.greatest(cents("bed"), cents("perstus")), quantity("gev"))).alias("totaal")
    classes = atc_dict.select(F.col("product").alias("_key"), F.col("atc").alias("code"))
    of_care = care.select(
        F.lit("care").alias("source"), "lidano", "baDat", F.col("prestatie").alias("code"), has_value(F.col("hnummer")).alias("hospital"), cost
    )
    of_pharmacy = (
        pharmacy.select("lidano", "baDat", cost, probe_key("farmprod", ["lidano", "baDat"]).alias("_key"))
        .join(classes, "_key", "left")
        .select(
            F.lit("pharmacy").alias("source"), "lidano", "baDat", F.coalesce("code", F.lit(NOT_AVAILABLE)).alias("code"), F.lit(False).alias("hospital"), "totaal"
        )
    )
    claims = of_care.unionByName(of_pharmacy)
    # At most one row per code.
    rare = claims.groupBy("source", "code").agg(F.count_distinct("lidano").alias("_members")).filter(F.col("_members") < least_members)
    return (
        claims.join(rare, ["source", "code"], "left")
        .join(ids, "lidano", "left")
        .select(
            "source",
            "person",
            F.date_diff(calendar_day(F.col("baDat")), "first_day").alias("day"),
            F.when(F.col("_members").isNull(), F.col("code")).otherwise(RARE).alias("code"),
            "hospital",
            "totaal",
            (~F.col("lidano").eqNullSafe(UNLINKED_MEMBER)).alias("linked"),
        )
    )
