"""Cost split and cost aggregates.

Per claim the cost is split into the total (max of amount and patient share)
and the insurer's share (total minus patient share). Aggregates weight both
by the quantity and sum exact whole cents as longs, so results do not depend
on the order in which Spark combines partial sums and stay on Spark's fast
fixed-width path; the sums are turned back into decimal(18,2) at the end.

Aggregates use Spark's partial (map-side) aggregation: a very active member
is reduced inside each scan task before anything is shuffled, so a member
holding a large share of all claims does not overload one task.

`compat=True` reproduces the historical report, which printed the insurer's
share under the patient-share name and the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.money import amount, cents, cents_to_money, claim_total, quantity, sum_cents, to_money, weighted_cents
from ..functions.text import year_of


def split_claim_amounts(claims: DataFrame, source: str) -> DataFrame:
    """Per claim: totaal and ziv per unit (not weighted) and gev as integer."""
    t = claim_total()
    return claims.select(
        F.lit(source).alias("source"),
        "lidano",
        "baDat",
        "prestatie",
        "farmprod",
        to_money(t).alias("totaal"),
        to_money(t - amount("perstus")).alias("ziv"),
        quantity("gev").alias("gev"),
    )


def cost_sums() -> list[Column]:
    """Aggregate expressions for claims carrying _t, _p (cents) and _g:
    quantity-weighted sums of total (_tt) and patient share (_pp), in cents."""
    return [
        sum_cents(weighted_cents("_t", "_g")).alias("_tt"),
        sum_cents(weighted_cents("_p", "_g")).alias("_pp"),
    ]


def with_cost_parts(claims: DataFrame, *keep: str) -> DataFrame:
    """Project the kept columns plus per-claim total and patient share (both
    in cents) and quantity."""
    p = cents("perstus")
    return claims.select(
        *keep,
        F.greatest(cents("bed"), p).alias("_t"),
        p.alias("_p"),
        quantity("gev").alias("_g"),
    )


def cost_columns(compat: bool = False) -> list[Column]:
    """Final totaal, perstus, ziv (decimal(18,2)) from the _tt and _pp sums."""
    patient = F.col("_pp")
    insurer = F.col("_tt") - F.col("_pp")
    if compat:
        patient, insurer = insurer, patient
    return [
        cents_to_money(F.col("_tt")).alias("totaal"),
        cents_to_money(patient).alias("perstus"),
        cents_to_money(insurer).alias("ziv"),
    ]


def daily_amounts(claims: DataFrame, source: str, compat: bool = False) -> DataFrame:
    """Per member-day of one claim source: totaal, perstus, ziv."""
    return (
        with_cost_parts(claims, "lidano", "baDat")
        .groupBy("lidano", "baDat")
        .agg(*cost_sums())
        .select(F.lit(source).alias("source"), "lidano", "baDat", *cost_columns(compat))
    )


def member_year_costs(claims: DataFrame, source: str) -> DataFrame:
    """Per member and year (first four characters of the day) of one source."""
    return (
        with_cost_parts(claims, "lidano", year_of(F.col("baDat")).alias("year"))
        .groupBy("lidano", "year")
        .agg(F.count(F.lit(1)).alias("claims"), *cost_sums())
        .select(F.lit(source).alias("source"), "lidano", "year", "claims", *cost_columns())
    )


def event_view(
    claims: DataFrame,
    columns: tuple[str, ...],
    procedures: DataFrame,
    drugs: DataFrame,
    compat: bool = False,
) -> DataFrame:
    """Claims as events: display text, integer quantity, descriptions, drug
    attributes and the per-unit cost split. bed and perstus are replaced by
    totaal and ziv."""
    from .enrich import add_drug_attributes, add_procedure_description

    t = claim_total()
    costed = claims.select(
        *columns,
        to_money(t).alias("_totaal"),
        to_money(t - amount("perstus")).alias("_ziv"),
        quantity("gev").alias("_gev"),
    )
    enriched = add_drug_attributes(add_procedure_description(costed, procedures), drugs)
    out = []
    for c in columns:
        if c in ("bed", "perstus"):
            continue
        if c == "gev":
            out.append(F.col("_gev").alias("gev"))
        elif c == "norm2" and compat:
            continue
        else:
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
    out += [
        "prestatieDesc",
        "atc",
        "name",
        F.col("_totaal").alias("totaal"),
        F.col("_ziv").alias("ziv"),
    ]
    if compat and "norm2" in columns:
        out.append(F.coalesce(F.col("norm2"), F.lit("")).alias("nom2"))
    return enriched.select(*out)
