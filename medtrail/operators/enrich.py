"""Claim enrichment: code descriptions, drug attributes, tags and links.

Dictionary lookups are left equi-joins on the exact claim text, so a join
never adds or drops claims (dictionaries have one row per key). No join hint
is given for dictionaries: their size grows with the catalogs, so Spark's
planner decides from the scanned size and AQE re-plans from the measured
size, broadcasting only what is small. When a dictionary is too large to
broadcast, the claim side is shuffled: claims without a product code get
spread keys that match nothing (`probe_key`), and AQE's skew handling
splits other hot keys.

The rule and tag tables carry no hint either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import LAYOUTS

# Reference page for an ATC code; nothing is fetched.
ATC_LINK_PREFIX = "https://www.whocc.no/atc_ddd_index/?code="
ATC_LINK_SUFFIX = "&showdescription=yes"

# Built-in plain-language notes: (claim kind, claim column, exact code, note).
BUILTIN_NOTES = (
    ("care", "prestatie", "424104", "bevalling met keizersnede"),
    ("care", "prestatie", "301011", "tandarts bezoek"),
    ("pharmacy", "farmprod", "2642619", "Antithrombotic medication?"),
)


def probe_key(code: str, spread: list[str]) -> Column:
    """Join key for a left lookup on `code`.

    Rows without a code can never match; instead of all carrying a NULL key,
    which a shuffled join sends to a single task, they get a key made from a
    hash of `spread` columns behind a control character that no dictionary
    key holds. When the dictionary is broadcast this costs one hash per such
    row; when it is shuffled, those rows spread evenly.
    """
    c = F.col(code)
    spare = F.concat(F.lit("\u0001"), F.xxhash64(*spread).cast("string"))
    return F.when(c.isNotNull() & (c != F.lit("")), c).otherwise(spare)


def atc_link(atc: Column) -> Column:
    return F.concat(F.lit(ATC_LINK_PREFIX), atc, F.lit(ATC_LINK_SUFFIX))


def add_procedure_description(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Adds prestatieDesc for the exact procedure code, '' when unknown."""
    d = procedures.select(F.col("code").alias("_code"), F.col("description").alias("_desc"))
    return claims.join(d, claims["prestatie"] == d["_code"], "left").select(
        *[claims[c] for c in claims.columns],
        F.coalesce(F.col("_desc"), F.lit("")).alias("prestatieDesc"),
    )


def add_drug_attributes(claims: DataFrame, drugs: DataFrame) -> DataFrame:
    """Adds atc and name for the exact farmprod text, each '' when unknown.

    `drugs` is the combined drug dictionary, so one join brings both. A
    zero-padded claim code never resolves: dictionary keys are plain
    integers, claim codes stay text.
    """
    d = drugs.select(
        F.col("product").alias("_prod"),
        F.when(F.col("has_atc"), F.col("atc")).alias("_atc"),
        F.when(F.col("has_name"), F.col("name")).alias("_name"),
    )
    keyed = claims.select("*", probe_key("farmprod", claims.columns).alias("_key"))
    joined = keyed.join(d, F.col("_key") == F.col("_prod"), "left")
    return joined.select(
        *[keyed[c] for c in claims.columns],
        F.coalesce(F.col("_atc"), F.lit("")).alias("atc"),
        F.coalesce(F.col("_name"), F.lit("")).alias("name"),
    )


def atc_links(pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Distinct (lidano, baDat, link) for dispensed products with an ATC entry."""
    a = atc_dict.select(F.col("product").alias("farmprod"), "atc")
    return (
        pharmacy.select("lidano", "baDat", "farmprod")
        .join(a, "farmprod")
        .select("lidano", "baDat", atc_link(F.col("atc")).alias("link"))
        .distinct()
    )


def tag_claims(spark: SparkSession, care: DataFrame, pharmacy: DataFrame, tags: DataFrame) -> DataFrame:
    """Claims whose tagged column equals a tag's code exactly, one row per
    (claim, matching tag).

    The tag table names claim columns by text. Only the distinct (source,
    column) pairs it uses are read to the driver; they are bounded by the
    number of claim columns. Each claim table is scanned once: the tagged
    columns are unpivoted and joined to the tag table.
    """
    known = [(k, c) for k, layout in LAYOUTS.items() for c in layout.columns]
    valid = spark.createDataFrame(known, "source string, field string")
    used = (
        tags.select("source", "field").distinct()
        .join(F.broadcast(valid), ["source", "field"], "left_semi")
        .collect()
    )
    labels = tags.select("source", "field", "code", "label")
    out = None
    for source, claims in (("care", care), ("pharmacy", pharmacy)):
        fields = sorted({r["field"] for r in used if r["source"] == source})
        if not fields:
            continue
        cells = F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("code")) for f in fields])
        )
        tagged = (
            claims.select("lidano", "baDat", cells.alias("_c"))
            .select("lidano", "baDat", "_c.field", "_c.code")
            .filter(F.col("code").isNotNull())
            .join(labels.filter(F.col("source") == source), ["field", "code"])
            .select("source", "lidano", "baDat", "field", "code", "label")
        )
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        return spark.createDataFrame(
            [], "source string, lidano string, baDat string, field string, code string, label string"
        )
    return out


def _builtin_note(kind: str) -> Column:
    expr = None
    for k, column, code, note in BUILTIN_NOTES:
        if k != kind:
            continue
        cond = F.col(column) == F.lit(code)
        expr = F.when(cond, F.lit(note)) if expr is None else expr.when(cond, F.lit(note))
    return expr


def interpret_notes(care: DataFrame, pharmacy: DataFrame, atc_dict: DataFrame) -> DataFrame:
    """Plain-language notes per member-day: (lidano, baDat, section, text).

    Sections: 'care' for known procedures, 'pharmacy' for known drugs, 'link'
    for reference pages of resolved drug classes. Distinct within a
    member-day; days with nothing to say give no row. Each claim table is
    scanned once.
    """
    care_notes = care.select(
        "lidano", "baDat", F.lit("care").alias("section"), _builtin_note("care").alias("text")
    ).filter(F.col("text").isNotNull())
    a = atc_dict.select(F.col("product").alias("_p"), F.col("atc").alias("_atc"))
    notes = F.array(
        F.when(
            _builtin_note("pharmacy").isNotNull(),
            F.struct(F.lit("pharmacy").alias("section"), _builtin_note("pharmacy").alias("text")),
        ),
        F.when(
            F.col("_p").isNotNull(),
            F.struct(F.lit("link").alias("section"), atc_link(F.col("_atc")).alias("text")),
        ),
    )
    pharmacy_notes = (
        pharmacy.select("lidano", "baDat", "farmprod", probe_key("farmprod", ["lidano", "baDat"]).alias("_key"))
        .join(a, F.col("_key") == F.col("_p"), "left")
        .select("lidano", "baDat", F.explode(notes).alias("_n"))
        .filter(F.col("_n").isNotNull())
        .select("lidano", "baDat", "_n.section", "_n.text")
    )
    return care_notes.unionByName(pharmacy_notes).distinct()


def section_order() -> Column:
    """Sort key of note sections: care, pharmacy, then links."""
    return F.when(F.col("section") == "care", 0).when(F.col("section") == "pharmacy", 1).otherwise(2)

