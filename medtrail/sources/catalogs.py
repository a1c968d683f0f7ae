"""Loaders for the code files: two drug catalogs and the procedure list.

The files arrive as raw lines (`line_no`, `line`). Fields are split on every
delimiter, quotes giving no protection, and quotes are deleted afterwards.
Product keys pass through a signed 32-bit integer, so '0001234' is product
'1234' while a claim code '0001234' is not (claims keep their text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import field, int32_text, split_fields, unquote


def load_legacy_drug_catalog(lines: DataFrame) -> DataFrame:
    """Legacy catalog (';'-separated, header on line 0) to product entries.

    One row per line whose field 0 is a 32-bit integer: line_no, product
    (plain integer text), name (field 1) and atc (field 4), text as found.
    """
    fields = split_fields(F.col("line"), ";", drop_trailing_empty=False)
    return (
        lines.filter(F.col("line_no") > 0)
        .select("line_no", fields.alias("_f"))
        .select(
            "line_no",
            int32_text(unquote(field(F.col("_f"), 0))).alias("product"),
            unquote(field(F.col("_f"), 1)).alias("name"),
            unquote(field(F.col("_f"), 4)).alias("atc"),
        )
        .filter(F.col("product").isNotNull())
    )


def load_current_drug_catalog(lines: DataFrame) -> DataFrame:
    """Current catalog (tab-separated, header on line 0) to product entries.

    A line lists up to four product codes in fields 7 to 10; each one that
    is a 32-bit integer gives a row with the line's name (field 1) and atc
    (field 4). name or atc is NULL when the line ends before that field.
    """
    fields = split_fields(F.col("line"), "\t", drop_trailing_empty=True)
    products = F.array(
        *[
            F.struct(F.lit(p).alias("position"), unquote(field(F.col("_f"), p)).alias("code"))
            for p in (7, 8, 9, 10)
        ]
    )
    return (
        lines.filter(F.col("line_no") > 0)
        .select("line_no", fields.alias("_f"))
        .select(
            "line_no",
            unquote(field(F.col("_f"), 1)).alias("name"),
            unquote(field(F.col("_f"), 4)).alias("atc"),
            F.explode(products).alias("_p"),
        )
        .select(
            "line_no",
            F.col("_p.position").alias("position"),
            int32_text(F.col("_p.code")).alias("product"),
            "name",
            "atc",
        )
        .filter(F.col("product").isNotNull())
    )


def load_procedure_dictionary(lines: DataFrame) -> DataFrame:
    """Procedure list ('|'-separated) to one description per code.

    Every line counts, line 0 (the column titles) too. When a code recurs,
    the line with the highest line_no wins. A line with fewer than four
    fields stops the job: the list is malformed.
    """
    fields = split_fields(F.col("line"), "|", drop_trailing_empty=False)
    checked = F.when(
        F.size(F.col("_f")) < 4,
        F.raise_error(F.concat(F.lit("procedure line has fewer than four fields: "), F.col("line"))),
    )
    return (
        lines.select("line_no", "line", fields.alias("_f"))
        .select(
            "line_no",
            F.coalesce(checked.cast("string"), unquote(field(F.col("_f"), 0))).alias("code"),
            unquote(field(F.col("_f"), 3)).alias("description"),
        )
        .groupBy("code")
        .agg(F.max_by("description", "line_no").alias("description"))
    )
