"""Incoming claim files: loading, validation and parsing of delivered lines.

Claim files are tab-separated without quoting rules; line 0 of each file is
a header. They arrive as rows of (file, line_no, received_at, line), one per
physical line, and a file may be delivered again later, unchanged.

Two readings exist:

* `load_claim_lines` mirrors the extract loader: every receipt counts,
  trailing empty fields do not, empty fields after the last required one
  become NULL, and a line that ends before its last required field is left out (and
  reported by `rejected_claim_lines`).
* `validate_deliveries` and `parse_delivered_lines` serve the delivery
  pipeline: one trailing carriage return is removed, empty fields are kept
  as '', and lines with unreadable amounts go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.text import field, split_fields
from ..layouts import LAYOUTS, ClaimLayout
from .tables import read_text_lines

CLAIM_FILE_LINES_SCHEMA = StructType(
    [
        StructField("file", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("received_at", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)

AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
QUANTITY_PATTERN = r"\A-?[0-9]+\z"


def kind_of(file: Column) -> Column:
    """'care' or 'pharmacy' from a claim file name's prefix."""
    return (
        F.when(file.startswith("care_"), F.lit("care"))
        .when(file.startswith("pharmacy_"), F.lit("pharmacy"))
    )


def _layout_columns(fields: Column, layout: ClaimLayout) -> list[Column]:
    """The claim columns of a split line. The leading fields that every line
    must have keep their text, '' included; later ones are NULL when empty."""
    out = []
    for i, name in enumerate(layout.columns):
        value = field(fields, i)
        if i >= layout.n_required:
            value = F.nullif(value, F.lit(""))
        out.append(value.cast("string").alias(name))
    return out


def _loader_fields(lines: DataFrame, layout: ClaimLayout) -> DataFrame:
    return lines.filter(
        (F.col("line_no") > 0) & F.col("file").startswith(layout.kind + "_")
    ).select("*", split_fields(F.col("line"), "\t", drop_trailing_empty=True).alias("_f"))


def load_claim_lines(lines: DataFrame, kind: str, predicate: Column | None = None) -> DataFrame:
    """Claims of one kind from raw file lines, as the extract loader reads them.

    Every receipt of a file counts and headers (line 0) are skipped. Nothing
    is trimmed. Lines ending before their last required field are left out.
    `predicate`, a Column over the claim columns, keeps only matching claims
    (for example a cohort or a year).
    """
    layout = LAYOUTS[kind]
    claims = (
        _loader_fields(lines, layout)
        .filter(F.size("_f") >= layout.n_required)
        .select(*_layout_columns(F.col("_f"), layout))
    )
    return claims if predicate is None else claims.filter(predicate)


def rejected_claim_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lines that `load_claim_lines` leaves out, with file and line number."""
    layout = LAYOUTS[kind]
    return (
        _loader_fields(lines, layout)
        .filter(F.size("_f") < layout.n_required)
        .select(
            "file",
            "line_no",
            "received_at",
            F.when(F.col("line") == "", F.lit("blank")).otherwise(F.lit("short")).alias("reason"),
        )
    )


def read_claim_text_files(
    spark: SparkSession, path: str, kind: str, predicate: Column | None = None
) -> DataFrame:
    """Claims of one kind from tab-separated text files.

    The first line of every file is its header, whatever it says. Blank lines
    and lines ending before their last required field are left out.
    """
    layout = LAYOUTS[kind]
    # One column per line: no line holds the separator, and quotes mean nothing.
    reader = spark.read.schema("line string").options(header=True, sep="\x01", quote="", emptyValue="")
    claims = (
        reader.csv(path)
        .select(split_fields(F.col("line"), "\t", drop_trailing_empty=True).alias("_f"))
        .filter(F.size("_f") >= layout.n_required)
        .select(*_layout_columns(F.col("_f"), layout))
    )
    return claims if predicate is None else claims.filter(predicate)


def read_delivery_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of delivered claim files as (file, line_no, received_at, line).

    Each delivery is one text file in a folder that tells when it came and
    what it is called: `<path>/received_at=<time>/name=<file name>/`.
    """
    lines = read_text_lines(spark, path, "received_at timestamp, name string", lineSep="\n")
    return lines.select(F.col("name").alias("file"), "line_no", "received_at", "line")


def _delivery_fields(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"\r\z", ""), "\t", -1)


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Check every delivered claim line (line_no > 0, every receipt).

    reason, the first that applies: 'blank' (empty line), 'short' (the line
    ends before the kind's last required field), 'bad_number' (an amount or
    quantity that is not a plain number); NULL for a loadable line.
    """
    care, pharmacy = LAYOUTS["care"], LAYOUTS["pharmacy"]
    f = F.col("_f")
    kind = F.col("kind")
    text = F.regexp_replace(F.col("line"), r"\r\z", "")

    def pos(name: str) -> Column:
        return F.when(kind == "care", field(f, care.position(name))).otherwise(
            field(f, pharmacy.position(name))
        )

    def bad(value: Column, pattern: str) -> Column:
        return F.coalesce(value != "", F.lit(False)) & ~F.coalesce(value.rlike(pattern), F.lit(False))

    n_required = F.when(kind == "care", F.lit(care.n_required)).otherwise(
        F.lit(pharmacy.n_required)
    )
    reason = (
        F.when(text == "", F.lit("blank"))
        .when(F.size(f) < n_required, F.lit("short"))
        .when(
            bad(pos("bed"), AMOUNT_PATTERN)
            | bad(pos("perstus"), AMOUNT_PATTERN)
            | bad(pos("gev"), QUANTITY_PATTERN),
            F.lit("bad_number"),
        )
    )
    return (
        lines.filter(F.col("line_no") > 0)
        .select(
            "file",
            "line_no",
            "received_at",
            "line",
            kind_of(F.col("file")).alias("kind"),
            _delivery_fields(F.col("line")).alias("_f"),
        )
        .select(
            "file",
            "line_no",
            "received_at",
            "kind",
            "line",
            reason.alias("reason"),
        )
        .select(
            "file",
            "line_no",
            "received_at",
            "kind",
            F.col("reason").isNull().alias("valid"),
            "reason",
            "line",
        )
    )


def first_receipts(lines: DataFrame) -> DataFrame:
    """Each (file, line_no) once, from its earliest receipt.

    A resent file repeats its lines with a later received_at; only the first
    delivery counts. The shuffle is on (file, line_no), which spreads evenly.
    """
    return lines.groupBy("file", "line_no").agg(
        F.min_by(F.struct(*[c for c in lines.columns if c not in ("file", "line_no")]), "received_at").alias("_r")
    ).select("file", "line_no", "_r.*")


def parse_delivered_lines(checked: DataFrame, kind: str) -> DataFrame:
    """Valid delivered lines of one kind as claims in the kind's layout.

    One trailing carriage return is removed, fields keep their text ('' stays
    ''), absent fields are NULL and extra fields are ignored.
    """
    layout = LAYOUTS[kind]
    f = _delivery_fields(F.col("line"))
    out = []
    for i, name in enumerate(layout.columns):
        out.append(field(f, i).cast("string").alias(name))
    return checked.filter(F.col("valid") & (F.col("kind") == kind)).select(*out)


def write_validated_deliveries(checked: DataFrame, root: str) -> DataFrame:
    """Write a validation result as tables under `root` (a new folder):
    `checked` (every line with its result), `quarantine` (invalid lines with
    their reason) and `care`, `pharmacy` (valid lines parsed as claims).
    Returns the stored check results."""
    spark = checked.sparkSession
    checked.write.parquet(f"{root}/checked")
    stored = spark.read.parquet(f"{root}/checked")
    stored.filter(~F.col("valid")).write.parquet(f"{root}/quarantine")
    for kind in LAYOUTS:
        parse_delivered_lines(stored, kind).write.parquet(f"{root}/{kind}")
    return stored


def load_and_report(lines: DataFrame, kind: str, report_path: str) -> DataFrame:
    """`load_claim_lines`, after writing the left-out lines (file, line_no,
    received_at, reason) as a table at `report_path`."""
    rejected_claim_lines(lines, kind).write.parquet(report_path)
    return load_claim_lines(lines, kind)
