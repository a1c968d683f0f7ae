"""`ClaimsDataset`: the loaded claims and code files, with the jobs as methods.

Every method returns a lazy DataFrame; Catalyst plans the whole job and the
caller decides whether to collect, write or count it. Code files are parsed
once per dataset object and projected as needed.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import layouts
from ..layouts import CARE, PHARMACY
from ..operators import amounts, dictionaries, enrich, filters, history, normalize, screening, summaries, timelines
from ..sources import catalogs, claim_files, tables

ALL = filters.ALL
FIRST_DAY = filters.FIRST_DAY
LAST_DAY = filters.LAST_DAY

# Samples shown per dataset after loading.
PREVIEW_ROWS = 2
PREVIEW_PROCEDURES = 10


class ClaimsDataset:
    """Care and pharmacy claims with the drug catalogs and procedure list."""

    def __init__(
        self,
        spark: SparkSession,
        care: DataFrame | None = None,
        pharmacy: DataFrame | None = None,
        legacy_lines: DataFrame | None = None,
        current_lines: DataFrame | None = None,
        procedure_lines: DataFrame | None = None,
        rules: DataFrame | None = None,
        tags: DataFrame | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._given = {
            "care": care,
            "pharmacy": pharmacy,
            "legacy_lines": legacy_lines,
            "current_lines": current_lines,
            "procedure_lines": procedure_lines,
            "rules": rules,
            "tags": tags,
        }
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "ClaimsDataset":
        """Tables of a data folder (`<folder>/<name>.parquet`), each opened
        only when a job first uses it."""
        return cls(spark, folder=folder)

    @classmethod
    def from_files(
        cls, spark: SparkSession, care: str, pharmacy: str, legacy_catalog: str, current_catalog: str, procedures: str
    ) -> "ClaimsDataset":
        """Raw text files: claim extracts (a path may name many files), two drug
        catalogs and the procedure list."""
        return cls(
            spark,
            care=claim_files.read_claim_text_files(spark, care, "care"),
            pharmacy=claim_files.read_claim_text_files(spark, pharmacy, "pharmacy"),
            legacy_lines=tables.read_text_lines(spark, legacy_catalog),
            current_lines=tables.read_text_lines(spark, current_catalog),
            procedure_lines=tables.read_text_lines(spark, procedures),
        )

    @classmethod
    def load_deliveries(
        cls, spark: SparkSession, out: str, deliveries: str, legacy_catalog: str, current_catalog: str, procedures: str
    ) -> "ClaimsDataset":
        """Loads delivered claim files, two drug catalogs and the procedure list,
        all text files, into the new data folder `out`.

        Of a file that came more than once, the first delivery counts. The folder
        has the tables that every job of `plans.queries` reads, and
        `left_out_lines` with the file, line number and reason of each claim line
        that is blank, too short or holds an unreadable amount.
        """
        checked = claim_files.first_receipts(claim_files.validate_deliveries(claim_files.read_delivery_folder(spark, deliveries)))
        write = lambda name, df: df.write.parquet(tables.table_path(out, name))
        write(layouts.CLAIM_FILE_LINES, checked)
        checked = spark.read.parquet(tables.table_path(out, layouts.CLAIM_FILE_LINES))
        write("left_out_lines", checked.filter(~F.col("valid")).drop("valid"))
        write(layouts.CARE_CLAIMS, claim_files.parse_delivered_lines(checked, "care"))
        write(layouts.PHARMACY_CLAIMS, claim_files.parse_delivered_lines(checked, "pharmacy"))
        codes = {
            layouts.LEGACY_CATALOG_LINES: legacy_catalog,
            layouts.CURRENT_CATALOG_LINES: current_catalog,
            layouts.PROCEDURE_LINES: procedures,
        }
        for name, path in codes.items():
            write(name, tables.read_text_lines(spark, path).select("line_no", "line"))
        return cls.from_folder(spark, out)

    _STORED = {
        "legacy_lines": layouts.LEGACY_CATALOG_LINES,
        "current_lines": layouts.CURRENT_CATALOG_LINES,
        "procedure_lines": layouts.PROCEDURE_LINES,
        "rules": layouts.INTERACTION_RULES,
        "tags": layouts.CLAIM_TAGS,
    }

    def _table(self, key: str) -> DataFrame | None:
        if key not in self._tables:
            df = self._given[key]
            if df is None and self._folder is not None:
                if key == "care":
                    df = tables.care_claims(self.spark, self._folder)
                elif key == "pharmacy":
                    df = tables.pharmacy_claims(self.spark, self._folder)
                else:
                    df = tables.read_table(self.spark, self._folder, self._STORED[key])
            self._tables[key] = df
        return self._tables[key]

    care = property(lambda self: self._table("care"))
    pharmacy = property(lambda self: self._table("pharmacy"))
    legacy_lines = property(lambda self: self._table("legacy_lines"))
    current_lines = property(lambda self: self._table("current_lines"))
    procedure_lines = property(lambda self: self._table("procedure_lines"))
    rules = property(lambda self: self._table("rules"))
    tags = property(lambda self: self._table("tags"))

    # Code files -----------------------------------------------------------

    @cached_property
    def legacy_catalog(self) -> DataFrame:
        return catalogs.load_legacy_drug_catalog(self.legacy_lines)

    @cached_property
    def current_catalog(self) -> DataFrame:
        return catalogs.load_current_drug_catalog(self.current_lines)

    @cached_property
    def procedures(self) -> DataFrame:
        return catalogs.load_procedure_dictionary(self.procedure_lines)

    @cached_property
    def drug_dictionary(self) -> DataFrame:
        """Class and name per product in one table (see `dictionaries.drug_dictionary`)."""
        return dictionaries.drug_dictionary(self.legacy_catalog, self.current_catalog)

    @cached_property
    def atc_dictionary(self) -> DataFrame:
        return dictionaries.atc_entries(self.drug_dictionary)

    @cached_property
    def name_dictionary(self) -> DataFrame:
        return dictionaries.name_entries(self.drug_dictionary)

    def claims(self, kind: str) -> DataFrame:
        return self.care if kind == "care" else self.pharmacy

    # Timelines --------------------------------------------------------------

    def care_timeline(
        self, lidano: str = ALL, start=None, end=None, window: str = ALL, compat: bool = False
    ) -> DataFrame:
        """Daily care timeline; phases come from the whole history, then the
        member, range and day-pattern filters apply.

        Without `start` and `end` every recorded day is kept, malformed ones
        ('' or '00000000') included; pass FIRST_DAY and LAST_DAY to keep only
        days inside the usual text range.
        """
        out = timelines.care_timeline(self.care, compat=compat)
        return self._filter_timeline(out, lidano, start, end, window)

    def pharmacy_timeline(
        self, lidano: str = ALL, start=None, end=None, window: str = ALL, compat: bool = False
    ) -> DataFrame:
        """Daily pharmacy timeline; the filters reach the claim scan. Without
        `start` and `end` every recorded day is kept."""
        cond = self._selection(lidano, start, end, window, "baDat")
        if start is not None or end is not None:
            cond = filters.with_partition_pruning(
                self.pharmacy, cond, FIRST_DAY if start is None else start, LAST_DAY if end is None else end
            )
        claims = self.pharmacy.filter(cond)
        return timelines.pharmacy_timeline(claims, compat=compat)

    @staticmethod
    def _selection(lidano: str, start, end, window: str, day: str):
        cond = filters.member_pattern(lidano) & filters.date_pattern(window, day)
        if start is not None or end is not None:
            cond = cond & filters.date_range(
                FIRST_DAY if start is None else start, LAST_DAY if end is None else end, day
            )
        return cond

    def _filter_timeline(self, out: DataFrame, lidano: str, start, end, window: str) -> DataFrame:
        return out.filter(self._selection(lidano, start, end, window, "date"))

    # Events -----------------------------------------------------------------

    def care_events(self, lidano: str | None, day: str | None, compat: bool = False) -> DataFrame:
        """Enriched care claims of one member-day (None selects all)."""
        claims = self._member_day(self.care, lidano, day)
        return amounts.event_view(claims, CARE.columns, self.procedures, self.drug_dictionary, compat=compat)

    def pharmacy_events(self, lidano: str | None, day: str | None) -> DataFrame:
        """Enriched pharmacy claims of one member-day (None selects all)."""
        claims = self._member_day(self.pharmacy, lidano, day)
        return amounts.event_view(claims, PHARMACY.columns, self.procedures, self.drug_dictionary)

    @staticmethod
    def _member_day(claims: DataFrame, lidano: str | None, day: str | None) -> DataFrame:
        if lidano is not None:
            claims = claims.filter(F.col("lidano") == F.lit(lidano))
        if day is not None:
            claims = claims.filter(F.col("baDat") == F.lit(str(day)))
        return claims

    def interpret(self, lidano: str | None = None, day: str | None = None) -> DataFrame:
        """Notes per member-day: (lidano, baDat, section, text)."""
        care = self._member_day(self.care, lidano, day)
        pharmacy = self._member_day(self.pharmacy, lidano, day)
        return enrich.interpret_notes(care, pharmacy, self.atc_dictionary)

    def interpret_day(self, lidano: str, day: str) -> DataFrame:
        """Notes for one member-day: (section, text), care first, then
        pharmacy, then links."""
        return (
            self.interpret(lidano, day)
            .select("section", "text")
            .orderBy(enrich.section_order(), "text")
        )

    # Screening ----------------------------------------------------------------

    def yearly_drug_baskets(self) -> DataFrame:
        return screening.yearly_drug_baskets(self.pharmacy, self.atc_dictionary)

    def screen_drug_combinations(self, lidano: str = ALL, only_matches: bool = False) -> DataFrame:
        """Built-in rules on the baskets of members matching `lidano`."""
        claims = self.pharmacy.filter(filters.member_pattern(lidano))
        return screening.screen_drug_combinations(
            self.spark, claims, self.atc_dictionary, only_matches=only_matches
        )

    def screen_baskets(self) -> DataFrame:
        return screening.screen_baskets(self.pharmacy, self.atc_dictionary, self.rules)

    # Summaries ----------------------------------------------------------------

    def dataset_info(self) -> DataFrame:
        return summaries.dataset_info(self.care, self.pharmacy)

    def list_members(self) -> DataFrame:
        return summaries.members(self.care, self.pharmacy)

    def care_history(self) -> DataFrame:
        """Care member-days with hospital flag, stay phase, claim count and costs.

        The claims of a day stay in the claim table (join on lidano, baDat)
        rather than being nested into the day row, so no row grows with the
        number of claims a member has on one day.
        """
        days = timelines.with_stay_phases(timelines.care_member_days(self.care))
        return days.select("lidano", "baDat", "hospital", "phase", "claims", *amounts.cost_columns())

    def pharmacy_history(self) -> DataFrame:
        """Pharmacy member-days with claim count and costs."""
        return timelines.pharmacy_member_days(self.pharmacy).select(
            "lidano", "baDat", "claims", *amounts.cost_columns()
        )

    def member_history(self) -> DataFrame:
        """Each member's days with care, drugs, hospital phase and cost."""
        return history.member_history(self.care, self.pharmacy, self.procedures, self.drug_dictionary)

    def published(self) -> dict[str, DataFrame]:
        """The datasets a claims store publishes for the other jobs."""
        return {
            "care_claims": normalize.normalize_claims(self.care, CARE),
            "pharmacy_claims": normalize.normalize_claims(self.pharmacy, PHARMACY),
            "care_history": self.care_history(),
            "pharmacy_history": self.pharmacy_history(),
            "atc_dictionary": self.atc_dictionary,
            "name_dictionary": self.name_dictionary,
            "procedure_dictionary": self.procedures,
        }

    def preview_tables(self) -> DataFrame:
        """A few rows of each loaded dataset as JSON text: (dataset, row).

        Of claims and histories, the first and the last row by member and day
        are shown, so both differ whenever the dataset has two different rows.
        Histories are built for the members of those claims only.
        """
        care, pharmacy = _ends(self.care), _ends(self.pharmacy)
        # Two rows each, whatever the size of the tables.
        of = lambda claims, ends: claims.join(F.broadcast(ends.select("lidano")), "lidano", "left_semi")
        ends = ClaimsDataset(self.spark, care=of(self.care, care), pharmacy=of(self.pharmacy, pharmacy))
        samples = {
            "care_claims": care,
            "pharmacy_claims": pharmacy,
            "care_history": _ends(ends.care_history()),
            "pharmacy_history": _ends(ends.pharmacy_history()),
            "atc_dictionary": self.atc_dictionary.limit(PREVIEW_ROWS),
            "procedure_dictionary": self.procedures.limit(PREVIEW_PROCEDURES),
        }
        shown = [
            df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
            for name, df in samples.items()
        ]
        return reduce(DataFrame.unionByName, shown)


def _ends(rows: DataFrame) -> DataFrame:
    """The first and the last row by (lidano, baDat), or one if all are equal."""
    row = F.struct("lidano", "baDat", *(c for c in rows.columns if c not in ("lidano", "baDat")))
    both = rows.agg(F.array_distinct(F.array_compact(F.array(F.min(row), F.max(row)))).alias("_ends"))
    return both.select(F.explode("_ends").alias("_end")).select(*(F.col(f"_end.{c}") for c in rows.columns))
