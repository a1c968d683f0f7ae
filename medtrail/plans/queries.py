"""Runnable jobs: each function takes a SparkSession and a data folder
holding the stored tables, and returns the job's result as a DataFrame.

Parameters that a job needs (a member, a day, patterns) have defaults: the
unlinked-claims pseudonym `UNLINKED_MEMBER`, a sample day, and the
whole-table pattern. Jobs that write take the folder to write to as an
argument; without it, they write into a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import layouts
from ..layouts import CARE, PHARMACY, UNLINKED_MEMBER
from ..operators import (
    amounts, baskets, care_paths, dictionaries, enrich, filters, medication, normalize, reports, research, screening, summaries, timelines,
)
from ..sources import catalogs, claim_files, tables
from ..sources.export import export_care_timeline_json as _export_json
from .dataset import ClaimsDataset

SAMPLE_DAY = "20150615"
# Product code of the antithrombotic drug that defines the sample cohort.
ANTITHROMBOTIC_PRODUCT = "2642619"
SAMPLE_MEMBER_PATTERN = "L1[A-Z0-9]*|L0000000000"


def _ds(spark: SparkSession, folder: str) -> ClaimsDataset:
    return ClaimsDataset.from_folder(spark, folder)


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


# Code files and dictionaries ---------------------------------------------


def load_legacy_drug_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy drug catalog lines as (line_no, product, name, atc)."""
    return catalogs.load_legacy_drug_catalog(_lines(spark, folder, layouts.LEGACY_CATALOG_LINES))


def load_current_drug_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Current drug catalog lines as one row per listed product code."""
    return catalogs.load_current_drug_catalog(_lines(spark, folder, layouts.CURRENT_CATALOG_LINES))


def load_procedure_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Procedure list as one description per code, last line winning."""
    return catalogs.load_procedure_dictionary(_lines(spark, folder, layouts.PROCEDURE_LINES))


def build_atc_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Product code to drug class; the current catalog wins."""
    return _ds(spark, folder).atc_dictionary


def build_drug_name_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Product code to drug name; the current catalog wins."""
    return _ds(spark, folder).name_dictionary


def dictionary_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Products the two catalogs classify differently."""
    ds = _ds(spark, folder)
    return dictionaries.dictionary_disagreements(ds.legacy_catalog, ds.current_catalog)


# Claim projections and filters ----------------------------------------------


def normalize_care_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims with empty optional fields as NULL."""
    return normalize.normalize_claims(tables.care_claims(spark, folder), CARE)


def normalize_pharmacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy claims with empty optional fields as NULL."""
    return normalize.normalize_claims(tables.pharmacy_claims(spark, folder), PHARMACY)


def format_care_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims for display: NULL shown as ''."""
    return normalize.format_claims(tables.care_claims(spark, folder), CARE)


def format_care_claims_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims for display with the historical column name nom2."""
    return normalize.format_claims(tables.care_claims(spark, folder), CARE, compat=True)


def format_pharmacy_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy claims for display: NULL shown as ''."""
    return normalize.format_claims(tables.pharmacy_claims(spark, folder), PHARMACY)


def filter_member_pattern(spark: SparkSession, folder: str, pattern: str = SAMPLE_MEMBER_PATTERN) -> DataFrame:
    """Care claims whose member id fully matches a pattern."""
    return filters.filter_member_pattern(tables.care_claims(spark, folder), pattern)


def filter_date_range(spark: SparkSession, folder: str, start="20120302", end="20121231") -> DataFrame:
    """Care claims with start <= service day <= end, as text."""
    return filters.filter_date_range(tables.care_claims(spark, folder), start, end)


def filter_date_pattern(spark: SparkSession, folder: str, window: str = "2012.*") -> DataFrame:
    """Care claims whose service day fully matches a pattern."""
    return filters.filter_date_pattern(tables.care_claims(spark, folder), window)


def filter_cohort(spark: SparkSession, folder: str, product: str = ANTITHROMBOTIC_PRODUCT) -> DataFrame:
    """Care claims of members who were dispensed `product` at least once."""
    cohort = tables.pharmacy_claims(spark, folder).filter(F.col("farmprod") == F.lit(product))
    return filters.filter_cohort(tables.care_claims(spark, folder), cohort)


def pad_care_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims plus a begin and an end marker claim per member."""
    return timelines.pad_care_claims(tables.care_claims(spark, folder))


# Enrichment --------------------------------------------------------------------


def add_procedure_description(spark: SparkSession, folder: str) -> DataFrame:
    """Care claims with the description of their procedure code."""
    ds = _ds(spark, folder)
    return enrich.add_procedure_description(ds.care, ds.procedures)


def add_drug_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy claims with the drug class and name of their product."""
    ds = _ds(spark, folder)
    return enrich.add_drug_attributes(ds.pharmacy, ds.drug_dictionary)


def atc_links(spark: SparkSession, folder: str) -> DataFrame:
    """Reference-page links of the drug classes dispensed per member-day."""
    ds = _ds(spark, folder)
    return enrich.atc_links(ds.pharmacy, ds.atc_dictionary)


def tag_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims labelled by the tag table."""
    ds = _ds(spark, folder)
    return enrich.tag_claims(spark, ds.care, ds.pharmacy, ds.tags)


def interpret_day(spark: SparkSession, folder: str, lidano: str = UNLINKED_MEMBER, day: str = SAMPLE_DAY) -> DataFrame:
    """Plain-language notes for one member-day."""
    return _ds(spark, folder).interpret_day(lidano, day)


def interpret_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-language notes for every member-day."""
    return _ds(spark, folder).interpret()


# Costs --------------------------------------------------------------------------


def split_claim_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per claim of both sources: per-unit total, insurer share and quantity."""
    return amounts.split_claim_amounts(tables.care_claims(spark, folder), "care").unionByName(
        amounts.split_claim_amounts(tables.pharmacy_claims(spark, folder), "pharmacy")
    )


def daily_amounts(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """Per source and member-day: quantity-weighted total, patient and insurer cost."""
    return amounts.daily_amounts(tables.care_claims(spark, folder), "care", compat).unionByName(
        amounts.daily_amounts(tables.pharmacy_claims(spark, folder), "pharmacy", compat)
    )


def daily_amounts_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Daily amounts with the historical swap of patient and insurer shares."""
    return daily_amounts(spark, folder, compat=True)


def member_year_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, member and year: claims and costs."""
    return amounts.member_year_costs(tables.care_claims(spark, folder), "care").unionByName(
        amounts.member_year_costs(tables.pharmacy_claims(spark, folder), "pharmacy")
    )


def care_events(spark: SparkSession, folder: str, lidano: str = UNLINKED_MEMBER, day: str = SAMPLE_DAY) -> DataFrame:
    """One member's enriched care claims on one day."""
    return _ds(spark, folder).care_events(lidano, day)


def care_events_compat(spark: SparkSession, folder: str, lidano: str = UNLINKED_MEMBER, day: str = SAMPLE_DAY) -> DataFrame:
    """Care events with the historical column name nom2."""
    return _ds(spark, folder).care_events(lidano, day, compat=True)


def care_events_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched care claims of every member-day."""
    return _ds(spark, folder).care_events(None, None)


def pharmacy_events(spark: SparkSession, folder: str, lidano: str = UNLINKED_MEMBER, day: str = SAMPLE_DAY) -> DataFrame:
    """One member's enriched pharmacy claims on one day."""
    return _ds(spark, folder).pharmacy_events(lidano, day)


def pharmacy_events_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched pharmacy claims of every member-day."""
    return _ds(spark, folder).pharmacy_events(None, None)


# Timelines ------------------------------------------------------------------------


def flag_hospital_days(spark: SparkSession, folder: str) -> DataFrame:
    """Care member-days with their hospital flag."""
    return timelines.flag_hospital_days(tables.care_claims(spark, folder))


def hospital_stay_phases(spark: SparkSession, folder: str) -> DataFrame:
    """Stay phase of every care member-day, per member."""
    return timelines.hospital_stay_phases(tables.care_claims(spark, folder))


def hospital_stay_phases_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Stay phases with one window over all members' days."""
    return timelines.hospital_stay_phases(tables.care_claims(spark, folder), compat=True)


def hospital_stay_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hospital stay with its days and cost."""
    return timelines.hospital_stay_episodes(tables.care_claims(spark, folder))


def hospital_days_per_member_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per member and year: hospital days and stays begun."""
    return timelines.hospital_days_per_member_year(tables.care_claims(spark, folder))


def care_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Daily care timeline of the whole table."""
    return _ds(spark, folder).care_timeline()


def care_timeline_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Care timeline as historically reported: swapped shares, one stay window."""
    return _ds(spark, folder).care_timeline(compat=True)


def care_timeline_filtered(
    spark: SparkSession,
    folder: str,
    lidano: str = SAMPLE_MEMBER_PATTERN,
    start="20120302",
    end="20131231",
    window: str = "201[23].*",
) -> DataFrame:
    """Care timeline of selected members and days, phases from the full history."""
    return _ds(spark, folder).care_timeline(lidano, start, end, window)


def pharmacy_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pharmacy timeline of the whole table."""
    return _ds(spark, folder).pharmacy_timeline()


def pharmacy_timeline_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Pharmacy timeline with the historical swap of shares."""
    return _ds(spark, folder).pharmacy_timeline(compat=True)


def pharmacy_timeline_filtered(
    spark: SparkSession,
    folder: str,
    lidano: str = SAMPLE_MEMBER_PATTERN,
    start="20110101",
    end="20121205",
    window: str = "2011.*",
) -> DataFrame:
    """Pharmacy timeline of selected members and days."""
    return _ds(spark, folder).pharmacy_timeline(lidano, start, end, window)


def pharmacy_activity(spark: SparkSession, folder: str, lidano: str = UNLINKED_MEMBER, start=None, end=None) -> DataFrame:
    """One member's pharmacy claims per day."""
    return timelines.pharmacy_activity(tables.pharmacy_claims(spark, folder), lidano, start, end)


def export_care_timeline_json(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Writes the care timeline as JSON lines to the folder `out` and returns
    what was written."""
    out = out or tables.new_run_dir(spark, "care-timeline-json")
    return _export_json(_ds(spark, folder).care_timeline(), out)


# Screening ----------------------------------------------------------------------------


def yearly_drug_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Per member-year: the drug classes of every dispensed claim."""
    return _ds(spark, folder).yearly_drug_baskets()


def screen_drug_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in interaction screening of every member-year basket."""
    return _ds(spark, folder).screen_drug_combinations()


def screen_drug_combinations_matches_only(spark: SparkSession, folder: str) -> DataFrame:
    """Built-in screening, member-years with at least one match only."""
    return _ds(spark, folder).screen_drug_combinations(only_matches=True)


def screen_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Screening of every basket against the rule table."""
    return _ds(spark, folder).screen_baskets()


def screening_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members flagged per year and rule."""
    ds = _ds(spark, folder)
    return screening.screening_summary(ds.pharmacy, ds.atc_dictionary, ds.rules)


# Summaries ---------------------------------------------------------------------------------


def dataset_info(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members and claim counts."""
    return _ds(spark, folder).dataset_info()


def list_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct member id of both claim tables."""
    return _ds(spark, folder).list_members()


def procedure_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, members and cost per procedure code."""
    ds = _ds(spark, folder)
    return summaries.procedure_usage(ds.care, ds.procedures)


def drug_class_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Claims, members and cost per year and drug class."""
    ds = _ds(spark, folder)
    return summaries.drug_class_usage(ds.pharmacy, ds.atc_dictionary)


def unresolved_drug_products(spark: SparkSession, folder: str) -> DataFrame:
    """Dispensed product codes without a drug class."""
    ds = _ds(spark, folder)
    return summaries.unresolved_drug_products(ds.pharmacy, ds.atc_dictionary)


def approx_distinct_members_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct members per year."""
    return summaries.approx_distinct_members_per_year(
        tables.care_claims(spark, folder), tables.pharmacy_claims(spark, folder)
    )


def approx_daily_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of daily cost per source."""
    return summaries.approx_daily_cost_quantiles(
        tables.care_claims(spark, folder), tables.pharmacy_claims(spark, folder)
    )


def preview_tables(spark: SparkSession, folder: str) -> DataFrame:
    """A few rows of each loaded dataset as JSON."""
    return _ds(spark, folder).preview_tables()


# Claim files ----------------------------------------------------------------------------------


def load_care_claims(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Care claims read from the raw claim file lines; the left-out lines are
    written as a table to the folder `report`."""
    report = report or tables.new_run_dir(spark, "care-load-rejects")
    return claim_files.load_and_report(_lines(spark, folder, layouts.CLAIM_FILE_LINES), "care", report)


def load_pharmacy_claims(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Pharmacy claims read from the raw claim file lines; the left-out lines
    are written as a table to the folder `report`."""
    report = report or tables.new_run_dir(spark, "pharmacy-load-rejects")
    return claim_files.load_and_report(_lines(spark, folder, layouts.CLAIM_FILE_LINES), "pharmacy", report)


def validate_claim_deliveries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Structure and amount check of every delivered claim line; writes the
    check results, a quarantine of invalid lines and the valid lines parsed
    as claims below the folder `out`, and returns the check results."""
    checked = claim_files.validate_deliveries(_lines(spark, folder, layouts.CLAIM_FILE_LINES))
    out = out or tables.new_run_dir(spark, "validated-deliveries")
    return claim_files.write_validated_deliveries(checked, out).drop("line")


def delivery_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered claims and their delay per kind and receipt month."""
    checked = claim_files.validate_deliveries(_lines(spark, folder, layouts.CLAIM_FILE_LINES))
    return summaries.delivery_lag_summary(checked)


def rejected_claim_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Claim file lines the loaders leave out (blank, or ending before the
    last required field), with kind, file, line number and receipt."""
    lines = _lines(spark, folder, layouts.CLAIM_FILE_LINES)
    return claim_files.rejected_claim_lines(lines, "care").select(F.lit("care").alias("kind"), "*").unionByName(
        claim_files.rejected_claim_lines(lines, "pharmacy").select(F.lit("pharmacy").alias("kind"), "*")
    )


def _linked(claims: DataFrame) -> DataFrame:
    """Claims of single persons: the unlinked pseudonym stands for many."""
    return claims.filter(F.col("lidano") != F.lit(UNLINKED_MEMBER))


def hospital_readmissions(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital admissions with the gap to the member's previous one and
    whether they are readmissions within 30 days."""
    return timelines.hospital_readmissions(_linked(tables.care_claims(spark, folder)))


def yearly_polypharmacy(spark: SparkSession, folder: str) -> DataFrame:
    """Per member-year: claims, distinct drug classes and a flag at five or more."""
    ds = _ds(spark, folder)
    return screening.yearly_polypharmacy(_linked(ds.pharmacy), ds.atc_dictionary)


def yearly_drug_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per member-year and drug class: the number of dispensed claims. The
    bounded form of the yearly baskets."""
    ds = _ds(spark, folder)
    return screening.class_counts(ds.pharmacy, ds.atc_dictionary).withColumnRenamed("n", "claims")


# Medication and care over time -----------------------------------------------------------------


def dated_interaction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a member's drugs of the last 90 days complete a risky combination."""
    ds = _ds(spark, folder)
    return medication.dated_interaction_alerts(ds.pharmacy, ds.atc_dictionary, ds.rules)


def medication_changes_around_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Drug classes started, stopped or continued around each hospital stay."""
    ds = _ds(spark, folder)
    return medication.medication_changes_around_stays(ds.care, ds.pharmacy, ds.atc_dictionary)


def last_drugs_before_admission(spark: SparkSession, folder: str) -> DataFrame:
    """What each member last received of each drug class before a hospital stay."""
    ds = _ds(spark, folder)
    return medication.last_drugs_before_admission(ds.care, ds.pharmacy, ds.drug_dictionary)


def drug_treatment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of unbroken treatment per member and drug class."""
    ds = _ds(spark, folder)
    return medication.drug_treatment_periods(ds.pharmacy, ds.atc_dictionary)


def codispensed_drug_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, pairs of drug classes that the same members received."""
    ds = _ds(spark, folder)
    return baskets.codispensed_drug_classes(ds.pharmacy, ds.atc_dictionary)


def members_with_similar_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of members who received at least half of their drug classes in common."""
    ds = _ds(spark, folder)
    return baskets.members_with_similar_baskets(ds.pharmacy, ds.atc_dictionary)


def frequent_care_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Procedures that a tenth of all members had in the same order."""
    return care_paths.frequent_care_sequences(_linked(tables.care_claims(spark, folder)))


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's days with care, drugs, hospital phase and cost."""
    return _ds(spark, folder).member_history()


# Reports over both sources ------------------------------------------------------------------------


def cost_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Costs by year, source and drug class, with every subtotal."""
    ds = _ds(spark, folder)
    return reports.cost_cube(ds.care, ds.pharmacy, ds.atc_dictionary)


def repeated_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims that occur more than once, with the cost of the extra copies."""
    return reports.repeated_claims(tables.care_claims(spark, folder), tables.pharmacy_claims(spark, folder))


def unusual_prescribers(spark: SparkSession, folder: str) -> DataFrame:
    """Prescribers by drug group, with how far they are from their peers."""
    ds = _ds(spark, folder)
    return reports.unusual_prescribers(ds.pharmacy, ds.atc_dictionary)


def prescriber_drug_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and members per prescriber, year and drug class."""
    ds = _ds(spark, folder)
    return reports.prescriber_drug_class_profile(ds.pharmacy, ds.atc_dictionary)


def late_cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Known and expected final cost of each service month."""
    return reports.late_cost_forecast(claim_files.validate_deliveries(_lines(spark, folder, layouts.CLAIM_FILE_LINES)))


def release_research_extract(
    spark: SparkSession, folder: str, secret: bytes | None = None, out: str | None = None, ids_out: str | None = None
) -> DataFrame:
    """Writes all claims as an extract for researchers to the folder `out`, and
    the list of old and new member ids to `ids_out`, which stays inside.

    The same `secret` gives the same ids in a later extract. Without one, the
    ids are new each time."""
    ds = _ds(spark, folder)
    out, ids_out = out or tables.new_run_dir(spark, "research-extract"), ids_out or tables.new_run_dir(spark, "research-ids")
    research.research_ids(ds.care, ds.pharmacy, secret or secrets.token_bytes(32)).write.parquet(ids_out)
    research.research_extract(ds.care, ds.pharmacy, ds.atc_dictionary, spark.read.parquet(ids_out)).write.parquet(out)
    return spark.read.parquet(out)
