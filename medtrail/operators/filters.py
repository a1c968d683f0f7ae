"""Claim filters: member and day selection.

Ids and days are exact text. Patterns match the whole value. A plain id
without regex syntax is turned into an equality so that Parquet can skip
row groups; date bounds are text comparisons, which Parquet pushes down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_match, literal_pattern
from ..sources.tables import materialize

ALL = ".*"
# Partition column of claims stored by service year (see `tables.write_claims_by_year`).
YEAR_COLUMN = "year"
# Bounds that select every well-formed service day.
FIRST_DAY = "19000101"
LAST_DAY = "25000101"
# Ids of so many members take some 50 MB of a task's memory.
SENT_MEMBERS = 1_000_000


def member_pattern(pattern: str, column: str = "lidano") -> Column:
    """Member id fully matches `pattern` (case-sensitive); '.*' selects all."""
    if pattern == ALL:
        return F.lit(True)
    literal = literal_pattern(pattern)
    if literal is not None:
        return F.col(column) == F.lit(literal)
    return full_match(F.col(column), pattern)


def date_range(start, end, column: str = "baDat") -> Column:
    """start <= day <= end, comparing text; numbers are compared as their text."""
    return F.col(column).between(F.lit(str(start)), F.lit(str(end)))


def year_range(start, end, column: str = YEAR_COLUMN) -> Column:
    """The year-prefix bound implied by a day range.

    Text order keeps prefixes in order, so start <= day <= end implies
    start[:4] <= day[:4] <= end[:4]. On claims stored partitioned by year
    this predicate lets Spark skip whole year folders. The folder of days
    without a value (a NULL year) is always kept.
    """
    year = F.col(column)
    return year.isNull() | year.between(F.lit(str(start)[:4]), F.lit(str(end)[:4]))


def with_partition_pruning(claims: DataFrame, cond: Column, start, end) -> Column:
    """Adds the implied year bound when the claims carry a year partition column."""
    if YEAR_COLUMN in claims.columns:
        return cond & year_range(start, end)
    return cond


def date_pattern(pattern: str, column: str = "baDat") -> Column:
    """The whole day text matches `pattern`."""
    if pattern == ALL:
        return F.lit(True)
    return full_match(F.col(column), pattern)


def filter_member_pattern(claims: DataFrame, pattern: str, column: str = "lidano") -> DataFrame:
    return claims.filter(member_pattern(pattern, column))


def filter_date_range(claims: DataFrame, start=FIRST_DAY, end=LAST_DAY, column: str = "baDat") -> DataFrame:
    """Claims with start <= day <= end as text; on year-partitioned claims
    only the years in range are read."""
    return claims.filter(with_partition_pruning(claims, date_range(start, end, column), start, end))


def filter_date_pattern(
    claims: DataFrame, pattern: str, start=FIRST_DAY, end=LAST_DAY, column: str = "baDat"
) -> DataFrame:
    """Days matching `pattern`, combined with the day range (by default every
    day from 19000101 to 25000101 as text)."""
    cond = date_range(start, end, column) & date_pattern(pattern, column)
    return claims.filter(with_partition_pruning(claims, cond, start, end))


def filter_cohort(claims: DataFrame, cohort) -> DataFrame:
    """Claims whose member is in a cohort: a short list of ids, or a table
    with a `lidano` column.

    A list becomes an `isin` filter that reaches the Parquet scan. A table
    is a left-semi join: the claims keep their columns and repeats, and a
    member listed twice does not double its claims. The different members are
    counted first. Up to `SENT_MEMBERS` are sent to every task, and the claims stay
    where they are. With more, both sides are shuffled, but the claims not sorted;
    adaptive skew handling splits a very active member.
    """
    if isinstance(cohort, (list, tuple, set, frozenset)):
        return claims.filter(F.col("lidano").isin(sorted(cohort)))
    members = materialize(cohort.select("lidano").distinct())
    way = "broadcast" if members.count() <= SENT_MEMBERS else "shuffle_hash"
    return claims.join(members.hint(way), on="lidano", how="left_semi")
