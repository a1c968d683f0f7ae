"""Procedures that many members had in the same order."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import calendar_day
from ..sources.tables import materialize, tasks_for


def _tree(paths: Iterable[tuple[str, ...]]) -> dict:
    """Sequences as nested dictionaries by code; at the end of the one at place k
    lies k under the key None."""
    tree: dict = {}
    for k, path in enumerate(paths):
        node = tree
        for code in path:
            node = node.setdefault(code, {})
        node[None] = k
    return tree


def _had(tree: dict, days: dict[str, list[int]]) -> Iterator[int]:
    """The places of the sequences of a tree that a member had, given the
    ascending days of each code.

    Each code is taken on the earliest day after the one before, as any
    continuation possible later is possible from there.
    """
    todo = [(tree, -math.inf)]
    while todo:
        node, end = todo.pop()
        for code in node.keys() & days.keys():
            on = days[code]
            if on[-1] > end:
                after = node[code]
                if None in after:
                    yield after[None]
                if len(after) > (None in after):
                    todo.append((after, on[bisect_right(on, end)]))


def _members_with(histories: DataFrame, paths: list[tuple[str, ...]], least: int) -> dict[tuple[str, ...], int]:
    """Those of the sequences that at least so many members had, with their number."""
    tree = _tree(paths)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for codes, days in zip(batch["codes"].to_pylist(), batch["days"].to_pylist()):
                found.update(_had(tree, dict(zip(codes, days))))
        yield pa.RecordBatch.from_pydict({"place": pa.array(found.keys(), pa.int64()), "members": pa.array(found.values(), pa.int64())})

    counts = histories.mapInArrow(count, "place bigint, members bigint").groupBy("place").agg(F.sum("members").alias("members"))
    return {paths[r["place"]]: r["members"] for r in counts.filter(F.col("members") >= least).collect()}


def frequent_care_sequences(care: DataFrame, share: str = "0.1") -> DataFrame:
    """Sequences of two or more procedures that at least `share` of the members
    had, each on a later day than the one before: (procedures, members, share).

    Sequences grow by one procedure a round. Whatever part of a frequent sequence
    is left out, the rest is frequent too; so a sequence is only tried where both
    its beginning and its end are among those found in the round before. Rounds
    end when none is frequent.

    The days of a member are brought together once, and every round reads them
    where they lie and returns only numbers of members. The sequences to try are
    sent to the tasks: how many there are depends on the share, not on the number
    of members.
    """
    days = (
        care.filter("prestatie <> ''")
        .select("lidano", F.col("prestatie").alias("code"), F.unix_date(calendar_day(F.col("baDat"))).alias("day"))
        .filter("day is not null")
    )
    tasks = tasks_for(care)
    by_code = days.repartition(tasks, "lidano").groupBy("lidano", "code").agg(F.array_sort(F.collect_set("day")).alias("days"))
    listed = F.collect_list(F.struct("code", "days"))
    histories = materialize(by_code.groupBy("lidano").agg(listed.alias("l")).select("l.code", "l.days").toDF("codes", "days"))
    members = histories.count()
    least = math.ceil(Fraction(share) * members)
    codes = histories.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("members"))
    frequent = [(r["code"],) for r in codes.filter(F.col("members") >= least).collect()]
    found: dict[tuple[str, ...], int] = {}
    while frequent:
        ends: dict[tuple[str, ...], list[str]] = {}
        for path in frequent:
            ends.setdefault(path[:-1], []).append(path[-1])
        tried = [(*path, code) for path in frequent for code in ends.get(path[1:], ())]
        grown = _members_with(histories, tried, least) if tried else {}
        found |= grown
        frequent = list(grown)
    rows = care.sparkSession.createDataFrame([(list(path), n) for path, n in found.items()], "procedures array<string>, members bigint")
    return rows.withColumn("share", F.col("members") / F.lit(members))
