"""Near-duplicate vectors by sorted random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .components import connected_components

_KEY_BITS = 62
_SEED = 7
#: Vectors of one component are compared in tiles of about this many a side.
_TILE = 1024


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    found = np.asarray(vectors.flatten(), dtype=np.float64).reshape(len(vectors), -1)
    found = found / np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _projection_keys(classes: DataFrame, size: int, passes: int, seed: int) -> DataFrame:
    """(pass, key, node, vector): each vector once per pass, under the
    concatenated signs of its random projections."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(seed).standard_normal((passes, size, _KEY_BITS))
        weights = np.int64(1) << np.arange(_KEY_BITS, dtype=np.int64)[::-1]
        for batch in batches:
            if not len(batch):
                continue
            unit = _unit(batch.column(1))
            for k in range(passes):
                keys = (unit @ planes[k] > 0) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), k, np.int32)), pa.array(keys), batch.column(0), batch.column(1)],
                    ["pass", "key", "node", "vector"],
                )

    return classes.select("node", "vector").mapInArrow(
        run, "pass int, key bigint, node bigint, vector array<double>"
    )


def _block_links(ids: np.ndarray, unit: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected inside one block of neighbours:
    each vector to the smallest id that it reaches there."""
    close = unit @ unit.T >= threshold
    rows = np.flatnonzero(close.sum(axis=1) > 1)
    close, ids = close[np.ix_(rows, rows)], ids[rows]
    reached = ids.copy()
    while len(ids):
        least = np.where(close, reached, np.iinfo(np.int64).max).min(axis=1)
        if (least == reached).all():
            break
        reached = least
    apart = reached != ids
    return ids[apart], reached[apart]


def _neighbour_links(keyed: DataFrame, threshold: float, window: int) -> DataFrame:
    """(a, b): verified links among sorted neighbours up to `window` places apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, unit = np.empty(0, np.int64), None
        for batch in batches:
            if not len(batch):
                continue
            own = _unit(batch.column(1))
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            unit = own if unit is None else np.concatenate([unit, own])
            pairs = [
                _block_links(ids[at : at + 2 * window], unit[at : at + 2 * window], threshold)
                for at in range(0, max(1, len(ids) - window), window)
            ]
            ids, unit = ids[-window:], unit[-window:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs)], ["a", "b"])

    return (
        keyed.repartitionByRange("pass", "key")
        .sortWithinPartitions("pass", "key")
        .select("node", "vector")
        .mapInArrow(run, "a bigint, b bigint")
        .distinct()
    )


def _linked(classes: DataFrame, size: int, threshold: float, passes: int, window: int) -> DataFrame:
    """(node, component) of all linked vectors: rounds of passes on new random
    directions, until a round joins nothing that was apart."""
    reached, joined, seed = None, 0, _SEED
    while True:
        links = _neighbour_links(_projection_keys(classes, size, passes, seed), threshold, window)
        if reached is not None:
            links = links.unionByName(reached.select(F.col("node").alias("a"), F.col("component").alias("b")))
        reached = materialize(connected_components(links))
        # Each link between two components leaves one component less.
        now = reached.where("node <> component").count()
        if now == joined:
            return reached
        joined, seed = now, seed + 1


def _links_inside(members: DataFrame, threshold: float) -> DataFrame:
    """(node, links): for every node of `members(component, node,
    copies, vector)`, the vectors of other nodes of its component that are
    close enough, each copy counted."""

    def count(tile: pa.Table) -> pa.Table:
        ids, copies = tile["node"].to_numpy(), tile["copies"].to_numpy()
        unit, side = _unit(tile["vector"].combine_chunks()), tile["part"].to_numpy()
        first, second = tile["low"][0].as_py(), tile["high"][0].as_py()
        a, b = np.flatnonzero(side == first), np.flatnonzero(side == second)
        close = unit[a] @ unit[b].T >= threshold
        if first == second:
            np.fill_diagonal(close, False)
            found, links = ids[a], close @ copies[b]
        else:
            found, links = np.concatenate([ids[a], ids[b]]), np.concatenate([close @ copies[b], copies[a] @ close])
        return pa.table({"node": found, "links": pa.array(links, pa.int64())})

    sizes = members.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _TILE).cast("int").alias("parts"))
    return (
        members.join(sizes, "component")
        .withColumn("part", F.pmod(F.hash("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .groupBy("component", "low", "high")
        .applyInArrow(count, "node bigint, links bigint")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def near_vector_groups(
    vectors: DataFrame, threshold: float = 0.95, passes: int = 24, window: int = 128
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of
    `vectors(vec_id, embedding)`.

    Two vectors link when their cosine, in double precision, is at least
    `threshold`. n_links counts the other vectors that a vector links with,
    component_id is the smallest vec_id it can reach by links, and kept is true
    for that vector. Other columns are ignored.

    Equal vectors are gathered into one class first. Each pass sorts the
    classes by their concatenated random hashes, the signs of projections on
    random directions, so close vectors tend to stand together, and verifies
    all neighbours up to `window` places apart. The passes' links are united
    into components. Rounds of `passes` passes are repeated until one joins no
    further components, so crowded regions get more of them. Inside a component all vectors are then compared, in
    tiles, so n_links is whole however many neighbours a vector has.

    A pair is missed only if no pass of any round brings it, or a chain of links
    between its ends, together. The search is not exhaustive: a last round that
    finds nothing makes missed pairs unlikely, not impossible.

    Vectors that are missing, empty, zero, or hold missing or non-finite
    numbers link with nothing, nor do vectors of different sizes, nor those
    without a vec_id. Repeated rows count as vectors of their own.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    value = F.col("embedding").cast("array<double>")
    usable = F.coalesce(
        F.forall(value, finite) & F.exists(value, lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False)
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, value).alias("vector")
    )
    classes = materialize(
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    counted = None
    # Vectors of one collection have one size as a rule.
    for (size,) in classes.select(F.size("vector")).distinct().sort(F.size("vector")).toLocalIterator():
        same = classes.where(F.size("vector") == size)
        members = materialize(same.join(_linked(same, size, threshold, passes, window), "node"))
        smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
        found = members.select("node", "component").join(_links_inside(members, threshold), "node")
        found = found.join(smallest, "component").select("node", "component_id", "links")
        counted = found if counted is None else counted.unionByName(found)
    if counted is not None:
        classes = classes.join(counted, "node", "left")
    else:
        classes = classes.select("*", F.col("smallest").alias("component_id"), F.lit(0).alias("links"))
    known = classes.select(
        "vector",
        F.coalesce("component_id", "smallest").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
