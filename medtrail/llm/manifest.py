"""A manifest of a table as a hash tree, with a proof for every row.

Each row has a hash, the rows of a group stand in order, and runs of eight
nodes become the hash of their texts, level by level, until one is left for the
group. The groups' hashes form one more tree, whose root stands for the whole
table. The proof of a row are the other nodes of its runs: with them, anyone who
has the row can compute the root again, and a changed row gives another one.

The lower levels are built inside partitions of a fixed number of rows. Above
them, the partitions find their ancestors in a butterfly exchange: in each
round, those whose numbers differ in one digit send each other the hashes that
they have reached, and each computes their parent by itself. After the last
round every partition has its whole way to the root, and nothing has to be sent
down again. A lost executor costs only what Spark computes again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ..sources.tables import materialize

FANOUT = 8
#: Levels that are built inside a partition, of FANOUT ** _LEVELS rows then.
_LEVELS = 4
_PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def row_hash(*columns: Column) -> Column:
    """The hash of a row: of each value's UTF-8 length and text, '-' for a missing one."""
    text = lambda c: F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))
    return F.sha2(F.concat(*(F.coalesce(text(c), F.lit("-")) for c in columns)), 256)


def root_from(row: Column, proof: Column) -> Column:
    """The root that a row hash and its proof lead to."""
    return F.aggregate(proof, row, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _ways_up(nodes: list[str], rows: int, levels: int) -> tuple[list[list[tuple[str, str]]], str]:
    """The proof of each node inside its partition, and the partition's own node.

    `rows` is the size of the whole group: a group that fits into the partition
    ends as soon as one node is left."""
    at = [[] for _ in nodes]
    own = list(range(len(nodes)))
    for _ in range(levels):
        if rows == 1:
            break
        beside = [
            ("".join(nodes[k - k % FANOUT : k]), "".join(nodes[k + 1 : k - k % FANOUT + FANOUT])) for k in range(len(nodes))
        ]
        for way, k in zip(at, own):
            way.append(beside[k])
        nodes = [sha256("".join(nodes[k : k + FANOUT]).encode()).hexdigest() for k in range(0, len(nodes), FANOUT)]
        own, rows = [k // FANOUT for k in own], -(-rows // FANOUT)
    return at, nodes[0]


def _exchange(parts: DataFrame) -> DataFrame:
    """Adds to `parts(key, part, parts, node)` the way from each partition's node
    to the root of its group: (key, part, root, upper)."""
    most = parts.agg(F.max("parts")).first()[0] or 1
    state = parts.withColumn("upper", F.array().cast(_PROOF))
    width = 1
    while width < most:
        span = width * FANOUT
        first = F.col("part") - F.col("part") % span
        digit = F.floor(F.col("part") % span / width)
        size = lambda d: F.least(F.col("parts") - first - d * width, F.lit(width))
        place, own = F.col("part") % width, size(digit)
        # The last branch of a tree may have fewer partitions than the others. Each of them then serves several.
        served = lambda d: F.when(
            size(d) > place, F.sequence(first + d * width + place, first + d * width + size(d) - 1, own)
        ).otherwise(F.array().cast("array<bigint>"))
        to = F.flatten(F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(FANOUT - 1).cast("bigint")), served))
        # A finished group keeps what it has.
        to = F.when(F.col("parts") > width, to).otherwise(F.array("part"))
        sent = state.select("key", "parts", "node", digit.alias("digit"), F.col("part").alias("sender"), "upper", F.explode(to).alias("part"))
        mine = F.col("sender") == F.col("part")
        met = sent.groupBy("key", "parts", "part").agg(
            F.array_sort(F.collect_list(F.struct("digit", "node"))).alias("run"),
            F.max_by("digit", mine).alias("digit"),
            F.max_by("upper", mine).alias("upper"),
        )
        joined = lambda side: F.array_join(F.filter("run", side)["node"], "")
        step = F.struct(joined(lambda x: x["digit"] < F.col("digit")).alias("before"), joined(lambda x: x["digit"] > F.col("digit")).alias("after"))
        going_on = F.col("parts") > width
        state = met.select(
            "key",
            "parts",
            "part",
            F.when(going_on, F.sha2(F.array_join("run.node", ""), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
            F.when(going_on, F.array_append("upper", step)).otherwise(F.col("upper")).alias("upper"),
        )
        width = span
    return state.select("key", "part", F.col("node").alias("root"), "upper")


def _group_trees(rows: DataFrame, order: str, levels: int) -> tuple[DataFrame, DataFrame]:
    """One tree for each `key` of `rows(key, node, row)`, its rows in `order`.

    Gives the rows with their partition, and the partitions with what lies above
    them: (key, part, root, upper)."""
    # Written once, so that the ranges stay as they are if executors are lost.
    ranged = materialize(rows.repartitionByRange("key", order).withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("key", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "key", "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("key")).alias("rows")
    )
    inside = F.row_number().over(Window.partitionBy("key", "range").orderBy(order, "node")) - 1
    size = FANOUT**levels
    placed = ranged.withColumn("inside", inside).join(ranges, ["key", "range"])
    place = (F.col("before") + F.col("inside")).alias("place")
    placed = placed.select("key", "node", "row", "rows", place).withColumn("part", F.floor(F.col("place") / size))

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        _, node = _ways_up(block["node"].to_pylist(), block["rows"][0].as_py(), levels)
        parts = -(-block["rows"][0].as_py() // size)
        return pa.table({"key": [block["key"][0].as_py()], "part": [block["part"][0].as_py()], "parts": [parts], "node": [node]})

    slim = placed.select("key", "part", "place", "rows", "node")
    parts = slim.groupBy("key", "part").applyInArrow(top, "key string, part bigint, parts bigint, node string")
    parts = materialize(_exchange(materialize(parts)))
    return placed, parts


def _with_proofs(placed: DataFrame, parts: DataFrame, levels: int) -> DataFrame:
    """Each row with its proof and the other columns of its partition."""
    shown = [f for f in parts.schema if f.name not in ("key", "part", "upper")]

    def prove(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        ways, _ = _ways_up(block["node"].to_pylist(), block["rows"][0].as_py(), levels)
        upper = [(s["before"], s["after"]) for s in above["upper"][0].as_py()]
        before, after = zip(*steps) if (steps := [s for way in ways for s in way + upper]) else ((), ())
        ends = [k * (len(ways[0]) + len(upper)) for k in range(len(ways) + 1)]
        sides = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        for f in shown:
            block = block.append_column(f.name, pa.array([above[f.name][0].as_py()] * len(block), pa.string()))
        return block.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides))

    schema = StructType([*placed.schema, *shown]).add("proof", _PROOF)
    return placed.groupBy("key", "part").cogroup(parts.groupBy("key", "part")).applyInArrow(prove, schema)


def manifest(rows: DataFrame, group: str, order: str, levels: int = _LEVELS) -> DataFrame:
    """Proofs for all `rows`, which hold their hash in `row_hash`.

    Adds `subroot` (of the row's group), `root` (of the whole table) and `proof`:
    for each level, the texts of the nodes before and after the row's own node
    in its run. Rows stand by `order` in their `group`, equal ones by hash. A
    missing group is one of its own and comes first. An empty table gives an
    empty result. Other columns stay, but for those named like the new ones.
    """
    # '' sorts before all others.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("key")
    named = rows.select(key, F.col("row_hash").alias("node"), F.struct(F.col(order).alias("order"), *rows.columns).alias("row"))
    placed, parts = _group_trees(named, "row.order", levels)
    subroots = parts.where("part = 0").select(F.lit("").alias("key"), F.col("root").alias("node"), F.col("key").alias("row"))
    top = _with_proofs(*_group_trees(subroots, "row", levels), levels)
    above = top.select(F.col("row").alias("key"), F.col("root").alias("whole"), F.col("proof").alias("above"))
    lower = parts.join(above, "key").select(
        "key", "part", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("upper", "above").alias("upper")
    )
    added = ["subroot", "root", "proof"]
    return _with_proofs(placed, lower, levels).select(*(f"row.{c}" for c in rows.columns if c not in added), *added)
