import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from medtrail.llm.manifest import manifest, root_from, row_hash


def H(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _tree(nodes):
    """The root, and for each node the other nodes of its runs, level by level."""
    others, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, way in enumerate(others):
            first = own[k] - own[k] % 8
            way.append("".join(n for j, n in enumerate(nodes[first : first + 8], first) if j != own[k]))
        nodes, own = [H(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [k // 8 for k in own]
    return nodes[0], others


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_equals_a_tree_built_in_one_place(spark, levels):
    """Groups of every shape, among them last runs and partitions with fewer members."""
    draw = random.Random(levels)
    sizes = {"a": 1, "b": 8, None: 9, "": 64, "=": 65, "é": 700, "z": 521, **{f"l{k}": k for k in range(2, 8)}}
    rows = [(doc, lang, H(str(draw.random()))) for lang, n in sizes.items() for doc in draw.sample(range(10_000), n)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, row_hash string").withColumn("place", F.lit("x")).withColumn("root", F.lit("x"))
    subroots, wanted = {}, {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[1] == lang)
        subroots[lang], others = _tree([r[2] for r in own])
        wanted |= {(lang, r[0]): way for r, way in zip(own, others)}
    root, above = _tree(list(subroots.values()))
    above = dict(zip(subroots, above))
    found = manifest(df, "lang", "doc_id", levels).withColumn("again", root_from(F.col("row_hash"), F.col("proof"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["again"]) == (subroots[r["lang"]], root, root)
        assert [s["before"] + s["after"] for s in r["proof"]] == wanted[r["lang"], r["doc_id"]] + above[r["lang"]]


def test_row_hash_and_odd_rows(spark, documents):
    text = "é\n" * 100_000
    docs = documents([(None, None), (None, None), (7, text), (7, "")])
    hashed = docs.withColumn("row_hash", row_hash(F.col("doc_id"), F.col("text")))
    rows = manifest(hashed, "lang", "doc_id").withColumn("again", root_from(F.col("row_hash"), F.col("proof"))).collect()
    assert sorted(r["row_hash"] for r in rows) == sorted([H("--"), H("--"), H("1:7", f"300000:{text}"), H("1:7", "0:")])
    assert len({r["root"] for r in rows}) == 1 and all(r["again"] == r["root"] for r in rows)
    assert manifest(hashed.limit(0), "lang", "doc_id").count() == 0
