import random
from collections import Counter

from medtrail.llm.leaks import benchmark_leaks, without_leaks


def test_finds_whole_and_nearly_whole_items(spark, documents):
    item = " ".join(f"term{k}" for k in range(40))
    nearly = item.replace("term39", "other")
    half = " ".join(f"term{k}" for k in range(20))
    around = " ".join(f"fill{k}" for k in range(100))
    benchmark = spark.createDataFrame([(1, item), (2, "Short one!"), (3, None), (4, ""), (5, item)], "item_id bigint, text string")
    docs = documents([(10, f"{around} {item.upper()}, {around}"), (11, f"{around} {nearly} {around}"), (12, f"{around} {half} {around}"), (13, "a short, one."), (14, None), (15, ""), (None, item), (16, around * 30)])
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(10, 1), (10, 5), (11, 1), (11, 5), (13, 2), (None, 1), (None, 5)}
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [12, 14, 15, 16]
    assert without_leaks(docs, benchmark.where("false")).count() == 8
    assert benchmark_leaks(documents([]), benchmark).count() == 0


def _similarity(a, b):
    """Weighted Jaccard similarity of the five-word shingles of two word lists."""
    a, b = (Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4)) for words in (a, b))
    return (a & b).total() / (a | b).total()


def test_equals_brute_force(spark, documents):
    draw = random.Random(9)
    items = [[f"i{n}w{draw.randint(0, 60)}" for _ in range(draw.randint(40, 70))] for n in range(12)]
    docs, wanted = [], {}
    for doc in range(60):
        n = draw.randrange(12)
        words = items[n].copy()
        for at in draw.choice([[], [20], [0], [0, 1], [5, 30], [3, 15, 33]]):
            words[at] = "changed"
        text = [f"before{k}" for k in range(30)] + words + [f"after{k}" for k in range(30)]
        best = max(_similarity(text[k : k + len(words)], items[n]) for k in range(len(text) - len(words) + 1))
        if best >= 0.8:
            wanted[doc, n] = round(best, 9)
        docs.append((doc, " ".join(text)))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(items)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in benchmark_leaks(documents(docs), benchmark).collect()}
    assert found == wanted and 20 < len(wanted) < 60 and min(wanted.values()) < 0.87
