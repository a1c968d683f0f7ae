from medtrail.llm.sharding import contiguous_shards


def test_shards_are_contiguous_and_balanced(documents):
    docs = [(i, "é" * (i * 7 % 50)) for i in range(400)] + [(400, None), (400, "x"), (None, "y")]
    rows = sorted(contiguous_shards(documents(docs), 8).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert len(rows) == len(docs)
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert ids == sorted(ids)
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) <= 2 * 101 and sum(sizes) == sum(len((t or "").encode()) + 1 for _, t in docs)
    assert all(s == list(range(len(s))) for s in slots)
    assert contiguous_shards(documents([])).count() == 0
