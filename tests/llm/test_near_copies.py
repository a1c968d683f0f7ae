import random

import xxhash

from medtrail.llm.components import connected_components
from medtrail.llm.near_copies import close_fingerprints, keep_one_of_each_group, near_copy_groups, simhash


def _components(ids, linked):
    groups = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(groups[a], groups[b])
            changed |= groups[a] != low or groups[b] != low
            groups[a] = groups[b] = low
    return groups


def test_fingerprint_counts_each_shingle():
    words = "A b c d e b c d e".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(6)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash(b"A b c d\ne  b c d e", 4) % 2**64 == expected
    assert simhash(b" \n", 4) == simhash(None, 4) == 0


def test_every_close_pair_is_found(spark):
    draw = random.Random(1)
    values = {draw.getrandbits(64) - 2**63 for _ in range(60)}
    for v in list(values):
        near = v
        for b in draw.sample(range(63), draw.randint(1, 6)):
            near ^= 1 << b
        values.add(near)
    far = lambda a, b: ((a ^ b) % 2**64).bit_count()
    expected = {(a, b, far(a, b)) for a in values for b in values if a < b and far(a, b) <= 4}
    found = close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), 4).collect()
    assert expected and {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    order = draw.sample(range(40), 40)
    links = list(zip(order, order[1:])) + [(100, k) for k in range(101, 130)] + [(7, 7), (100, 101)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == _components({x for link in links for x in link}, links)


def test_groups_and_odd_rows(documents):
    text = " ".join(f"w{k}" for k in range(300))
    docs = documents([(3, text), (1, text.upper()), (2, text + " more"), (9, "quite another text here"), (5, None), (6, ""), (9, "quite another text here"), (None, "alone")])
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in near_copy_groups(docs).collect())
    assert found == [(-1, None), (1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (9, 9), (9, 9)]
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 5, 9]
    assert near_copy_groups(documents([])).count() == 0
