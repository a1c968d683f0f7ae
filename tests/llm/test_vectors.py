import numpy as np

from medtrail.llm.vectors import near_vector_groups


def test_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((30, 16))
    vectors = [(int(i), (centres[i % 30] + 0.12 * draw.standard_normal(16)).tolist(), "x") for i in draw.permutation(150)]
    vectors += [(200, vectors[0][1], "copy"), (201, None, None), (202, [0.0] * 16, None), (203, [float("nan")] * 16, None), (204, [None] * 16, None)]
    table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, component string")
    good = sorted((r["vec_id"], r["embedding"]) for r in table.collect() if r["vec_id"] <= 200)
    unit = np.array([v for _, v in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close, ids = unit @ unit.T >= 0.95, np.array([i for i, _ in good])
    reached = ids.copy()
    for _ in ids:
        reached = np.where(close, reached, 10**6).min(axis=1)
    expected = {(int(i), int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, close.sum(axis=1), reached)}
    expected |= {(i, 0, i, True) for i in range(201, 205)}
    assert {tuple(r) for r in near_vector_groups(table).collect()} == expected
    assert near_vector_groups(table.where("false")).count() == 0


def test_pairs_in_a_crowded_region_are_found(spark):
    draw = np.random.default_rng(5)
    # Unrelated vectors have a cosine of about 0.8, those of a pair one of about 0.96.
    first = 2 * np.eye(64)[0] + draw.standard_normal((1500, 64)) / 8
    second = first[:200] + 0.6 * draw.standard_normal((200, 64)) / 8
    vectors = np.concatenate([first, second])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in near_vector_groups(table, passes=8, window=8).collect()}
    assert links.sum() > 300 and found == dict(enumerate(links.tolist()))
