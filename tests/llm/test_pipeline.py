import random

import corpus_pipeline


def test_all_stages_on_a_small_folder(spark, documents, scratch):
    draw = random.Random(9)
    plain = [f"word{k}" for k in range(500)]
    text = lambda: " ".join(draw.choices(plain, k=80))
    item, passage = " ".join(f"term{k}" for k in range(30)), " ".join(f"common{k}" for k in range(60))
    # "zorgface" is a made-up insult.
    rows = [(i, text() + (" you zorgface" if i % 5 == 0 else "")) for i in range(200)]
    rows += [(300, rows[1][1]), (301, text() + " " + item), (302, text() + " " + passage), (303, text() + " " + passage), (304, None), (305, "")]
    documents(rows).drop("row", "score", "runs").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).groupBy("doc_id").max("doc_tokens").collect()
    tokens = {r[0]: r[1] for r in found}
    assert set(tokens) == {i for i in range(200) if i % 5} | {302, 303, 304}
    assert tokens[303] < tokens[302] - 60 and tokens[304] == 1
