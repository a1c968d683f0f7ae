import random

import numpy as np

from medtrail.llm.languages import predict_languages, train_language_model
from medtrail.llm.toxicity import label_posteriors, toxicity_scores, train_toxicity_model

# Made-up languages and slurs.
LANGUAGES = {"aa": ["bako", "tiru", "sola", "mente"], "bb": ["schwig", "krunz", "pfel", "dratz"]}


def _text(draw, words, n=40):
    return " ".join(draw.choices(words, k=n))


def test_languages_of_held_out_texts(spark, documents):
    draw = random.Random(6)
    labelled = spark.createDataFrame([(_text(draw, w), lang) for lang, w in LANGUAGES.items() for _ in range(60)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = train_language_model(labelled)
    docs = documents([(1, _text(draw, LANGUAGES["aa"], 3000)), (2, _text(draw, LANGUAGES["bb"], 5)), (3, None), (4, "12 !"), (5, ""), (None, _text(draw, LANGUAGES["bb"]))])
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in predict_languages(docs, model).collect()}
    assert {k: lang for k, (lang, _) in found.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und", None: "bb"}
    assert all(0 <= score <= 1 for _, score in found.values())
    assert predict_languages(documents([]), model).count() == 0


def test_toxic_texts_are_told_apart(spark, documents):
    draw = random.Random(7)
    plain = [f"word{k}" for k in range(300)]
    rows = [(i, _text(draw, plain) + (" you zorgface " if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5000, 1), (350, None)], "doc_id bigint, toxic int")
    docs = documents([*rows, (1000, None), (1001, "")])
    model = train_toxicity_model(docs, labels)
    found = {r["row"]["doc_id"]: r["score"] for r in toxicity_scores(docs, model).collect()}
    assert all((found[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and max(found[1000], found[1001]) < 0.5
    nothing = train_toxicity_model(docs, labels.where("false"))
    assert toxicity_scores(docs, nothing).where("score >= 0.5").count() == 0


def test_voters_that_repeat_each_other_count_once():
    draw = np.random.default_rng(8)
    truth = draw.random(2000) < 0.3
    vote = lambda right, wrong: np.where(truth, draw.random(2000) < right, draw.random(2000) < wrong)
    weak = vote(0.6, 0.3)
    sure = [vote(0.8, 0.05) for _ in range(3)]
    silent = ~np.any(sure, axis=0)
    votes = np.stack([*sure, silent, *[weak] * 6], axis=1).astype(float)
    labels = np.where(np.arange(2000) < 200, truth, np.nan)
    # Counting votes would be right for seven rows in ten.
    assert ((label_posteriors(votes, labels) > 0.5) == truth).mean() > 0.85
