"""Toxicity scores from weak supervision."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize

_STEMS = (4, 5, 6)
_LEXICONS = 30
#: Ways of writing that often go with abuse: shouting, masked words, piled-up marks.
_PATTERNS = (r"\b[A-Z]{4,}(?:\W+[A-Z]{4,}){3,}", r"\w[*@#$]{2,}\w*", r"[!?]{3,}")
_MARKS = ".,;:!?\"'()[]{}<>*&%$#-_/\\"
_PENALTY = 1e-4
_MOST_WORDS = 400_000


def _word_features(word: str) -> list[str]:
    """A word and its stems."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


class _Finder:
    """Finds the lexicon entries of texts, remembering words seen before."""

    def __init__(self, entries: list[str]):
        self._entries = {e: k for k, e in enumerate(entries)}
        self._words: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str) -> set[int]:
        found: set[int] = set()
        words, known = set(text.split()), self._words
        for word in words:
            hits = known.get(word)
            if hits is None:
                if len(known) >= _MOST_WORDS:
                    known.clear()
                plain = word.strip(_MARKS)
                hits = tuple(self._entries[f] for f in _word_features(plain) if f in self._entries)
                known[word] = hits
            if hits:
                found.update(hits)
        return found


@dataclass
class ToxicityModel:
    """Lexicon entries with their weights in a logistic classifier."""

    entries: list[str]
    weights: np.ndarray
    bias: float


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from the 0/1 votes of many voters.

    A generative model with a hidden true label, fitted by expectation
    maximisation: every voter speaks up on a share of the toxic rows and on a
    share of the clean rows, and its silence tells something too. Voters that
    vote together more often than the true label explains are correlated. A
    vote's evidence is divided by its correlations with the equal votes on the
    same row, so voters that say the same thing there share one voice. `labels` holds 1, 0 or NaN
    where there is none. Labels only help to find out how good the voters are;
    the posteriors returned are what the votes alone say.
    """
    known = ~np.isnan(labels)
    prior = np.clip(labels[known].mean() if known.any() else 0.1, 0.01, 0.99)
    posterior = np.where(known, np.nan_to_num(labels), prior)
    for _ in range(rounds):
        sides = []
        for share in (posterior, 1 - posterior):
            rate = (share @ votes + 0.5) / (share.sum() + 1)
            rest = (votes - rate) * np.sqrt(share)[:, None]
            sides.append((rate, rest.T @ rest))
        (toxic, spread), (clean, clean_spread) = sides
        spread = spread + clean_spread
        scale = np.sqrt(np.diag(spread)) + 1e-9
        correlation = np.clip(spread / np.outer(scale, scale), 0, 1)
        np.fill_diagonal(correlation, 0)
        silent = 1 - votes
        evidence = votes * np.log(toxic / clean) / (1 + votes @ correlation)
        evidence += silent * np.log((1 - toxic) / (1 - clean)) / (1 + silent @ correlation)
        share = np.clip(posterior.mean(), 0.01, 0.99)
        odds = evidence.sum(axis=1) + np.log(share / (1 - share))
        voted = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        posterior = np.where(known, np.nan_to_num(labels), voted)
    return voted


def _fit_classifier(hits: list[list[int]], size: int, target: np.ndarray, steps: int = 2000) -> tuple[np.ndarray, float]:
    """Logistic regression on the entries that occur, with weights of zero or
    more and a penalty on their sum, so that the fewest entries that explain
    the labels get the weight and chance companions get none."""
    count = len(hits)
    rows = np.repeat(np.arange(count), [len(h) for h in hits])
    columns = np.concatenate([np.asarray(h, np.int64) for h in hits]) if len(rows) else np.empty(0, np.int64)
    # Steps this long never raise the loss: each bounds its column's curvature.
    held = np.bincount(rows, minlength=count) + 1
    pace = 4 * count / np.maximum(np.bincount(columns, held[rows], size), 1)
    weights, ahead, bias, bias_ahead, speed = np.zeros(size), np.zeros(size), -2.0, -2.0, 1.0
    for _ in range(steps):
        odds = np.bincount(rows, ahead[columns], count) + bias_ahead
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))) - target
        gradient = np.bincount(columns, error[rows], size) / count
        new = np.maximum(0, ahead - pace * (gradient + _PENALTY))
        new_bias = bias_ahead - 4 * count / held.sum() * error.mean()
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        push = (speed - 1) / faster
        ahead, bias_ahead = np.maximum(0, new + push * (new - weights)), new_bias + push * (new_bias - bias)
        weights, bias, speed = new, new_bias, faster
    return weights, float(bias)


def _draw(docs: DataFrame, labels: DataFrame, most: int, seed: int) -> DataFrame:
    """(text, toxic): about `most` labelled clean texts, a third as many toxic
    ones, and half as many without a label. Equal texts count once."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, most / 3 / max(1, counts.get(1, 0))).otherwise(most / max(1, counts.get(0, 0)))
    drawn = known.where(F.rand(seed) < share)
    texts = docs.where("text is not null").select("doc_id", "text")
    # About one and a third times `most` rows, whatever the size of the tables.
    labelled = texts.join(F.broadcast(drawn), "doc_id").select("text", F.col("toxic").cast("double").alias("toxic"))
    more = texts.where(F.rand(seed + 1) < most / 2 / max(1, texts.count())).select("text", F.lit(None).cast("double").alias("toxic"))
    return materialize(labelled.unionByName(more).dropDuplicates(["text"]))


def _lexicon(drawn: DataFrame, most_entries: int) -> list[str]:
    """Words and stems that occur in many more toxic texts than chance allows,
    the surest first."""
    sizes = {r["toxic"]: r["count"] for r in drawn.where("toxic is not null").groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic_texts or not clean_texts:
        return []
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(_MARKS))))
    stems = F.flatten(
        F.transform("words", lambda w: F.array(w, *(F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in _STEMS)))
    )
    counted = (
        drawn.where("toxic is not null")
        .select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.array_distinct(stems)).alias("entry"))
        .where("entry is not null and entry <> ''")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    both = F.col("toxic") + F.col("clean")
    share = toxic_texts / (toxic_texts + clean_texts)
    part = lambda n, of: F.when(n > 0, n * F.log(n / (both * of))).otherwise(0.0)
    surety = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    rows = (
        counted.where(F.col("toxic") / toxic_texts > 8 * (F.col("clean") + 0.5) / clean_texts)
        .withColumn("surety", surety)
        .where("surety > 20")
        .orderBy(F.desc("surety"), "entry")
        .limit(most_entries)
        .collect()
    )
    return [r["entry"] for r in rows]


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, most_clean: int = 9000, most_entries: int = 2000, seed: int = 0
) -> ToxicityModel:
    """A model from `docs(doc_id, text)` and `labels(doc_id, toxic)`.

    It learns from a bounded draw: about `most_clean` clean texts, a third as
    many toxic ones and half as many unlabelled ones. Words and stems that mark
    toxic texts are dealt out to thirty lexicons; each lexicon, and a few
    patterns of writing, is a voter. The given labels tell the label model how
    good each voter is. It then gives every drawn text a posterior label from its
    votes, and a linear classifier on the single entries learns those. Without
    toxic or without clean labels every text gets the same low score.
    """
    drawn = _draw(docs, labels, most_clean, seed)
    entries = _lexicon(drawn, most_entries)
    if not entries:
        return ToxicityModel([], np.zeros(0), -3.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, patterns = _Finder(entries), [re.compile(p) for p in _PATTERNS]
        for batch in batches:
            texts = batch.column(0).to_pylist()
            hits = [sorted(find(t.lower())) for t in texts]
            shown = [[k for k, p in enumerate(patterns) if p.search(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(hits, pa.list_(pa.int32())), pa.array(shown, pa.list_(pa.int32()))],
                ["toxic", "hits", "shown"],
            )

    seen = drawn.select("text", "toxic").mapInArrow(run, "toxic double, hits array<int>, shown array<int>").toArrow()
    hits = seen["hits"].to_pylist()
    # Entries about as sure as each other share a lexicon: few in the first ones, more in each later one.
    places = np.log1p(np.arange(len(entries))) / np.log1p(len(entries))
    lexicons = (places * _LEXICONS).astype(int).tolist()
    votes = np.zeros((len(hits), _LEXICONS + len(_PATTERNS)))
    for row, (found, shown) in enumerate(zip(hits, seen["shown"].to_pylist())):
        votes[row, [lexicons[h] for h in found] + [_LEXICONS + s for s in shown]] = 1
    labels = seen["toxic"].to_numpy().astype(float)
    return ToxicityModel(entries, *_fit_classifier(hits, len(entries), label_posteriors(votes, labels)))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with all its columns in a struct `row`, and `score`, the
    probability that its text is toxic. A missing or empty text scores like one
    without any entry."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    finders: list[_Finder] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = shared.value
        if not finders:
            finders.append(_Finder(known.entries))
        odds = [known.bias + known.weights[list(finders[0](t or ""))].sum() for t in texts.to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(odds, float), -30, 30))))

    return docs.select(F.struct("*").alias("row")).select("row", score(F.lower(F.col("row.text"))).alias("score"))
