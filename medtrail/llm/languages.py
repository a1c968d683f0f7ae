"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WIDTHS = (2, 3, 4)
_FILTERS = 16
_EMBEDDING = 8
_WINDOW = 512
_WINDOWS_AT_ONCE = 64


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class ByteConvNet:
    """Byte embedding, filters of several widths, the maximum of each filter
    over the window, and a softmax over the classes."""

    def __init__(self, classes: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self._rng = rng
        normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"embedding": normal(256, _EMBEDDING, scale=0.5)}
        for w in _WIDTHS:
            self.weights[f"filters{w}"] = normal(w * _EMBEDDING, _FILTERS, scale=(2 / (w * _EMBEDDING)) ** 0.5)
        self.weights["out"] = normal(len(_WIDTHS) * _FILTERS, len(classes), scale=0.1)
        self.weights["bias"] = np.zeros(len(classes), np.float32)

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 1500, batch: int = 48, rate: float = 0.004) -> None:
        """Adam on random windows of the texts, from a few words to a full
        window long, with as many of each class."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        members = [np.flatnonzero(labels == c) for c in range(len(self.classes))]
        for step in range(1, steps + 1):
            wanted = self._rng.integers(len(self.classes), size=batch)
            length = int(2 ** self._rng.uniform(4, np.log2(_WINDOW)))
            windows = np.zeros((batch, length), np.uint8)
            for row, c in enumerate(wanted):
                text = texts[self._rng.choice(members[c])]
                start = self._rng.integers(max(1, len(text) - length + 1))
                part = np.frombuffer(text, np.uint8)[start : start + length]
                windows[row, : len(part)] = part
            pace = rate * (1 - step / (steps + 1))
            for k, g in self._gradients(windows, wanted).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                self.weights[k] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        rows = np.arange(len(windows))
        vectors = self.weights["embedding"][windows]
        pooled, best = [], []
        for w in _WIDTHS:
            seen = np.lib.stride_tricks.sliding_window_view(vectors, w, axis=1).transpose(0, 1, 3, 2)
            found = seen.reshape(len(windows), -1, w * _EMBEDDING) @ self.weights[f"filters{w}"]
            at = found.argmax(axis=1)
            best.append(at)
            pooled.append(np.take_along_axis(found, at[:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = _softmax(hidden @ self.weights["out"] + self.weights["bias"])
        error[rows, labels] -= 1
        error /= len(windows)
        grads = {"out": hidden.T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.weights["out"].T) * (hidden > 0)
        spread = np.zeros_like(self.weights["embedding"])
        for k, w in enumerate(_WIDTHS):
            own = back[:, k * _FILTERS : (k + 1) * _FILTERS]
            # The bytes under each filter's best place: (window, filter, byte).
            under = windows[rows[:, None, None], best[k][:, :, None] + np.arange(w)]
            inputs = self.weights["embedding"][under].reshape(len(windows), _FILTERS, -1)
            grads[f"filters{w}"] = np.einsum("bf,bfi->if", own, inputs)
            filters = self.weights[f"filters{w}"].T.reshape(_FILTERS, w, _EMBEDDING)
            np.add.at(spread, under, own[:, :, None, None] * filters)
        grads["embedding"] = spread
        return grads

    def tables(self) -> list[list[np.ndarray]]:
        """For each width and each place under the filter, what each byte adds."""
        return [
            [self.weights["embedding"] @ part for part in np.split(self.weights[f"filters{w}"], w)] for w in _WIDTHS
        ]

    def probabilities(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Class probabilities of windows of bytes, zero beyond the text."""
        pooled = []
        for places in tables:
            span = windows.shape[1] - len(places) + 1
            found = places[0].take(windows[:, :span], axis=0)
            for k, table in enumerate(places[1:], start=1):
                found += table.take(windows[:, k : k + span], axis=0)
            pooled.append(found.max(axis=1))
        return _softmax(np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights["out"] + self.weights["bias"])


def train_language_model(labelled: DataFrame, most_per_language: int = 1000, seed: int = 0) -> ByteConvNet:
    """A network trained on `labelled(text, lang)`.

    About `most_per_language` texts of each language are drawn by a hash and
    brought to the driver, whatever the size of the table; rows without a text
    or a language are left out.
    """
    rows = labelled.where("lang is not null and text is not null and text <> ''").select("lang", F.lower("text").alias("text"))
    counts = sorted((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect())
    if not counts:
        return ByteConvNet([UNDETERMINED], seed)
    share = F.create_map(*(F.lit(x) for lang, n in counts for x in (lang, min(1.0, most_per_language / n))))
    drawn = rows.where(F.rand(seed) < share[F.col("lang")]).collect()
    drawn = sorted((r["lang"], r["text"].encode()) for r in drawn)
    classes = sorted({lang for lang, _ in drawn})
    model = ByteConvNet(classes, seed)
    model.fit([t for _, t in drawn], np.array([classes.index(lang) for lang, _ in drawn]))
    return model


def predict_languages(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    """(doc_id, lang_pred, score) per row of `docs(doc_id, text)`.

    Every text is cut into windows of 512 bytes that overlap by the widest
    filter; the mean of their class probabilities, by the bytes they hold,
    decides, and its largest value is the score. A text that is missing or has
    no letter is `und` with score 0. Other columns are ignored.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)
    step = _WINDOW - max(_WIDTHS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = broadcast.value
        tables = net.tables()
        names = np.array(net.classes, dtype=object)

        def scores(texts: list[bytes]) -> np.ndarray:
            sums = np.zeros((len(texts), len(names)))
            windows, owner, held = [], [], []

            def flush() -> None:
                joined = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _WINDOW)
                np.add.at(sums, owner, net.probabilities(joined, tables) * np.array(held)[:, None])
                windows.clear(), owner.clear(), held.clear()

            for row, text in enumerate(texts):
                for at in range(0, max(1, len(text) - _WINDOW + step), step):
                    part = text[at : at + _WINDOW]
                    windows.append(part.ljust(_WINDOW, b"\0"))
                    owner.append(row)
                    held.append(len(part) or 1)
                    if len(windows) == _WINDOWS_AT_ONCE:
                        flush()
            if windows:
                flush()
            return sums / sums.sum(axis=1, keepdims=True)

        for batch in batches:
            known = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            texts = batch.column(1).cast(pa.binary()).filter(pa.array(known)).to_pylist()
            langs, best = np.full(len(known), UNDETERMINED, dtype=object), np.zeros(len(known))
            if texts:
                found = scores(texts)
                langs[known], best[known] = names[found.argmax(axis=1)], found.max(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(np.minimum(best, 1.0))],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), F.lower("text").alias("text"), F.col("text").rlike(r"\p{L}").alias("letters")
    ).mapInArrow(run, "doc_id bigint, lang_pred string, score double")
