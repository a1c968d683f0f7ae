"""Encoding texts with a tokenizer file inside Spark tasks."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words whose ids a worker remembers, about 200 MB.
_MOST_WORDS = 1_000_000
_BYTES_AT_ONCE = 8_000_000
_WORDS_AT_ONCE = 2000
_PROBE = ["It's", "a", "Test:", "12", "naïve", "words."]
#: Latin, Greek and Cyrillic letters. None of them changes with the letters around it.
_LETTERS = [chr(c) for c in range(0x530) if chr(c).isalpha()]


class Encoder:
    """Ids of texts, as little-endian unsigned 32-bit integers.

    Many tokenizers drop white space, so a text's ids are those of its words
    in a row. Then each different word is encoded once and remembered, which
    saves most of the work. Where the tokenizer ignores case, words that differ
    only so are encoded once as well. Where it always sets marks after a letter
    apart, so are words and the marks that follow them; and where it leaves words
    of letters whole, these go to its model right away. Other tokenizers get each
    text whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        #: Ids are smaller than this.
        self.size = 1 + max(self._tokenizer.get_vocab().values(), default=0)
        self._words: dict[bytes, bytes] = {}
        alone = [i for word in self._encode_all(_PROBE) for i in word]
        self._by_word = all(self._encode_all([s.join(_PROBE)])[0] == alone for s in (" ", "\n", " \t\r\n"))
        same = lambda a, b: self._encode_all([a])[0] == [i for part in self._encode_all(b) for i in part]
        self._any_case = same("A TEST With Words", ["a test with words"]) and same("IT'S", ["it's"])
        # A mark that always stands alone lets many words go through the tokenizer as one text.
        mark = self._encode_all(["|"])[0]
        self._mark = mark[0] if len(mark) == 1 and self._encode_all(["a | it's | a"])[0] == [i for w in ("a", "|", "it's", "|", "a") for i in self._encode_all([w])[0]] else None
        apart = lambda c: all(same(w + end, [w, end]) for w in ("a", "word", "qzxv", "mr", "it's", "é") for end in (c, c * 3, c + ".", "!" + c))
        self._stops = "".join(filter(apart, string.punctuation))
        self._letters = self._letters_for_model()
        self._ends_word = np.array([chr(c) in string.ascii_letters or c in self._letters for c in range(0x800)])

    def _letters_for_model(self) -> dict[int, str]:
        """What the model gets for each letter, if it gets words of letters whole."""
        before, split, added = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer, self._tokenizer.get_added_tokens_decoder()
        if not self._by_word or split is None or any(t.content.isalpha() for t in added.values()):
            return {}
        parts = {c: split.pre_tokenize_str(before.normalize_str(c) if before else c) for c in _LETTERS}
        letters = {ord(c): part[0][0] for c, part in parts.items() if len(part) == 1}
        # Each letter is tried at the start, inside and at the end of a word.
        words = [w for c in map(chr, letters) for w in (c + "word", "wo" + c + "rd", "word" + c, c)]
        return letters if [self._model_ids(w.translate(letters)) for w in words] == self._encode_all(words) else {}

    def _model_ids(self, word: str) -> list[int]:
        return [token.id for token in self._tokenizer.model.tokenize(word)]

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self._by_word:
            return [array("I", ids).tobytes() for ids in self._encode_all([t.decode("utf-8", "replace") for t in texts])]
        # Texts are split at ASCII white space only, which no token crosses.
        column = pa.array(texts, pa.binary()).view(pa.string())
        split = pc.ascii_split_whitespace(pc.ascii_lower(column) if self._any_case else column)
        coded = split.values.view(pa.binary()).dictionary_encode()
        parts = self._parts(coded.dictionary).dictionary_encode()
        ids, ends = _joined(self._ids_of(parts.dictionary), parts.indices, slice(None, None, 2))
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(coded.dictionary), [None, pa.py_buffer(ends), ids])
        ids, ends = _joined(words, coded.indices, split.offsets.to_numpy())
        found = memoryview(ids)
        return [bytes(found[a:b]) for a, b in pairwise(ends.tolist())]

    def _parts(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Two parts of each word: the word, and the marks behind its last letter."""
        starts = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1)
        ends = starts[:-1] + pc.binary_length(pc.ascii_rtrim(words.view(pa.string()), self._stops)).to_numpy()
        text = np.frombuffer(b"  " + (words.buffers()[2] or b""), np.uint8).astype(np.int32)
        # The letters known here have one or two bytes.
        before, last = text[ends], text[ends + 1]
        code = np.where(last < 128, last, np.where((before >= 0xC0) & (before < 0xE0), (before & 31) << 6 | last & 63, 0))
        cuts = np.where((ends > starts[:-1]) & self._ends_word[code], ends, starts[1:])
        offsets = np.append(np.column_stack([starts[:-1], cuts]).ravel(), starts[-1]).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), 2 * len(words), [None, pa.py_buffer(offsets), words.buffers()[2]])

    def _ids_of(self, words: pa.BinaryArray) -> pa.LargeBinaryArray:
        """The ids of different words, which are remembered."""
        texts = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"\n")[0].as_py().split(b"\n")
        new = list(filterfalse(self._words.__contains__, texts))
        if len(self._words) + len(new) > _MOST_WORDS:
            self._words.clear()
            new = texts
        self._learn(new)
        return pa.array([self._words[t] for t in texts], pa.large_binary())

    def _learn(self, words: list[bytes]) -> None:
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        letters, model = frozenset(map(chr, self._letters)), self._tokenizer.model
        alone, plain = [], []
        for word, text in zip(words, texts):
            if letters.issuperset(text):
                ids = [token.id for token in model.tokenize(text.translate(self._letters))] if text else []
                self._words[word] = array("I", ids).tobytes()
            else:
                (alone if self._mark is None or "|" in text else plain).append((word, text))
        for at in range(0, len(plain), _WORDS_AT_ONCE):
            part = plain[at : at + _WORDS_AT_ONCE]
            ids = array("I", self._encode_all([" | ".join(text for _, text in part)])[0])
            marks = [k for k, i in enumerate(ids) if i == self._mark]
            if len(marks) != len(part) - 1:
                alone += part
                continue
            raw = ids.tobytes()
            self._words.update((w, raw[4 * a + 4 : 4 * b]) for (w, _), a, b in zip(part, [-1, *marks], [*marks, len(ids)]))
        found = self._encode_all([text for _, text in alone])
        self._words.update((w, array("I", ids).tobytes()) for (w, _), ids in zip(alone, found))


def _joined(ids: pa.LargeBinaryArray, order: pa.Array, starts: np.ndarray | slice) -> tuple[pa.Buffer, np.ndarray]:
    """The ids in the given order in one row, and where those at `starts` begin."""
    row = ids.take(order)
    return row.buffers()[2] or pa.py_buffer(b""), np.frombuffer(row.buffers()[1], np.int64, len(row) + 1)[starts].copy()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(path)


def encode_rows(docs: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """(doc_ids, ids of each) for batches of (doc_id, text), some megabytes at a
    time. Each document's ids close with `end_id`; a missing text is empty."""
    end = array("I", [end_id]).tobytes()
    encode = encoder(tokenizer).encode
    for batch in docs:
        ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // _BYTES_AT_ONCE, prepend=-1)).tolist()
        for first, last in pairwise([*cuts, len(batch)]):
            part = batch.slice(first, last - first)
            texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
            yield part.column(0), [ids + end for ids in encode(texts)]


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids) for every row of `docs(doc_id, text)`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids in encode_rows(batches, tokenizer, end_id):
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, ids binary"
    )
