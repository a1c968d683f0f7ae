import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from medtrail.llm import collocations as module
from medtrail.llm.collocations import collocations


def _expected(docs, least, first):
    """All phrases counted in one place. Texts are made up."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(len(words)):
                for size in range(1, min(4, len(words) - k) + 1):
                    f[lang][tuple(words[k : k + size])] += 1
    out = []
    for lang, count in f.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in known.items():
            inside = lambda q: any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
            if any(100 * b >= 80 * a for q, b in known.items() if len(q) > len(p) and inside(q)):
                continue
            score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("range_bytes", [200, 16_000_000])
def test_equals_brute_force(spark, monkeypatch, range_bytes):
    """Small ranges cut through the common words."""
    monkeypatch.setattr(module, "_RANGE_BYTES", range_bytes)
    draw = random.Random(7)
    docs = []
    for k in range(200):
        words = draw.choices(["the", "The", "new", "york", "of", "é\x01", "é", "w%d" % draw.randint(0, 9)], [9, 2, 3, 3, 3, 1, 1, 3], k=draw.randint(0, 60))
        text = "".join(w + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ", "]) for w in words)
        docs.append((draw.choice(["en", "en", "a b+", "", None, "und"]), text))
    docs += [("en", None), ("en", ""), ("en", "New York City Hall " * 5000), ("fr", "le un"), docs[0], docs[0]]
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], "lang string, text string, phrase string, n int")
    for least, first in ((30, 2000), (5, 7)):
        assert sorted(map(tuple, collocations(df, least=least, first=first).collect())) == _expected(docs, least, first)


_POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_counting_a_range_takes_little_memory():
    """Splitting all its suffixes into words at once would take several times their space."""
    texts = ["\n".join(f"en of the{k % 7} w{at % 50} w{k} " for k in range(5000)).encode() for at in range(100)]
    rows = pa.table({"range": [0] * 100, "suffixes": pa.array(texts, pa.binary()), "n": [np.ones(5000, "<i8").tobytes()] * 100})
    usual = pa.default_memory_pool()
    pa.set_memory_pool(_POOL)
    try:
        counts = dict(zip(*module._count_range(rows, 30).to_pydict().values()))
    finally:
        pa.set_memory_pool(usual)
    assert counts["en"] == counts["en of"] == 500_000 and counts["en of the6"] == 100 * 714 and counts["en of the6 w49"] == 2 * 714
    assert _POOL.max_memory() < 2 * rows.nbytes


def test_nothing_to_count(documents):
    assert collocations(documents([])).count() == 0
    assert collocations(documents([(1, None), (2, ".")])).count() == 0
