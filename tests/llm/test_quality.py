import random
import re

import pytest

from medtrail.llm.quality import LEAST_TEXTS, judged


def _counts(text):
    """The counts, word by word. Texts are made up."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    twice = {r for r in runs if runs.count(r) > 1}
    inside = {p for k, r in enumerate(runs) if r in twice for p in range(k, k + 8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    again = sum(line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_counts_equal_brute_force(documents):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["a", "bé", " ", "#", "|x", " ", " ", "\n", "\r\n", "\x0b", "A"], k=draw.randint(0, 120))) for _ in range(60)]
    texts += [None, "", " \n", "a b c d e f g h i " * 9, "l\nl\n\nl \nl", "  \U0001f600"]
    rows = judged(documents(list(enumerate(texts)))).collect()
    got = {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in rows}
    assert got == {k: _counts(t) for k, t in enumerate(texts)}
    failed = {r["doc_id"] for r in rows if r["base_failed"]}
    assert failed == {k for k, (n, *_, again) in got.items() if n < 20 or 100 * again > 30 * n}
    assert not any(r["kept"] for r in rows if r["base_failed"])


@pytest.mark.parametrize("small", [False, True])
def test_limits_follow_the_kind_of_text(spark, small):
    """Long words are usual in one source and unusual in the other. Too few texts
    of a source are judged by their language."""
    draw = random.Random(2)
    size = LEAST_TEXTS // 4 if small else LEAST_TEXTS

    def text(letters):
        return " ".join("".join(draw.choices("abcdefgh", k=letters + draw.randint(-1, 1))) for _ in range(40))

    # A fifth of the texts are long, so the upper quartile is clearly that of short ones.
    rows = [(k, text(5), None, "short") for k in range(4 * size)] + [(k, text(12), None, "long") for k in range(1000, 1000 + size)]
    rows += [(2000, text(12), None, "short"), (2001, text(5), None, "long"), (2002, text(12), "xx", None), (2002, text(12), "xx", None)]
    kept = {r["doc_id"]: r["kept"] for r in judged(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept[k] for k in range(4 * size)) and kept[2002]
    assert not kept[2000]
    assert all(kept[k] == (not small) for k in range(1000, 1000 + size))
    assert kept[2001] == small


def test_empty_table_and_long_text(documents):
    assert judged(documents([])).count() == 0
    rows = judged(documents([(None, " ".join(map(str, range(300_000)))), (None, None)])).collect()
    assert sorted((r["n_words"], r["n_repeat_words"]) for r in rows) == [(0, 0), (300_000, 0)]
