import random

from medtrail.llm.passages import remove_repeated_passages, with_text


def _expected(docs, window):
    first = {}
    for i, text in docs:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(i, first.get(run, i))
    out = []
    for i, text in docs:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone |= set(range(k, k + window))
        out.append((i, [w for k, w in enumerate(words) if k not in gone], len(words), len(gone)))
    return sorted(out)


def test_equals_brute_force(documents):
    draw = random.Random(3)
    shared = [" ".join(draw.choices("abcdefgh", k=draw.randint(10, 40))) for _ in range(5)]
    docs = [(i, " ".join(draw.choices("ijklmnopqr", k=30)) + "\n" + draw.choice(shared) + "\t" + draw.choice("xyz")) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "a " * 5000), (42, shared[0]), (43, "a " * 60)]
    left = remove_repeated_passages(documents(docs)).collect()
    found = sorted((r["row"]["doc_id"], (r["text"] or "").split(), r["n_words"], r["n_removed"]) for r in left)
    assert found == _expected(docs, 13)


def test_very_common_passages_give_the_same(documents, monkeypatch):
    monkeypatch.setattr("medtrail.llm.passages._COMMON", 3)
    docs = [(i, f"own{i} " + " ".join(f"w{k}" for k in range(i % 3, 30))) for i in range(20)]
    found = sorted((r["row"]["doc_id"], r["text"].split(), r["n_words"], r["n_removed"]) for r in remove_repeated_passages(documents(docs)).collect())
    assert found == _expected(docs, 13)


def test_keeps_rows_and_columns(documents):
    docs = documents([(None, "w " * 20), (1, "w " * 20), (1, "w " * 20)])
    left = with_text(remove_repeated_passages(docs), docs.columns)
    assert left.columns == docs.columns and [r["text"] for r in left.collect()] == ["w " * 20] * 3
    assert remove_repeated_passages(documents([])).count() == 0
