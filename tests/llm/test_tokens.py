import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from medtrail.llm.packing import Index, filled_in_order, pack_with_neighbours
from medtrail.llm.token_files import build_hash, find_slots, read_token_files, write_token_files
from medtrail.llm.tokenizing import Encoder

TEXTS = [(7, "One text."), (2, None), (9, ""), (4, "naïve  words\n\nagain " * 900), (1, "Another\x0b text"), (5, "It's 12 o'clock. " * 50)]


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _ids(tokenizer, text, end):
    return Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids + [end]


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(5).integers(0, 2**63, 5000).astype(np.uint64)
    assert sorted(find_slots(build_hash(keys), keys)) == list(range(5000))


def test_token_files_round_trip(spark, documents, tokenizer, scratch):
    docs = documents([*TEXTS, (9, "twice"), (None, "no key")])
    write_token_files(docs, f"file://{scratch}/files", tokenizer, end_id=1, id_bytes=2)
    found = read_token_files(spark, f"file://{scratch}/files", docs.select("doc_id").union(spark.sql("select 1000"))).collect()
    expected, start = [], len(_ids(tokenizer, "no key", 1))
    for key, text in sorted([*TEXTS, (9, "twice")], key=lambda r: (r[0], r[1] or "")):
        ids = _ids(tokenizer, text, 1)
        expected.append((key, start, ids))
        start += len(ids)
    assert sorted((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == expected
    write_token_files(documents([]), f"file://{scratch}/none", tokenizer, end_id=1)
    assert read_token_files(spark, f"file://{scratch}/none", docs).count() == 0


def test_packing_places_every_id_once(documents, tokenizer):
    pieces = pack_with_neighbours(documents(TEXTS).coalesce(1), tokenizer, end_id=2, length=64).collect()
    for key, text in TEXTS:
        own = sorted((p for p in pieces if p["doc_id"] == key), key=lambda p: p["start"])
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == _ids(tokenizer, text, 2)
    used = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert used.get(p["sequence_id"], 0) == p["offset"]
        used[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert sorted(used.values())[1:] == [64] * (len(used) - 1)
    assert pack_with_neighbours(documents([]), tokenizer, end_id=2).count() == 0


def test_neighbours_share_a_window(documents, tokenizer):
    topics = ["river water boat fish stream " * 8, "engine wheel road car driver " * 8]
    docs = documents([(i, topics[i % 2]) for i in range(8)]).coalesce(1)
    length = 4 * len(_ids(tokenizer, topics[0], 2))
    first = [p["doc_id"] % 2 for p in pack_with_neighbours(docs, tokenizer, end_id=2, length=length).collect() if p["sequence_id"] == 0]
    assert len(set(first)) == 1


def test_neighbours_are_found_in_all_partitions(documents, tokenizer):
    topics = ["river water boat fish stream " * 8, "engine wheel road car driver " * 8]
    docs = documents([(i, topics[i % 2]) for i in range(8)]).repartition(8)
    length = 4 * len(_ids(tokenizer, topics[0], 2))
    windows = {}
    for p in pack_with_neighbours(docs, tokenizer, end_id=2, length=length).collect():
        windows.setdefault(p["sequence_id"], []).append(p["doc_id"] % 2)
    assert sorted(sorted(w) for w in windows.values()) == [[0] * 4, [1] * 4]


def test_windows_are_filled_with_the_nearest_by_bm25():
    """The order of a shard, against scores counted term by term."""
    draw = random.Random(3)
    texts = [[draw.randrange(30) ** 2 // 30 for _ in range(draw.randint(1, 40))] for _ in range(60)]
    mean = sum(map(len, texts)) / len(texts)
    holding = [sum(t in text for text in texts) for t in range(30)]
    rarity = [math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for n in holding]

    def score(seed, text):
        return sum(rarity[t] * text.count(t) * 2.2 / (text.count(t) + 1.2 * (0.25 + 0.75 * len(text) / mean)) for t in set(seed))

    index = Index([np.array(t, np.uint16) for t in texts], np.array(rarity), mean)
    for seed in range(60):
        assert np.allclose(index.scores(seed), [score(texts[seed], t) for t in texts])
    order, length = list(filled_in_order(index, [len(t) for t in texts], 50, 7)), 50
    assert sorted(order) == list(range(60))
    place, seed = 7, None
    for k, document in enumerate(order):
        free = order[k:]
        if seed is None:
            assert document == min(free)
        else:
            assert score(texts[seed], texts[document]) >= max(score(texts[seed], texts[d]) for d in free) - 1e-9
        end = place + len(texts[document])
        if seed is None or end // length > place // length:
            seed = document if end % length else None
        place = end


def test_every_row_and_long_texts_are_packed(documents, tokenizer):
    docs = [(None, "no key"), (1, "twice the same"), (1, "twice the same"), (2, "word " * 50_000), (3, None), (3, "")]
    pieces = pack_with_neighbours(documents(docs), tokenizer, end_id=2, length=4096).collect()
    assert sum(len(p["ids"]) // 4 for p in pieces) == sum(len(_ids(tokenizer, t, 2)) for _, t in docs)
    assert sorted((p["doc_id"] or 0) for p in pieces if p["start"] == 0) == [0, 1, 1, 2, 3, 3]


def test_words_encode_as_in_their_text(tokenizer):
    """Words that are learned together, with the mark that parts them among them."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcé|'-.,!?A1", k=draw.randint(1, 6))) for _ in range(5000)] + ["|", "||"]
    texts = [" ".join(words[k : k + 50]) for k in range(0, len(words), 50)]
    found = Encoder(tokenizer).encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [_ids(tokenizer, t, 2)[:-1] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_of_many_alphabets_encode_whole(name):
    """Letters that change with their case or with an accent after them, and marks
    before, inside and after words. The texts are made up for the test."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    draw = random.Random(7)
    alphabets = ["abcéßñüÉ", "abİıŉǅ'st", "αβγςΣΐ", "жшЙйё", "한글하", "ab́ç"]
    words = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(1, 9))) + "".join(draw.choices("$#&!.,'|-1²̸", k=draw.choice([0, 0, 1, 3]))) for _ in range(6000)]
    texts = ["", " ", *(draw.choice([" ", "\n", " \t", "\x0b", "\xa0"]).join(words[k : k + 40]) for k in range(0, len(words), 40)), " ends with space "]
    whole = Tokenizer.from_file(path)
    found = Encoder(path).encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_letters_skip_the_steps_before_the_model(tokenizer, monkeypatch):
    """New words are the slow part of a large table, so the usual ones take the short
    way, and marks behind a word do not make it a new one."""
    encoder, text, long_way = Encoder(tokenizer), "Straße straße, café!!! café *** Ünwörd$$$ plain", []
    encode = encoder._encode_all
    monkeypatch.setattr(encoder, "_encode_all", lambda texts: long_way.extend(texts) or encode(texts))
    assert np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist() == _ids(tokenizer, text, 2)[:-1]
    assert not any(c.isalpha() for c in "".join(long_way))
