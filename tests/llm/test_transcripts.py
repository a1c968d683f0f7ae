from medtrail.llm.transcripts import parse_transcripts, train_transcript_model

# Made-up chats.
MARKS = [("User: ", "Assistant: "), ("### Human:\n", "### Response:\n"), ("Q: ", "A: ")]


def test_roles_come_back(spark):
    chats = [[(("user", "assistant")[k % 2], f"{MARKS[n % 3][k % 2]}line {k} of {n}\nand more\n") for k in range(2 + n % 4)] for n in range(60)]
    chats += [[("user", "Alex> hello\n"), ("assistant", "Robin> hi\n"), ("user", "Alex> bye\n")]] * 2 + [[], [(None, "x")]]
    model = train_transcript_model(spark.createDataFrame([(c,) for c in chats], "turns array<struct<role string, raw string>>"))
    texts = [
        (1, "User: one: two\nthree\n\nAssistant: four\n"),
        (2, "Kim> one\n\nSam> two\n\nKim> three\n"),
        (3, "Q: one\n\nunmarked answer\n\nQ: again\n"),
        (4, None),
        (5, " \n"),
        (None, "User: x"),
        (6, "User: " + "long text " * 50000),
    ]
    found = {r["conv_id"]: r for r in parse_transcripts(spark.createDataFrame(texts, "conv_id bigint, text string"), model).collect()}
    turns = {k: [tuple(t) for t in r["turns"]] for k, r in found.items()}
    assert turns[1] == [("user", "one: two\nthree"), ("assistant", "four")]
    assert turns[2] == [("user", "one"), ("assistant", "two"), ("user", "three")]
    assert turns[4] == turns[5] == [] and turns[None] == [("user", "x")]
    assert len(turns[6]) == 1 and turns[3][0] == ("user", "one") and turns[3][-1] == ("user", "again")
    assert found[1]["chat"] == "<|user|>\none: two\nthree\n<|end|>\n<|assistant|>\nfour\n<|end|>\n"
