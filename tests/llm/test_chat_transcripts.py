import itertools

import numpy as np

from tidepool.llm import chat_transcripts as C

# Made-up chat turns for the tests.
TURNS = [("system", "Be kind."), ("user", "What is this?\nI wonder"), ("assistant", "It is a thing that does what it does, at length."),
         ("user", "Why?"), ("assistant", "Because of reasons that take a while to explain.")]
NAMES = {"system": "System: ", "user": "User: ", "assistant": "Bot: "}


def test_viterbi_is_the_best_path():
    rng = np.random.default_rng(2)
    scores, start, step = rng.normal(size=(5, 3)), rng.normal(size=3), rng.normal(size=(3, 3))
    value = lambda p: start[p[0]] + sum(scores[i, s] for i, s in enumerate(p)) + sum(step[a, b] for a, b in zip(p, p[1:]))
    assert C.viterbi(scores, start, step) == list(max(itertools.product(range(3), repeat=5), key=value))


def test_roles_are_recovered(spark):
    lines = [(role, previous, i == 0, (NAMES[role] if i == 0 else "") + line)
             for previous, (role, text) in zip([None, *(r for r, _ in TURNS)], TURNS) for i, line in enumerate(text.split("\n"))] * 20
    model = C.fit(spark.createDataFrame(lines, "role string, previous string, first boolean, text string"))
    named = "\n".join(NAMES[r] + t for r, t in TURNS)
    unnamed = named.replace("User: Why?", "Why?")
    rows = spark.createDataFrame([(1, named), (2, unnamed), (3, ""), (4, None)], "id long, transcript string")
    out = {r.id: r for r in C.parse(rows, model, "id").collect()}
    assert [(t.role, t.text) for t in out[1].turns] == TURNS
    assert [(t.role, t.text) for t in out[2].turns] == TURNS
    assert out[1].chat.startswith("<|system|>\nBe kind.\n<|end|>\n<|user|>\n")
    assert out[3].turns == out[4].turns == [] and out[4].chat == ""
    assert C.parse(rows.limit(0), model, "id").count() == 0


def test_any_number_of_speaker_names(spark):
    # Made-up names: each user has one of their own, which occurs only a few times.
    letters = "abcdefghijklmnop"
    names = ["".join(p) for p in itertools.islice(itertools.product(letters, repeat=3), 1500)]
    chat = [("user", None, "Thanks"), ("assistant", "user", "Thanks"), ("user", "assistant", "Thanks")]
    rows = [(role, previous, True, f"{name if role == 'user' else 'helper'}: {text}")
            for name in names for role, previous, text in chat]
    model = C.fit(spark.createDataFrame(rows, "role string, previous string, first boolean, text string"))
    asked = [(n, f"{n}: Thanks\nhelper: Thanks\n{n}: Thanks") for n in names[::50]]
    for r in C.parse(spark.createDataFrame(asked, "id string, transcript string"), model, "id").collect():
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for role, _, text in chat]
