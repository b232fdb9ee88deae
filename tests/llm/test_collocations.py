import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import collocations as C


def brute_force(docs, longest, least, covered, top):
    """The same result from plain dictionaries of all phrases."""
    found = {}
    for lang, text in docs:
        counts = found.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            for i in range(len(words)):
                counts[()] += 1
                for j in range(i + 1, min(i + longest, len(words)) + 1):
                    counts[tuple(words[i:j])] += 1
    out = []
    for lang, counts in found.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= covered * counts[p[i:j]]
        }
        rows = []
        for p, a in phrases.items():
            if p not in hidden:
                score, k = min((1000 * a * counts[()] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, counts[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return out


def same(spark, docs, **options):
    options = {"longest": 5, "least": 100, "covered": 100, "top": 2000} | options
    df = spark.createDataFrame(docs, "lang string, text string")
    assert sorted(map(tuple, C.collocations(df, **options).collect())) == sorted(brute_force(docs, **options))


def test_parts_end_with_a_piece():
    data = b"ab cd\xffe\xff\xfffghijk\xff"
    assert list(C.parts(data, 3)) == [b"ab cd", b"\xffe\xff", b"\xfffghijk", b"\xff"]
    assert list(C.parts(b"", 3)) == []


def test_small_texts(spark):
    texts = [
        ("en", "New York is big. new york\tIS old; New York, new\nyork new york is é É"), (None, "a a a a a a a"),
        ("en", None), ("en", ""), ("en", "  ... "), ("und", "a a a b \x0b a a\x1c b"), ("fr", "c'est là c'est là"),
    ]
    same(spark, texts * 2, least=2)
    same(spark, texts * 2, least=3, covered=60, top=2)
    same(spark, texts, least=2, longest=3)


def test_many_groups_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(C, "GROUP_WORDS", 50)
    rng = np.random.default_rng(1)
    texts = [("en" if k % 3 else "de", " ".join(rng.choice(list("abcdefg. "), 60, p=[.3, .2, .1, .1, .1, .05, .05, .05, .05]))) for k in range(40)]
    same(spark, texts, least=4)


def test_slots_shared_by_many_words_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(C, "SLOTS", 64)
    same(spark, [("en", " ".join(f"w{i * i % 97} w{i % 5}" for i in range(600)))], least=3)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 3), st.integers(0, 3), st.integers(1, 9)), min_size=1), st.integers(1, 20))
def test_equal_parts_are_prefix_counts(rows, least):
    rows = [(a, b, c if b else 0, n) for a, b, c, n in rows]
    want = Counter()
    for *suffix, n in rows:
        for length in range(1, 4):
            if all(suffix[:length]):
                want[tuple(suffix[:length])] += n
    table = np.array(rows)
    got = {tuple(table[i, :length].tolist()): n for i, length, n in C.equal_parts(table[:, :3], table[:, 3], least)}
    assert got == {p: n for p, n in want.items() if n >= least}


def test_scores_beyond_64_bits(spark):
    n = 3 * 10**12
    counts = spark.createDataFrame(
        [("en", "", n), ("en", "a", n // 3), ("en", "b", n // 4), ("en", "a b", n // 5)], "lang string, phrase string, n long")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(C, "frequent_phrases", lambda *_: counts)
        [row] = C.collocations(counts).collect()
    assert row.score == 1000 * (n // 5) * n // ((n // 3) * (n // 4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text").collect()]
    got = C.document_collocations(spark, data_dir).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs, 5, 100, 100, 2000))


def test_an_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_pair_hashes_are_short_and_tell_pairs_apart():
    words = C.word_hashes(np.array([b"%d" % k for k in range(1000)], dtype=object))
    hashes = C.pair_hashes(np.repeat(words, 1000), np.tile(words, 1000))
    assert hashes.max() < 1 << 40
    assert len(np.unique(hashes)) > 999_990
