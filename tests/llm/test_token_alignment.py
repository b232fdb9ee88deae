import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidepool.llm import token_alignment as T
from tidepool.llm.merge_list_bpe import Vocabulary, byte_characters

MODELS = T.read_models()
FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(os.path.join(FOLDER, T.FIRST))
A.encode_special_tokens = True
B = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, T.SECOND))


def tokens(text):
    """The ids and bytes of both libraries' tokens; none if they change the text."""
    if not text:
        return [], []
    byte_of, whole = byte_characters(), b" " + text.encode()
    e = A.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(e.ids, e.tokens)]
    b = []
    for i in B.encode(text):
        piece = B.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if B.is_byte(i) else piece.replace("▁", " ").encode()))
    return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def groups_of(text):
    """The groups as lists of ids, found byte by byte."""
    a, b = tokens(text)
    sides = []
    for side in (a, b):
        end, ends = 0, {}
        for i, t in side:
            end += len(t)
            ends[end] = i
        sides.append(ends)
    groups, now = [], ([], [])
    for at in range(1, sum(len(t) for _, t in a) + 1):
        for k in (0, 1):
            if at in sides[k]:
                now[k].append(sides[k][at])
        if at in sides[0] and at in sides[1]:
            groups.append(now)
            now = ([], [])
    return groups


def brute_force(docs):
    split = [(i, groups_of(text)) for i, text in docs]
    counts = Counter((a[-1], b[-1]) for _, groups in split for a, b in groups)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, groups in split:
        n = [counts[a[-1], b[-1]] for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
               sum(m == most[b[-1]] for m, (_, b) in zip(n, groups)), sum(n),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_every_token_encodes_to_itself():
    own = Vocabulary(MODELS[0])
    plain = {i: t for i, t in own.strings.items() if i not in own.added.values()}
    for i, ids in zip(plain, own.merge(list(plain.values())), strict=True):
        assert ids == i.to_bytes(4, "little")


def test_odd_texts(spark, monkeypatch):
    texts = [None, "", " ", "a", " a  b ", "New York, new york", "▁a", "é\x00\n\tñ \U0001f600‍", "<|endoftext|> <s>",
             "the " * 700, "the cat " * 300 + "the", "\x1c \x85"]
    docs = [(k if k % 5 else None, t) for k, t in enumerate(texts * 2)]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int")
    got = map(tuple, T.aligned(df, *MODELS).collect())
    assert sorted(got, key=repr) == sorted(brute_force(docs), key=repr)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aeinrst' \n"), st.text("é€ ")), min_size=1, max_size=4))
def test_groups_of_any_texts(texts):
    found = T.align(T.tokenizers(*MODELS), texts)
    for k, text in enumerate(texts):
        groups = groups_of(text)
        assert list(zip(found.a[found.doc == k], found.b[found.doc == k])) == [(a[-1], b[-1]) for a, b in groups]


def test_bitmaps_keep_their_members():
    for n in (0, 1, T.FULL // 2 - 1, T.FULL // 2, T.BLOCK):
        docs = np.sort(np.random.default_rng(n).permutation(T.BLOCK)[:n])
        plane = T.bitmap(docs)
        assert len(plane) <= T.FULL and T.members(plane).tolist() == docs.tolist()
        assert T.bits_of(plane).bit_count() == n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
    got = map(tuple, T.document_alignment(spark, data_dir).collect())
    assert sorted(got, key=repr) == sorted(brute_force(docs), key=repr)


def test_an_empty_table(spark):
    assert T.aligned(spark.createDataFrame([], "doc_id long, text string"), *MODELS).count() == 0
