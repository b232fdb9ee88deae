import base64
import hashlib
import os
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.llm import byte_bpe as B


@pytest.fixture(scope="module")
def library():
    ranks = B.Encoder(B.read_vocabulary()).ranks
    return tiktoken.Encoding("own", pat_str=B.PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = ["", " ", "a", "aaaaaaaaa" * 50, "don't  stop\n\n now\t", "été ñandú für", "\U0001f600‍\x00\x1c x\x85y\xa0 ",
       "<|endoftext|>", "1234567890" * 30, "=" * 999, "x" * 20000, "abcabdabe" * 3000]


def test_ids_equal_those_of_the_library(library):
    own = B.Encoder(B.read_vocabulary())
    for text, ids in zip(ODD, own.encode(ODD), strict=True):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode_ordinary(text), text[:40]
        assert own.decode(ids) == text.encode()


OWN = B.Encoder(B.read_vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aeinrst' \n"), st.text("ab", min_size=20)))
def test_any_text(text):
    ranks = OWN.ranks
    [ids] = OWN.encode([text])
    assert OWN.decode(ids) == text.encode()
    want = []
    for piece in OWN.pieces(text):
        parts = [bytes([b]) for b in piece.encode()]
        while piece.encode() not in ranks and len(parts) > 1:
            rank, i = min((ranks.get(parts[i] + parts[i + 1], 1 << 30), i) for i in range(len(parts) - 1))
            if rank == 1 << 30:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        want += [ranks[p] for p in parts] if piece.encode() not in ranks else [ranks[piece.encode()]]
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == want


def test_a_pair_of_lower_rank_that_comes_up_goes_first():
    # Made up for the test: merging "bc" brings up "abc" before the second "bc" is due.
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"bcb", b"bc", b"cb"]
    vocabulary = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens))
    [ids] = B.Encoder(vocabulary).merge([b"abcbcxbcbc"])
    assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [256, 258, ord("x"), 257, ord("c")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, library, folder):
    data_dir = os.path.join(data_root, folder)
    want = []
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode_ordinary(r.text or "")
        want.append((r.doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    got = map(tuple, B.token_digests(spark, data_dir).collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (None, None, None)], "doc_id long, text string, ids string")
    assert sorted(r.n_tokens for r in B.tokenize(spark, docs, "").collect()) == [0, 2]
    assert B.tokenize(spark, docs.limit(0), "").count() == 0
