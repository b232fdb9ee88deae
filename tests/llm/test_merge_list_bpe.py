import hashlib
import json
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidepool.llm import merge_list_bpe as M

PATH = os.path.join(os.environ["TOKENIZER_DIR"], M.VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
OWN = M.Vocabulary(M.read_vocabulary())


def same(texts):
    for text, packed in zip(texts, OWN.encode(texts), strict=True):
        want = LIBRARY.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == want, text[:40]
        assert OWN.decode(packed) == LIBRARY.decode(want, skip_special_tokens=False)


def test_odd_texts():
    same(["", " ", "a", "a" * 5000, "don't  stop\n\n now\t", "été ñandú für", "\U0001f600‍\x00\x1c x\x85y\xa0 ",
          "<|endoftext|>", "a <|endoftext|>  <|endoftext|>\n b<|endoftext", "1234567890" * 300, "abcabdabe" * 3000])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aeinrst' \n"), st.text("ab=", min_size=20)), max_size=4))
def test_any_texts(texts):
    same(texts)


def test_bytes_that_are_no_text_decode_to_replacement_characters():
    [euro] = OWN.encode(["€"])
    [more] = OWN.encode(["x"])
    for cut in [euro[:4], euro[4:], euro[:4] + more, more + euro[4:]]:
        ids = struct.unpack(f"<{len(cut) // 4}I", cut)
        assert OWN.decode(cut) == LIBRARY.decode(list(ids), skip_special_tokens=False)


def test_a_vocabulary_that_changes_texts_is_refused():
    file = json.loads(M.read_vocabulary())
    file["normalizer"] = {"type": "Lowercase"}
    with pytest.raises(ValueError):
        M.Vocabulary(json.dumps(file).encode())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    want = []
    for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = LIBRARY.encode(r.text or "", add_special_tokens=False).ids
        want.append((r.doc_id, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
                     hashlib.sha256((r.text or "").encode()).hexdigest()))
    got = map(tuple, M.token_digests(spark, data_dir).collect())
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (None, None, None)], "doc_id long, text string, ids string")
    assert sorted(r.n_tokens for r in M.encoded(docs, M.read_vocabulary()).collect()) == [0, 2]
    assert M.encoded(docs.limit(0), M.read_vocabulary()).count() == 0
