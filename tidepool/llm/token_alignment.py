"""How the tokens of two tokenizers correspond, over a corpus and in every document.

Both tokenizers cut the same bytes. Where tokens of both end at once, a group of tokens ends and
its last two tokens are linked. An inverted index tells for each linked pair of ids where it
occurs: documents are numbered within blocks, and a pair has one bitmap per block and binary
digit of its number of links in a document. The union of a pair's bitmaps counts its documents;
the bitmaps weighted by their digit count its links. Read the other way round, the same
bitmaps carry the pairs' scores back to the documents, so no link is ever shuffled alone.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import stored
from tidepool.llm.merge_list_bpe import PATTERN, byte_characters
from tidepool.sources.tables import load_table

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: Documents in a block, and the bytes of its full bitmap. One with fewer bytes lists its
#: documents as 16-bit numbers instead.
BLOCK = 2048
FULL = BLOCK // 8

COUNTS = "n_a long, n_b long, n_groups long, n_links long"
INDEX = f"""block long, document struct<doc_id: long, slot: int, {COUNTS.replace(' long', ': long')}, groups_sha256: string>,
posting struct<a: int, b: int, planes: array<binary>, docs: long, links: long>"""


class Tokenizers:
    """Both tokenizers, with the bytes and the printed id of each of their tokens."""

    def __init__(self, first: bytes, second: bytes) -> None:
        byte_of = byte_characters()
        ranks = {bytes(map(byte_of.__getitem__, token)): i
                 for token, i in json.loads(first)["model"]["vocab"].items()}
        # Every token of such a vocabulary encodes to itself, so ranks and merges agree.
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))
        ]
        self.sizes = [np.array(list(map(len, t))) for t in (self.a_bytes, self.b_bytes)]
        # The printed ids within a group and at the end of its tokens of either kind.
        self.printed = [
            b"%d%s" % (i, sign) for tokens, end in ((self.a_bytes, b"|"), (self.b_bytes, b";"))
            for i in range(len(tokens)) for sign in (b",", end)
        ]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids by both, of the text with a space before it; none unless both keep its bytes."""
        none = np.zeros(0, "i8")
        if not text:
            return none, none
        a, b, whole = self.a.encode_ordinary(" " + text), self.b.encode(text), b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != whole or b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return none, none
        return np.array(a, "i8"), np.array(b, "i8")


@lru_cache(maxsize=2)
def tokenizers(first: bytes, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


class Aligned(NamedTuple):
    """Aligned documents: per document its counts and digest, per link its document and ids."""

    counts: np.ndarray
    digests: list[str]
    doc: np.ndarray
    a: np.ndarray
    b: np.ndarray


def align(own: Tokenizers, texts: Sequence[str | None]) -> Aligned:
    """Align many texts at once: laid end to end, their tokens' ends never mix."""
    encoded = [own.encode(text) for text in texts]
    ids = [np.concatenate(side) for side in zip(*encoded)]
    stops = [np.cumsum(list(map(len, side))) for side in zip(*encoded)]
    ends = [np.cumsum(size[i]) for size, i in zip(own.sizes, ids)]
    marks = [np.zeros(ends[0][-1] + 1 if len(ends[0]) else 1, bool) for _ in ends]
    for mark, end in zip(marks, ends):
        mark[end] = True
    # The last tokens of each group, by both tokenizers.
    last = [np.flatnonzero(marks[1][ends[0]]), np.flatnonzero(marks[0][ends[1]])]
    doc = np.searchsorted(stops[0], last[0], side="right")
    links = np.bincount(doc, minlength=len(texts))
    sizes = [np.diff(stop, prepend=0) for stop in stops]

    # Printed group by group, a token of the first kind follows all those of earlier groups, one
    # of the second kind also those of the first kind in its own.
    printed = np.empty(len(ids[0]) + len(ids[1]), "i8")
    closes = [np.zeros(len(i), bool) for i in ids]
    for close, end in zip(closes, last):
        close[end] = True
    group = [np.cumsum(close) - close for close in closes]
    before_a = np.concatenate([[0], last[1] + 1])[group[0]]
    printed[np.arange(len(ids[0])) + before_a] = 2 * ids[0] + closes[0]
    printed[np.arange(len(ids[1])) + last[0][group[1]] + 1] = 2 * (ids[1] + len(own.a_bytes)) + closes[1]
    digests, start = [], 0
    for stop in (stops[0] + stops[1]).tolist():
        text = b"".join(map(own.printed.__getitem__, printed[start:stop].tolist()))[:-1]
        digests.append(hashlib.sha256(text).hexdigest() if text else "")
        start = stop
    return Aligned(np.column_stack([*sizes, links, links]), digests, doc, ids[0][last[0]], ids[1][last[1]])


def bitmap(docs: np.ndarray) -> bytes:
    """Ascending document numbers of a block as a bitmap, or as a list if that is shorter."""
    if 2 * len(docs) < FULL:
        return docs.astype("<u2").tobytes()
    bits = np.zeros(BLOCK, bool)
    bits[docs] = True
    return np.packbits(bits).tobytes()


def members(plane: bytes) -> np.ndarray:
    """The document numbers of a bitmap."""
    if len(plane) < FULL:
        return np.frombuffer(plane, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(plane, "u1")))


def postings(found: Aligned) -> Iterator[tuple[int, int, list[bytes], int, int]]:
    """Rows ``a, b, planes, docs, links`` for every pair of ids linked in a block.

    The plane of place k has the documents whose number of links has the binary digit k.
    """
    pairs, times = np.unique((found.a << 20 | found.b) * BLOCK + found.doc, return_counts=True)
    docs, pairs = pairs % BLOCK, pairs // BLOCK
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    once = np.maximum.reduceat(times, starts) == 1 if len(starts) else starts
    listed = docs.astype("<u2").tobytes()
    for pair, start, stop, single in zip(
        pairs[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(pairs)], once.tolist()
    ):
        if single and 2 * (stop - start) < FULL:
            planes = [listed[2 * start:2 * stop]]
            n_docs = n_links = stop - start
        else:
            here, n = docs[start:stop], times[start:stop]
            planes = [bitmap(here[n >> k & 1 == 1]) for k in range(int(n.max()).bit_length())]
            whole = [bits_of(plane) for plane in planes]
            n_docs = reduce(or_, whole).bit_count()
            n_links = sum(bits.bit_count() << k for k, bits in enumerate(whole))
        yield pair >> 20, pair & (1 << 20) - 1, planes, n_docs, n_links


def bits_of(plane: bytes) -> int:
    """A bitmap as one number, which counts and merges quickly."""
    if len(plane) < FULL:
        bits = np.zeros(BLOCK, bool)
        bits[members(plane)] = True
        plane = np.packbits(bits).tobytes()
    return int.from_bytes(plane)


def index(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """The index, stored: per block rows with a ``document`` each, and rows with a ``posting``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, block = tokenizers(first, second), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch[start:start + BLOCK]
                found = align(own, rows["text"].tolist())
                ids = [None if pd.isna(i) else int(i) for i in rows["doc_id"].astype("Int64")]
                documents = [
                    {"doc_id": i, "slot": slot, "n_a": n[0], "n_b": n[1], "n_groups": n[2], "n_links": n[3],
                     "groups_sha256": digest}
                    for slot, (i, n, digest) in enumerate(zip(ids, found.counts.tolist(), found.digests))
                ]
                yield pd.DataFrame({"block": block, "document": documents, "posting": None})
                pairs = [dict(zip(("a", "b", "planes", "docs", "links"), row)) for row in postings(found)]
                yield pd.DataFrame({"block": block, "document": None, "posting": pairs})
                block += 1

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.mapInPandas(scan, INDEX), "token-alignment", batch_rows=BLOCK)


def pair_counts(indexed: DataFrame) -> DataFrame:
    """Rows ``a, b, docs, links, best``: how many documents and links have each pair of ids.

    ``best`` tells whether no other pair with the same ``b`` has more links.
    """
    counts = stored(
        indexed.where("posting IS NOT NULL").groupBy("posting.a", "posting.b")
        .agg(F.sum("posting.docs").alias("docs"), F.sum("posting.links").alias("links")), "token-pairs",
    )
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return stored(
        counts.join(most, "b").select("a", "b", "docs", "links", (F.col("links") == F.col("most")).alias("best")),
        "token-pairs",
    )


def add_scores(documents: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with ``n_best`` and ``count_sum``, from the pairs found there."""
    best, total = np.zeros(BLOCK, "i8"), np.zeros(BLOCK, "i8")
    for k in range(max(map(len, scored["planes"]), default=0)):
        rows = scored[scored["planes"].map(len) > k]
        docs = [members(planes[k]) for planes in rows["planes"]]
        sizes, at = list(map(len, docs)), np.concatenate(docs)
        np.add.at(total, at, np.repeat(rows["links"].to_numpy() << k, sizes))
        np.add.at(best, at, np.repeat(rows["best"].to_numpy().astype("i8") << k, sizes))
    slots = documents["slot"]
    return documents.assign(n_best=best[slots], count_sum=total[slots])


def aligned(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Per document how its tokens by both tokenizers correspond, and how usual its links are.

    ``n_a`` and ``n_b`` count its tokens, ``n_groups`` the shortest stretches that both tokenizers
    end with a token, and ``n_links`` the pairs of tokens that end together. ``n_best`` is the
    number of links whose pair is the most frequent of its second id in the corpus, ties
    included, and ``count_sum`` adds up how many links in the corpus have the pair of each.
    ``groups_sha256`` is the digest of the groups' ids, written like ``1,2|3;4|5``.

    A text that is NULL or empty, or that a tokenizer doesn't keep byte for byte, has no tokens:
    its counts are 0 and its digest is empty. Repeated rows count each time, an empty table gives
    an empty result, and other columns are left out, so none can clash.
    """
    indexed = index(docs, first, second)
    scored = indexed.where("posting IS NOT NULL").select(
        "block", F.col("posting.a").alias("a"), F.col("posting.b").alias("b"), "posting.planes"
    ).join(pair_counts(indexed), ["a", "b"]).select("block", "planes", "links", "best")
    documents = indexed.where("document IS NOT NULL").select(F.col("block").alias("of_block"), "document.*")
    result = f"doc_id long, {COUNTS}, n_best long, count_sum long, groups_sha256 string"

    def score(documents: pd.DataFrame, scored: pd.DataFrame) -> pd.DataFrame:
        return add_scores(documents, scored)[[c.split()[0] for c in result.split(", ")]]

    return documents.groupBy("of_block").cogroup(scored.groupBy("block")).applyInPandas(score, result)


def read_models(folder: str | None = None) -> tuple[bytes, bytes]:
    """Both vocabulary files of ``folder``, by default ``TOKENIZER_DIR``: a few MB in all."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    contents = []
    for name in (FIRST, SECOND):
        with open(os.path.join(folder, name), "rb") as file:
            contents.append(file.read())
    return contents[0], contents[1]


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens by a byte-level and by a piece vocabulary, aligned."""
    return aligned(load_table(spark, data_dir, "documents", ["doc_id", "text"]), *read_models())
