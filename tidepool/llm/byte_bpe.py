"""Byte-level BPE encoding and decoding with a public vocabulary of merge ranks.

A text is split by the vocabulary's pattern, and in each piece the adjacent pair of lowest
rank is merged until none is left. The pairs wait in a queue with one bucket of positions per
rank, over which a two-level bitmap tells the lowest rank in use in two steps. A merge
leaves old entries of its neighbours in the queue; they're recognised and skipped when their
turn comes. So a piece of n bytes costs about n steps even if it has no break for megabytes.
As pieces don't touch each other, many share one queue, and each rank is looked for once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidepool.llm.columns import stored
from tidepool.sources.tables import load_table

#: How the vocabularies split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: A word of the lower bitmap covers this many bits of a rank.
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
#: Encoded pieces that a worker remembers, and the longest piece among them.
REMEMBERED, SHORT = 500_000, 64
#: Texts are encoded together until they hold this many characters.
TOGETHER = 500_000
#: Stands between pieces; UTF-8 never uses this byte, so no token spans two pieces.
GAP = b"\xff"
#: What the pair at an offset is if it can't be merged, and if the offset starts no token.
NO_PAIR, INSIDE = -1, -2


class RankQueue(dict):
    """Lists of offsets by rank, with a two-level bitmap of the ranks that have one.

    ``queue[rank]`` is a new, empty list if the rank had none.
    """

    def __init__(self) -> None:
        self.words: dict[int, int] = defaultdict(int)
        self.top = 0

    def __missing__(self, rank: int) -> list[int]:
        word = rank >> WORD_BITS
        self.words[word] |= 1 << (rank & WORD_MASK)
        self.top |= 1 << word
        self[rank] = offsets = []
        return offsets

    def pop_lowest(self) -> tuple[int, list[int]]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << WORD_BITS | (bits & -bits).bit_length() - 1
        self.words[word] = bits = bits & bits - 1
        if not bits:
            self.top &= self.top - 1
        return rank, self.pop(rank)


class Encoder:
    """Encodes and decodes texts by one vocabulary, and remembers the pieces it has met."""

    def __init__(self, vocabulary: bytes) -> None:
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], "i4")
        self.of_two = np.full(1 << 16, NO_PAIR, "i4")
        for token, rank in self.ranks.items():
            if len(token) == 2:
                self.of_two[token[0] << 8 | token[1]] = rank

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece. A token is named by the offset of its first byte."""
        data = GAP + GAP.join(pieces) + GAP + GAP
        n, find = len(data), self.ranks.get
        codes = np.frombuffer(data, "u1")
        pairs = np.append(self.of_two[codes[:-1].astype("i4") << 8 | codes[1:]], NO_PAIR).astype("i4")
        ids, pair = array("i", self.of_byte[codes].tobytes()), array("i", pairs.tobytes())
        after, before = array("i", range(1, n + 1)), array("i", range(-1, n - 1))

        queue = RankQueue()
        by_rank = np.argsort(pairs, kind="stable")
        by_rank = by_rank[np.searchsorted(pairs[by_rank], 0):]
        used, starts = np.unique(pairs[by_rank], return_index=True)
        for rank, offsets in zip(used.tolist(), np.split(by_rank, starts[1:])):
            queue[rank].extend(offsets.tolist())

        while queue:
            rank, offsets = queue.pop_lowest()
            offsets.sort()
            waiting = iter(offsets)
            for i in waiting:
                if pair[i] != rank:
                    continue  # merged away, or its right half has grown since
                ids[i] = rank
                middle = after[i]
                pair[middle] = INSIDE
                end = after[i] = after[middle]
                left = before[i]
                before[end] = i
                pair[left] = new = find(data[left:end], NO_PAIR)
                if new >= 0:
                    queue[new].append(left)
                pair[i] = also = find(data[i:after[end]], NO_PAIR)
                if also >= 0:
                    queue[also].append(i)
                if 0 <= new < rank or 0 <= also < rank:
                    # A lower rank has come up and goes first.
                    if rest := list(waiting):
                        queue[rank].extend(rest)

        starts_token = np.frombuffer(pair, "i4") != INSIDE
        gaps = codes == GAP[0]
        packed = np.frombuffer(ids, "i4")[starts_token & ~gaps].astype("<u4").tobytes()
        ends = (4 * np.cumsum(starts_token & ~gaps)[gaps]).tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:-1])]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text. Pieces not met before are merged together."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, split = self.known, [self.pieces(text) for text in texts]
        unmet = []
        for piece in set().union(*split).difference(known):
            code = piece.encode()
            if code in self.ranks:
                known[piece] = self.ranks[code].to_bytes(4, "little")
            else:
                unmet.append((piece, code))
        if unmet:
            known.update(zip([piece for piece, _ in unmet], self.merge([code for _, code in unmet])))
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece, _ in unmet:
            if len(piece) > SHORT:
                del known[piece]
        return packed

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Encoder:
    """The worker's own encoder, which keeps what it has learnt from task to task."""
    return Encoder(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file, by default the multilingual one in the folder ``TOKENIZER_DIR``.

    It is read where the job is started and sent along with the functions below (under
    1 MB), so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids as packed little-endian unsigned 32-bit integers; none for NULL."""

    @pandas_udf("binary")
    def byte_bpe_encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder(vocabulary).encode(texts)), dtype=object)

    return byte_bpe_encode(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The UTF-8 bytes that packed token ids stand for."""

    @pandas_udf("binary")
    def byte_bpe_decode(packed: pd.Series) -> pd.Series:
        return packed.map(encoder(vocabulary).decode)

    return byte_bpe_decode(F.coalesce(ids, F.lit(b"")))


def encoded(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Rows ``doc_id, n_tokens, ids, decoded``, one per document whatever it holds.

    NULL and empty texts have no tokens; repeated rows and ids are encoded each for itself;
    other columns of ``docs`` are left out, so none can clash.
    """
    ids = stored(
        docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids")), "tokens", batch_rows=500
    )
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        decode(F.col("ids"), vocabulary).alias("decoded"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of what they decode to."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encoded(docs, read_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, ready for training: ``doc_id, n_tokens, ids``."""
    return encoded(docs, read_vocabulary()).select("doc_id", "n_tokens", "ids")
