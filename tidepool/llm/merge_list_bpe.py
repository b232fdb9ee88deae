"""BPE encoding and decoding with a vocabulary file that lists its merges.

Such a file (a JSON with ``vocab``, ``merges`` and ``added_tokens``) names its tokens by strings
that write each byte as one printable character. A piece of text is a doubly linked list of
symbols. Every adjacent pair that has a merge waits in a priority queue, lowest rank first and
leftmost among equals. A merge changes its neighbours' pairs, whose old entries stay in the
queue; they're recognised when they come up, and skipped. A piece of n bytes so costs about
n log n steps, however long it is. Pieces don't touch, so many of them share one queue.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidepool.llm.columns import stored
from tidepool.sources.tables import load_table

VOCABULARY = "byte_bpe_50k.json"
#: How byte-level vocabularies split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A queue entry is a rank followed by this many bits for the place in the list.
PLACE_BITS = 32
PLACE = (1 << PLACE_BITS) - 1
#: What a place holds instead of an entry if its pair has no merge, or if it starts no symbol.
NO_MERGE, INSIDE = -1, -2
#: Pieces share a queue until they hold so many bytes.
TOGETHER = 20_000
#: Characters of the encoded pieces that a worker remembers, and the longest piece among them.
REMEMBERED, SHORT = 3_000_000, 64
#: Texts are encoded together until they hold this many characters.
BATCH = 500_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the strings of a byte-level vocabulary.

    Bytes that are printable in Latin-1 stand for themselves; the others follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and added tokens of one file, with the pieces encoded so far.

    Added tokens are found in a text before it is split, as long as they match exactly.
    """

    def __init__(self, content: bytes) -> None:
        file = json.loads(content)
        model, added = file["model"], file["added_tokens"]
        if file["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("the vocabulary changes texts before it splits them")
        ids, byte_of = model["vocab"], byte_characters()
        self.strings = {i: bytes(map(byte_of.__getitem__, token)) for token, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in added}
        self.strings |= {i: token.encode() for token, i in self.added.items()}
        # Ids are below 2 to the power of bits, so two of them make one key.
        self.bits = max(self.strings).bit_length() + 1
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = {ids[a] << self.bits | ids[b]: rank << PLACE_BITS for rank, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]

        # The gap between pieces is no symbol, so it takes part in no merge.
        self.gap = (1 << self.bits) - 1
        self.of_byte = np.full(257, self.gap, "i8")
        for character, b in byte_of.items():
            self.of_byte[b] = ids[character]
        self.firsts = np.full((257, 257), NO_MERGE, "i8")
        for a in range(256):
            for b in range(256):
                key = int(self.of_byte[a]) << self.bits | int(self.of_byte[b])
                self.firsts[a, b] = self.merges.get(key, NO_MERGE)

        self.split = regex.compile(PATTERN).findall
        longest = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")").split
        self.forget()

    def forget(self) -> None:
        """Start anew with the added tokens only, which no other piece can equal."""
        self.known = {token: i.to_bytes(4, "little") for token, i in self.added.items()}
        self.remembered = 0

    def pieces(self, text: str) -> list[str]:
        """The text's pieces in order, added tokens among them."""
        if not any(token in text for token in self.added):
            return self.split(text)
        parts = self.split_added(text)
        return [p for k, part in enumerate(parts) for p in ([part] if k % 2 else self.split(part))]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each piece."""
        ends = np.cumsum([len(piece) + 1 for piece in pieces])
        codes = np.empty(ends[-1] + 2, "i2")
        codes[0] = codes[-1] = 256
        codes[1:-1] = np.frombuffer(b"\0".join(pieces) + b"\0", "u1")
        codes[ends] = 256
        n = len(codes)
        entries = self.firsts[codes[:-1], codes[1:]]
        entries = np.append(np.where(entries >= 0, entries | np.arange(n - 1), NO_MERGE), NO_MERGE)
        queue = np.sort(entries[entries >= 0]).tolist()
        symbols, entry_at = array("q", self.of_byte[codes].tobytes()), array("q", entries.tobytes())
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))
        find, made, bits = self.merges.get, self.made, self.bits

        while queue:
            entry = heappop(queue)
            i = entry & PLACE
            if entry_at[i] != entry:
                continue
            symbols[i] = symbol = made[entry >> PLACE_BITS]
            right = after[i]
            entry_at[right] = INSIDE
            after[i] = right = after[right]
            before[right] = i
            left = before[i]
            if (rank := find(symbols[left] << bits | symbol, NO_MERGE)) >= 0:
                entry_at[left] = rank = rank | left
                heappush(queue, rank)
            else:
                entry_at[left] = NO_MERGE
            if (rank := find(symbol << bits | symbols[right], NO_MERGE)) >= 0:
                entry_at[i] = rank = rank | i
                heappush(queue, rank)
            else:
                entry_at[i] = NO_MERGE

        is_symbol = (np.frombuffer(entry_at, "i8") != INSIDE) & (codes != 256)
        packed = np.frombuffer(symbols, "i8")[is_symbol].astype("<u4").tobytes()
        stops = [0, *(4 * np.cumsum(is_symbol)[ends]).tolist()]
        return [packed[a:b] for a, b in zip(stops, stops[1:])]

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that aren't known yet."""
        waiting, size = [], 0
        for piece in pieces:
            waiting.append(piece)
            size += len(piece)
            if size >= TOGETHER:
                self.known.update(zip(waiting, self.merge([p.encode() for p in waiting])))
                waiting, size = [], 0
        if waiting:
            self.known.update(zip(waiting, self.merge([p.encode() for p in waiting])))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The packed ids of each text, as little-endian unsigned 32-bit integers."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= BATCH:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.remembered > REMEMBERED:
            self.forget()
        split = [self.pieces(text) for text in texts]
        new = set().union(*split).difference(self.known)
        self.learn(new)
        packed = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > SHORT:
                del self.known[piece]
            else:
                self.remembered += len(piece)
        return packed

    def decode(self, ids: bytes) -> str:
        """The text that packed ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        strings = map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(strings).decode(errors="replace")


@lru_cache(maxsize=2)
def vocabulary(content: bytes) -> Vocabulary:
    """The worker's own vocabulary, which keeps what it has learnt from task to task."""
    return Vocabulary(content)


def read_vocabulary(path: str | None = None) -> bytes:
    """A vocabulary file, by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.

    It is read where the job is started and sent along with the functions below (a few MB at
    most), so executors need no copy of it.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode(text: Column, content: bytes) -> Column:
    """Token ids as packed little-endian unsigned 32-bit integers; none for NULL."""

    @pandas_udf("binary")
    def merge_list_encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(vocabulary(content).encode(texts)), dtype=object)

    return merge_list_encode(F.coalesce(text, F.lit("")))


def decode(ids: Column, content: bytes) -> Column:
    """The text that packed token ids stand for; empty for NULL."""

    @pandas_udf("string")
    def merge_list_decode(packed: pd.Series) -> pd.Series:
        return packed.map(vocabulary(content).decode)

    return merge_list_decode(F.coalesce(ids, F.lit(b"")))


def encoded(docs: DataFrame, content: bytes) -> DataFrame:
    """Rows ``doc_id, n_tokens, ids, decoded``, one per document whatever it holds.

    NULL and empty texts have no tokens; repeated rows and ids are encoded each for itself;
    an empty table gives an empty result; other columns of ``docs`` are left out, so none can
    clash. The ids are stored before they're decoded.
    """
    ids = stored(
        docs.select("doc_id", encode(F.col("text"), content).alias("ids")), "merge-list-bpe", batch_rows=500
    )
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        decode(F.col("ids"), content).alias("decoded"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digest of every document's token ids, and the digest of the decoded text."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return encoded(docs, read_vocabulary()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
