"""Phrases whose words occur together far more often than by chance.

How often a phrase occurs is the number of word suffixes that begin with it. The suffixes are
routed by their leading words and sorted there by a multikey quicksort: pointers are split
three ways on one word, and those with an equal word are split again on the next. The size of
an equal part is the count of a phrase, so a part that is too small is given up at once, with
all longer phrases in it.

Most suffixes never get that far. First the words are counted, then the pairs of frequent
words, by their hashes alone. A suffix is cut where two words follow that form no frequent
pair, and only those left with two words or more are routed. Equal suffixes are combined before
they leave a task, so a passage that fills a third of the corpus costs a row or so per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import stored
from tidepool.operators.windows import top_per_group
from tidepool.sources.tables import load_table

PHRASES = "lang string, phrase binary, n long"

#: No text has this byte; it stands between pieces.
BREAK = b"\xff"
ENDS_PIECE = b".,;:!?\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
FOLD = bytes.maketrans(CAPITALS + ENDS_PIECE, CAPITALS.lower() + BREAK * len(ENDS_PIECE))

#: So many bytes of text are counted together, up to the end of a piece.
TOGETHER = 8_000_000
#: Slots that tell which words or pairs are frequent: 8 MB of bits, whatever the corpus holds.
#: Two that share a slot may keep a suffix longer than need be, but never change a count.
SLOTS = 1 << 26
#: So many bits tell pairs apart while they are counted. Nearly every pair occurs in few places, so
#: what is sent between tasks is mostly these numbers. Pairs that share one never change a count.
PAIR_BITS = 40
#: A group of suffixes is sorted for every so many words of the corpus.
GROUP_WORDS = 1_000_000


def parts(data: bytes, size: int = TOGETHER) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes that end where a piece ends."""
    start = 0
    while start < len(data):
        end = data.find(BREAK, start + size)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


def language_parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for data in parts(BREAK.join(texts).translate(FOLD)):
                yield lang, data


def split_words(data: bytes, after: int = 1) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words, a number for each and the word of each number; 0 is ``BREAK``, also at the ends."""
    words = [BREAK, *data.replace(BREAK, b" " + BREAK + b" ").split(), *[BREAK] * after]
    return words, *pd.factorize(np.array(words, dtype=object))


def word_hashes(words: np.ndarray) -> np.ndarray:
    """What ``xxhash64`` gives for the words in SQL, as unsigned numbers."""
    return np.array([xxhash.xxh64_intdigest(word, seed=42) for word in words], np.uint64)


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ second >> np.uint64(7)) & np.uint64((1 << PAIR_BITS) - 1)


def has_slot(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (hashes & np.uint64(len(bits) * 64 - 1)).astype("i8")
    return (bits[slots >> 6] >> (slots & 63) & 1).astype(bool)


def filled_slots(hashes: DataFrame) -> np.ndarray:
    """The slots of all numbers in the column ``hash``, as bits."""
    filled = (
        hashes.select(F.col("hash").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bits = np.zeros(SLOTS >> 6, "i8")
    bits[filled["at"]] = filled["bits"]
    return bits


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows ``lang, phrase, n`` for every word; the empty phrase counts all words."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in language_parts(batches):
            _, codes, distinct = split_words(data)
            n = np.bincount(codes)
            n[0] = n[1:].sum()
            yield pd.DataFrame({"lang": lang, "phrase": [b"", *distinct[1:]], "n": n})

    return docs.mapInPandas(scan, PHRASES).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Rows ``hash, n``: how often each pair of words occurs, both of which have a slot in ``words``.

    Pairs of all languages and pairs with equal hashes are counted together.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, data in language_parts(batches):
            _, codes, distinct = split_words(data)
            hashes = word_hashes(distinct)
            frequent = has_slot(words, hashes) & (np.arange(len(distinct)) > 0)
            at = np.flatnonzero(frequent[codes[:-1]] & frequent[codes[1:]])
            pairs, n = np.unique(pair_hashes(hashes[codes[at]], hashes[codes[at + 1]]), return_counts=True)
            yield pd.DataFrame({"hash": pairs.view("i8"), "n": n})

    return docs.mapInPandas(scan, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def combined_suffixes(data: bytes, longest: int, pairs: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The distinct suffixes of 2 to ``longest`` words, and how often each occurs.

    A suffix ends before the first pair of words that has no slot in ``pairs``.
    """
    words, codes, distinct = split_words(data, longest)
    hashes = word_hashes(distinct)
    joined = (codes[:-1] > 0) & (codes[1:] > 0)
    at = np.flatnonzero(joined)
    joined[at] = has_slot(pairs, pair_hashes(hashes[codes[at]], hashes[codes[at + 1]]))

    starts = np.flatnonzero(joined)
    length, grows = np.full(len(starts), 2), np.ones(len(starts), bool)
    for k in range(1, longest - 1):
        grows &= joined[starts + k]
        length += grows
    group = np.zeros(len(starts), "i8")
    for k in range(longest):
        word = np.where(length > k, codes[starts + k], 0)
        _, first, group, n = np.unique(
            group * len(distinct) + word, return_index=True, return_inverse=True, return_counts=True)
    spans = zip(starts[first].tolist(), (starts + length)[first].tolist())
    return [b" ".join(words[a:b]) for a, b in spans], n


def suffixes(docs: DataFrame, longest: int, pairs: np.ndarray) -> DataFrame:
    """Rows ``lang, phrase, n``: suffixes combined in each task, not yet across tasks."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, data in language_parts(batches):
            phrases, n = combined_suffixes(data, longest, pairs)
            yield pd.DataFrame({"lang": lang, "phrase": phrases, "n": n})

    return docs.mapInPandas(scan, PHRASES)


def equal_parts(
    suffixes: np.ndarray, counts: np.ndarray, least: int
) -> Iterator[tuple[int, int, int]]:
    """Every prefix that occurs ``least`` times: a suffix that has it, its length and its count.

    ``suffixes`` has a row for each suffix and a column for each word, as numbers above 0; 0
    follows the last word. ``counts`` tells how often each suffix occurs.
    """
    waiting = [(np.arange(len(suffixes)), 0)]
    while waiting:
        pointers, depth = waiting.pop()
        if counts[pointers].sum() < least:
            continue
        words = suffixes[pointers, depth]
        pivot = words[len(words) // 2]
        waiting += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        equal = pointers[words == pivot]
        total = int(counts[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < suffixes.shape[1]:
                waiting.append((equal, depth + 1))


def phrase_counts(routed: DataFrame, longest: int, least: int, groups: int) -> DataFrame:
    """Counts of the phrases of 2 to ``longest`` words, from suffixes of that length.

    All suffixes with the same first two words are sorted in one group.
    """

    def count(group: pd.DataFrame) -> pd.DataFrame:
        split = [phrase.split(b" ") for phrase in group["phrase"]]
        flat = np.array([w for s in split for w in (*s, *[b""] * (longest - len(s)))], dtype=object)
        codes, distinct = pd.factorize(flat, sort=True)
        # The empty word sorts first, but is absent if every suffix has full length.
        codes = codes.reshape(-1, longest) + (distinct[0] != b"")
        langs, names = pd.factorize(group["lang"])
        found = [
            (names[langs[i]], b" ".join(split[i][:length - 1]), n)
            for i, length, n in equal_parts(np.column_stack([langs + 1, codes]), group["n"].to_numpy(), least)
            if length > 2
        ]
        return pd.DataFrame(found, columns=["lang", "phrase", "n"])

    lead = F.slice(F.split(F.col("phrase").cast("string"), " "), 1, 2)
    return routed.groupBy(F.pmod(F.xxhash64("lang", lead), F.lit(groups)).alias("group")).applyInPandas(
        lambda group: count(group), PHRASES)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Rows ``lang, phrase, n`` for all phrases of up to ``longest`` words that occur ``least`` times.

    The empty phrase stands for all words of the language.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    frequent = F.col("n") >= least
    words = stored(word_counts(texts).where(frequent), "phrases", batch_rows=2000)
    slots = filled_slots(words.where("phrase <> x''").select(F.xxhash64("phrase").alias("hash")))
    pairs = stored(pair_counts(texts, slots).where(frequent), "phrase-pairs", batch_rows=2000)
    total = words.where("phrase = x''").agg(F.sum("n")).first()[0] or 0
    found = phrase_counts(suffixes(texts, longest, filled_slots(pairs)), longest, least, 1 + total // GROUP_WORDS)
    return words.union(stored(found, "phrases", batch_rows=2000)).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, covered: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    A phrase has 2 to ``longest`` words within a piece of text, which punctuation and line
    ends separate, and occurs ``a >= least`` times. Cut in two, its parts occur ``l`` and ``r``
    times among ``n`` words, which gives the score ``1000 * a * n / (l * r)``, rounded down. The
    lowest-scoring cut counts, the leftmost among equals. A phrase is left out if a longer one
    holds it and has at least ``covered`` percent of its occurrences.

    A language that is NULL counts as ``und``. NULL and empty texts have no words; repeated rows
    count each time; an empty table gives an empty result; other columns are ignored.
    """
    counts = stored(frequent_phrases(docs, longest, least), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def joined(first: Column | int, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    # A phrase that is covered by a longer one is also covered by one with just one word more.
    size = F.size("words")
    longer = phrases.where(size > 2).select(
        "lang", F.explode(F.array(joined(1, size - 1), joined(2, size - 1))).alias("phrase"), "a"
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    def count_of(part: str, name: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    cuts = (
        kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .select("lang", "phrase", "a", "k", joined(1, F.col("k")).alias("first"),
                joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
        .join(count_of("first", "l"), ["lang", "first"])
        .join(count_of("rest", "r"), ["lang", "rest"])
        .join(counts.where("phrase = ''").select("lang", "n"), "lang")
        .withColumns({"above": 1000 * exact["a"] * exact["n"], "below": exact["l"] * exact["r"]})
        .withColumn("score", F.expr("above div below"))
    )
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_per_group(lowest.select("lang", "phrase", "cut.*"), ["lang"], order, top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations in the documents of each language."""
    return collocations(load_table(spark, data_dir, "documents", ["lang", "text"]))
