"""Finding benchmark passages in training documents through a positional inverted index.

The index stores one posting (document, term, position) for every occurrence of a term that
a benchmark item uses; other terms can't take part in a match. A phrase is found from its
rarest term: that term's postings give the few places where the phrase could start, the
second rarest term's postings, shifted by their distance, confirm nearly all of them, and
only then are the remaining terms looked up. Frequent terms are thus never joined with each
other, and postings are spread over tasks by document and position, not by term.

A passage with words changed or inserted has no such phrase. It is found, from the same
postings, where enough of its rarest terms stand close together.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.columns import document_key, stored, without
from tidepool.operators.relational import broadcast_if_bounded
from tidepool.sources.tables import load_table

#: Posted once per document, behind its last word: its position is the document's length.
END = ""


def terms(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and all non-ASCII characters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_terms(items: DataFrame) -> DataFrame:
    """Rows ``item, item_id, n, q, term``: every word of every item with its position."""
    return items.select(
        F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("string"),
        terms(F.col("text")).alias("words"),
    ).distinct().select(
        "item", "item_id", F.size("words").alias("n"), F.posexplode("words").alias("q", "term")
    )


def postings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The index: rows ``doc, term, pos`` for the terms in ``wanted`` and for ``END``."""
    return docs.select(
        document_key().alias("doc"),
        F.posexplode(F.concat(terms(F.col("text")), F.array(F.lit(END)))).alias("pos", "term"),
    ).join(broadcast_if_bounded(wanted), "term", "left_semi")


def search_plan(words: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """One row per phrase: where it starts in its item and its two rarest terms.

    A phrase is ``length`` consecutive words of an item, or a shorter item whole. A phrase
    with a term that no document has is left out.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("df"))
    ahead = Window.partitionBy("item").orderBy("q").rowsBetween(0, length - 1)
    return (
        words.join(counts, "term", "left")
        .select(
            "item", F.col("q").alias("s"), F.least("n", F.lit(length)).alias("length"), "n",
            F.sort_array(
                F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "q", "term")).over(ahead)
            ).alias("by_rarity"),
        )
        .where((F.col("s") + F.col("length") <= F.col("n")) & (F.col("by_rarity")[0]["df"] > 0))
        .select(
            "item", "s", "length", F.col("by_rarity")[0].alias("first"),
            F.coalesce(F.get("by_rarity", F.lit(1)), F.col("by_rarity")[0]).alias("second"),
        )
    )


def phrase_matches(index: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """Every stretch of a document that consists of phrases of one item.

    Rows ``doc, item, lo, hi``: words ``lo`` to ``hi - 1`` of the document equal consecutive
    words of the item, at least ``length`` of them (or the whole of a shorter item).
    """
    plan = stored(search_plan(words, index, length), "decontamination-plan")
    starts = index.join(
        broadcast_if_bounded(plan), F.col("term") == F.col("first.term")
    ).select(
        "doc", "item", "s", "length", (F.col("pos") - F.col("first.q")).alias("shift"),
        F.col("second.term").alias("term"),
        (F.col("pos") - F.col("first.q") + F.col("second.q")).alias("pos"),
    ).where(F.col("shift") + F.col("s") >= 0)
    seconds = index.join(
        broadcast_if_bounded(plan.select(F.col("second.term").alias("term")).distinct()),
        "term", "left_semi",
    )
    likely = stored(
        starts.join(seconds, ["doc", "pos", "term"], "left_semi").select(
            "doc", "item", "shift", "length",
            F.explode(F.sequence("s", F.col("s") + F.col("length") - 1)).alias("q"),
        ).distinct(),
        "decontamination-likely",
    )
    expected = likely.join(
        broadcast_if_bounded(words.select("item", "q", "term")), ["item", "q"]
    ).withColumn("pos", F.col("shift") + F.col("q"))
    there = index.join(
        broadcast_if_bounded(likely.select("doc").distinct(), 100_000), "doc", "left_semi"
    )
    found = expected.join(there, ["doc", "pos", "term"], "left_semi")
    along = Window.partitionBy("doc", "item", "shift").orderBy("q")
    return (
        found.withColumn("run", F.col("q") - F.row_number().over(along))
        .groupBy("doc", "item", "shift", "run", "length")
        .agg(F.min("pos").alias("lo"), (F.max("pos") + 1).alias("hi"))
        .where(F.col("hi") - F.col("lo") >= F.col("length"))
        .select("doc", "item", "lo", "hi")
    )


def passage_terms(words: DataFrame, index: DataFrame, length: int, rarest: int) -> DataFrame:
    """Rows ``item, s, term``: the ``rarest`` terms of every passage that documents have.

    Passages have ``2 * length`` words and start every ``length`` words of an item; the last one,
    or the only one of a short item, may have fewer. Terms of the same order of magnitude are
    equally rare: a word that one of two copies has changed would else seem the rarer one.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("df"))
    block = F.floor(F.col("q") / length) * length
    by_rarity = Window.partitionBy("item", "s").orderBy(
        F.floor(F.log10("df")), F.xxhash64("term"), "term"
    )
    return (
        words.select("item", "n", "term", F.explode(F.array(block, block - length)).alias("s"))
        .where((F.col("s") == 0) | (F.col("s") > 0) & (F.col("s") + length < F.col("n")))
        .distinct().join(counts, "term")
        .withColumn("rank", F.row_number().over(by_rarity))
        .where(F.col("rank") <= rarest).select("item", "s", "term")
    )


def proximity_matches(
    index: DataFrame, words: DataFrame, length: int, rarest: int, enough: int
) -> DataFrame:
    """Every stretch of a document that holds enough of the rarest terms of an item's passage.

    Rows ``doc, item, lo, hi``: the words ``lo`` to ``hi - 1`` of the document. A stretch has at
    most ``3 * length`` words and ``enough`` different terms; overlapping ones are joined.
    """
    plan = stored(passage_terms(words, index, length, rarest), "decontamination-passages")
    ahead = Window.partitionBy("doc", "item", "s").orderBy("pos").rangeBetween(0, 3 * length - 1)
    found = (
        index.join(broadcast_if_bounded(plan), "term")
        .select(
            "doc", "item", F.col("pos").alias("lo"), (F.max("pos").over(ahead) + 1).alias("hi"),
            F.size(F.collect_set("term").over(ahead)).alias("n_terms"),
        )
        .where(F.col("n_terms") >= enough)
    )
    along = Window.partitionBy("doc", "item").orderBy("lo", "hi")
    before = F.max("hi").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (
        found.withColumn("new", F.coalesce(F.col("lo") >= before, F.lit(True)).cast("int"))
        .withColumn("stretch", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc", "item", "stretch").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        .drop("stretch")
    )


def indexed(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words of the items, and the index of the documents for them."""
    words = stored(item_terms(items), "decontamination-items")
    end = docs.sparkSession.createDataFrame([(END,)], "term string")
    wanted = words.select("term").distinct().union(end)
    return words, stored(postings(docs, wanted), "decontamination-index")


def close_passages(
    docs: DataFrame, items: DataFrame, length: int = 13, rarest: int = 8, enough: int = 5
) -> DataFrame:
    """Stretches of documents that resemble a benchmark passage, word for word or changed.

    Columns ``doc`` (id and text hash), ``item_id``, ``lo`` and ``hi`` (the stretch is the words
    ``lo`` to ``hi - 1``). ``enough`` of a passage's ``rarest`` terms must lie within
    ``3 * length`` words, in any order. Passages with fewer different terms than ``enough`` say
    too little when taken apart; ``contamination`` finds them word for word.
    """
    return close_stretches(*indexed(docs, items), length, rarest, enough)


def close_stretches(
    words: DataFrame, index: DataFrame, length: int = 13, rarest: int = 8, enough: int = 5
) -> DataFrame:
    """``close_passages`` of documents that are indexed already."""
    return proximity_matches(index, words, length, rarest, enough).join(
        broadcast_if_bounded(words.select("item", "item_id").distinct()), "item"
    ).select("doc", "item_id", "lo", "hi")


def contamination(
    docs: DataFrame, items: DataFrame, length: int = 13, min_percent: int = 5
) -> DataFrame:
    """Per document: its words, those inside benchmark phrases, and the items they come from.

    Columns ``doc`` (id and text hash), ``n_words``, ``n_hit``, ``item_ids`` (sorted as
    strings) and ``contaminated``: at least ``min_percent`` % of the words, and one at least, are
    hit. NULL and empty texts have no words and aren't contaminated; an item without words
    matches nothing; an item with a NULL id makes hits but isn't listed. Repeated rows are
    judged alike and all returned; empty tables give an empty or clean result.
    """
    return exact_overlap(*indexed(docs, items), length, min_percent)


def exact_overlap(
    words: DataFrame, index: DataFrame, length: int = 13, min_percent: int = 5
) -> DataFrame:
    """``contamination`` of documents that are indexed already."""
    before = Window.partitionBy("doc").orderBy("lo", "hi", "item").rowsBetween(
        Window.unboundedPreceding, -1
    )
    hits = (
        phrase_matches(index, words, length)
        .withColumn("seen", F.greatest("lo", F.coalesce(F.max("hi").over(before), F.lit(0))))
        .join(broadcast_if_bounded(words.select("item", "item_id").distinct()), "item")
        .groupBy("doc")
        .agg(
            F.sum(F.greatest(F.col("hi") - F.col("seen"), F.lit(0))).alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (
        index.where(F.col("term") == END)
        .select("doc", F.col("pos").cast("long").alias("n_words"))
        .join(hits, "doc", "left")
        .select(
            "doc", "n_words", n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from the benchmark, and from which items.

    ``close_items`` lists the items that have a passage in the document word for word or changed;
    they don't count as hits.
    """
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    items = load_table(spark, data_dir, "benchmark", ["item_id", "text"])
    words, index = indexed(docs, items)
    close = close_stretches(words, index).groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("close_items")
    )
    return exact_overlap(words, index).join(close, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        F.coalesce("close_items", F.array().cast("array<string>")).alias("close_items"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that aren't contaminated, with the columns they came with."""
    items = load_table(spark, data_dir, "benchmark", ["item_id", "text"])
    found = stored(contamination(docs.select("doc_id", "text"), items), "decontamination-found")
    return without(docs, found.where("contaminated"))
