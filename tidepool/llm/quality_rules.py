"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when one of its measures exceeds a cutoff. Which cutoff is
safe depends on the kind of text, so it is chosen per stratum (by default the language):
one for which the labelled good documents prove, by an exact binomial test, that at most
``max_false_rejection`` of good documents are lost. The tests of all strata,
rules and cutoffs share one error probability (Bonferroni), so with probability
``1 - error`` every chosen cutoff keeps its promise at once. A stratum with too few
labelled documents gets no cutoff, and its documents are judged by the base rule alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.columns import let, split_words, stored
from tidepool.operators.relational import broadcast_if_bounded
from tidepool.sources.tables import load_table

SYMBOLS = "#*$%&|<>"

#: Shares that a rule may reject above, from strict to lenient.
CUTOFFS = {
    "symbol_share": (0.01, 0.02, 0.05, 0.1, 0.2),
    "repeat_share": (0.1, 0.2, 0.3, 0.4),
    "dup_line_share": (0.1, 0.2, 0.3, 0.5),
    "upper_share": (0.1, 0.2, 0.3, 0.5),
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the text."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            let(F.ceil(F.log2(F.size(h) + F.lit(1))).cast("int"), lambda b: _covered(h, b))
        ),
    )


def _covered(hashes: Column, bits: Column) -> Column:
    """Words covered by the three-word windows whose hash is found more than once.

    Each window becomes one long: its hash in the upper bits, its position in the lower
    ``bits``. Sorting brings equal windows side by side, so the work is n log n however often
    a text repeats itself. As the hashes lose some bits, the windows found are compared once
    more by their full hashes.
    """
    packed = F.sort_array(
        F.transform(
            hashes,
            lambda h, i: F.call_function("shiftleft", h, bits).bitwiseOR(i.cast("long")),
        )
    )

    def differs(x: Column, y: Column) -> Column:
        return F.call_function("shiftrightunsigned", x.bitwiseXOR(y), bits)

    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    starts = let(
        packed,
        lambda s: F.filter(
            s, lambda x, k: (differs(x, F.get(s, k + 1)) == 0) | (differs(x, F.get(s, k - 1)) == 0)
        ),
    )
    found = F.sort_array(F.transform(starts, lambda x: let(
        x.bitwiseAND(mask), lambda at: F.struct(F.get(hashes, at.cast("int")).alias("hash"), at.alias("at")))))
    repeated = let(found, lambda s: F.filter(
        s, lambda x, k: F.coalesce(x["hash"] == F.get(s, k + 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == F.get(s, k - 1)["hash"], F.lit(False))))
    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(zero.alias("n"), zero.alias("end")),
        lambda a, s: F.struct(
            (a["n"] + s + 3 - F.greatest(s, a["end"])).alias("n"), (s + 3).alias("end")
        ),
        lambda a: a["n"],
    )


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def measures(text: Column) -> Column:
    """A struct of a text's counts; NULL counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        let(
            split_words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n"),
                F.length(F.array_join(w, "")).cast("long").alias("chars"),
                repeated_words(w).alias("repeated"),
            ),
        ).alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_upper"),
        repeated_lines(text).alias("n_dup_lines"),
        F.size(F.split(text, "\n")).alias("n_lines"),
    )


def measured(docs: DataFrame, keep: Sequence[str], stratum: str = "lang") -> DataFrame:
    """One row per document: its columns ``keep`` as ``row``, its counts and its shares."""
    m = docs.select(
        F.struct(*keep).alias("row"), F.col("doc_id").alias("id"),
        F.col(stratum).cast("string").alias("stratum"), measures(F.col("text")).alias("m"),
    ).select("row", "id", "stratum", "m.*")
    chars, words = F.greatest("words.chars", F.lit(1)), F.greatest("words.n", F.lit(1))
    return m.select(
        "row", "id", "stratum", F.col("words.n").alias("n_words"),
        F.col("words.chars").alias("word_chars"), "n_symbols", "n_dup_lines",
        F.col("words.repeated").alias("n_repeat_words"),
        (F.col("n_symbols") / chars).alias("symbol_share"),
        (F.col("words.repeated") / words).alias("repeat_share"),
        (F.col("n_dup_lines") / F.col("n_lines")).alias("dup_line_share"),
        (F.col("n_upper") / chars).alias("upper_share"),
        ((F.col("words.n") < 50) | (100 * F.col("words.repeated") > 50 * F.col("words.n"))).alias(
            "base_failed"
        ),
    )


def log_binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """Natural logarithm of P(X <= k) for X ~ Binomial(n, p), summed term by term."""
    odds = math.log(p / (1 - p))
    first = n * math.log1p(-p)

    def step(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(a["sum"], term)
        total = top + F.log1p(F.exp(F.least(a["sum"], term) - top))
        return F.struct(term.alias("term"), total.alias("sum"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(
        F.array().cast("array<long>")
    )
    return F.aggregate(
        terms, F.struct(first.alias("term"), first.alias("sum")), step, lambda a: a["sum"]
    )


def certified_cutoffs(
    labelled: DataFrame, max_false_rejection: float = 0.01, error: float = 0.05
) -> DataFrame:
    """The best safe cutoff of every rule: columns ``cut_stratum`` and one per rule.

    ``labelled`` has a stratum, ``good`` and the rules' measures of labelled documents. A
    cutoff is safe if so few good documents exceed it that a true loss of
    ``max_false_rejection`` or more has at most the tests' shared probability. Among the safe
    ones the cutoff that rejects the most bad documents beyond the good ones is chosen, the
    more lenient of equals; a rule that has none, or only such as lose more good documents
    than bad ones, gets NULL.
    """
    tests = [(rule, cut) for rule, cuts in CUTOFFS.items() for cut in cuts]
    counts = stored(
        labelled.groupBy(F.col("stratum").alias("cut_stratum")).agg(
            F.count_if("good").alias("n"),
            *(F.count_if(F.col("good") & (F.col(r) > c)).alias(f"lost_{i}")
              for i, (r, c) in enumerate(tests)),
            *(F.count_if(~F.col("good") & (F.col(r) > c)).alias(f"caught_{i}")
              for i, (r, c) in enumerate(tests)),
        ),
        "quality-holdout",
    )
    level = math.log(error / max(1, len(tests) * counts.count()))

    def choice(i: int, cut: float) -> Column:
        lost, n, gain = F.col(f"lost_{i}"), F.col("n"), F.col(f"caught_{i}") - F.col(f"lost_{i}")
        return F.when(
            (gain > 0) & (lost < max_false_rejection * n),
            F.when(
                log_binomial_cdf(lost, n, max_false_rejection) <= level,
                F.struct(gain.alias("gain"), F.lit(cut).alias("cut")),
            ),
        )

    return counts.select(
        "cut_stratum",
        *(
            F.array_max(F.array(*(choice(i, c) for i, (r, c) in enumerate(tests) if r == rule)))[
                "cut"
            ].alias(f"cut_{rule}")
            for rule in CUTOFFS
        ),
    )


def judge(
    docs: DataFrame, labels: DataFrame, keep: Sequence[str] = ("*",), stratum: str = "lang",
    **limits: float,
) -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    The columns ``keep`` of the input stay apart in ``row``, so none can clash with the counts.
    Documents are matched to ``labels`` (``doc_id``, ``quality`` 1 for good) by id; several
    labels of one id count once, and an id labelled both good and bad counts as bad. NULL and
    empty texts have no words and fail the base rule; a NULL stratum is a stratum of its own;
    repeated rows are judged alike; empty tables give an empty result.
    """
    table = stored(measured(docs, keep, stratum), "quality-measures")
    known = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(F.col("doc_id").alias("known_id"))
        .agg((F.min("quality") == 1).alias("good"))
    )
    holdout = table.where(~F.col("base_failed")).select("id", "stratum", *CUTOFFS)
    cutoffs = certified_cutoffs(holdout.join(known, F.col("id") == F.col("known_id")), **limits)
    rejected = F.lit(False)
    for rule in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(rule) > F.col(f"cut_{rule}"), F.lit(False))
    return table.join(
        broadcast_if_bounded(cutoffs, 10_000),
        table["stratum"].eqNullSafe(cutoffs["cut_stratum"]), "left",
    ).withColumn("kept", ~F.col("base_failed") & ~rejected)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    labels = load_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return judge(docs, labels, keep=["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    labels = load_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return judge(docs, labels).where("kept").select("row.*")
