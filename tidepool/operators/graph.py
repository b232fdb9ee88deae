"""Link graphs from text lines ``source target target ...``, and undamped rank sharing.

A line is split on every single space, so doubled or trailing spaces give the empty
page ''. The first token is the line's source and the rest its targets. Pages compare
exactly (case kept).

Rank sharing here is not the textbook PageRank:

* round 0 gives each of the N distinct sources rank 1/N;
* each round, every line whose source holds a rank passes rank/d to each of its d
  distinct targets (a source on two lines passes its full rank through each line);
* a page's new rank is the sum it receives, so a page receiving nothing drops out, and
  a page without targets keeps what it received but passes nothing on;
* no damping and no convergence test: exactly ``rounds`` rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import split_literal, tail_tokens
from tidepool.session import checkpoint_root


def adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``file, line_no, src, targets, n_targets``: one row per line, targets as written."""
    tokens = split_literal(line, " ")
    return (
        lines.select("file", "line_no", tokens.alias("_tokens"))
        .select(
            "file",
            "line_no",
            F.get("_tokens", 0).alias("src"),
            tail_tokens(F.col("_tokens")).alias("targets"),
        )
        .withColumn("n_targets", F.size("targets").cast("int"))
    )


def distinct_targets(adj: DataFrame) -> DataFrame:
    """Lines with at least one target: ``file, line_no, src, targets`` (distinct), ``d``."""
    return (
        adj.select("file", "line_no", "src", F.array_distinct("targets").alias("targets"))
        .withColumn("d", F.size("targets").cast("int"))
        .where(F.col("d") > 0)
    )


def edges(adj: DataFrame) -> DataFrame:
    """``file, line_no, src, dst, out_degree``: one row per line and distinct target."""
    return distinct_targets(adj).select(
        "file", "line_no", "src", F.explode("targets").alias("dst"),
        F.col("d").alias("out_degree"),
    )


def first_target_pairs(adj: DataFrame) -> DataFrame:
    """``target, src`` for the first target of every line that has one."""
    return adj.where(F.col("n_targets") > 0).select(
        F.get("targets", 0).alias("target"), "src"
    )


def all_target_pairs(adj: DataFrame) -> DataFrame:
    """``target, src`` for every target token of every line, repeats kept."""
    return adj.select(F.explode("targets").alias("target"), "src")


def reverse_links(pairs: DataFrame) -> DataFrame:
    """``target, sources``: each target with the sorted list of sources naming it.

    One row per target must hold its whole list, so a heavily linked page makes one
    large row; the flat pairs (see ``edges``) are the form to use when such lists get
    too big for a row.
    """
    return pairs.groupBy("target").agg(F.sort_array(F.collect_list("src")).alias("sources"))


def sources(adj: DataFrame) -> DataFrame:
    """The distinct source pages, ``node``."""
    return adj.select(F.col("src").alias("node")).distinct()


def initial_ranks(adj: DataFrame) -> DataFrame:
    """``node, rank``: 1/N for each of the N distinct sources.

    N is one number computed by a count job and inlined as a literal, which avoids
    joining every row with a one-row table.
    """
    nodes = sources(adj)
    n = nodes.count()
    return nodes.select("node", (F.lit(1.0) / F.lit(float(n))).alias("rank"))


def contributions(lines: DataFrame, ranks: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """What each line passes on: ``node`` (a target) and ``share`` = rank(src) / d.

    ``lines`` is the output of ``distinct_targets``. The inner join drops lines whose
    source holds no rank this round.
    """
    joined = lines.join(ranks.withColumnRenamed("node", "src"), "src", "inner")
    return joined.select(
        *keep, F.explode("targets").alias("node"), (F.col("rank") / F.col("d")).alias("share")
    )


def _sum_shares(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy("node").agg(F.sum("share").alias("rank"))


# A source on more lines than this is spread over SALT_BUCKETS partitions for the joins.
HOT_SOURCE_LINES = 1_000_000
SALT_BUCKETS = 32


def hot_sources(lines: DataFrame, min_lines: int) -> DataFrame:
    """``src``: sources on more than ``min_lines`` lines.

    There are at most (number of lines / ``min_lines``) of them, which bounds the table
    and makes it safe to broadcast.
    """
    counts = lines.groupBy("src").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > min_lines).select("src")


def salted_lines(lines: DataFrame, hot: DataFrame, buckets: int) -> DataFrame:
    """Lines with ``salt``: a hash bucket of the line for hot sources, 0 otherwise."""
    flagged = lines.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), "src", "left")
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*lines.columns), F.lit(buckets)))
    return flagged.select("src", F.coalesce(salt, F.lit(0)).cast("int").alias("salt"),
                          "targets", "d")


def salted_ranks(ranks: DataFrame, hot: DataFrame, buckets: int) -> DataFrame:
    """Ranks with ``salt``; a hot source's rank is repeated once per salt bucket."""
    flagged = ranks.join(
        F.broadcast(hot.select(F.col("src").alias("node"), F.lit(True).alias("_hot"))),
        "node", "left",
    )
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(
        F.array(F.lit(0)))
    return flagged.select(F.col("node").alias("src"), F.explode(salts).alias("salt"), "rank")


def rank_rounds(
    adj: DataFrame, rounds: int = 10, checkpoint_every: int = 1,
    num_partitions: int | None = None, hot_source_lines: int = HOT_SOURCE_LINES,
    salt_buckets: int = SALT_BUCKETS, lines: DataFrame | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(round, ranks)`` for rounds 0..``rounds``.

    The per-line target lists are hash-partitioned by source once and cached, so each
    round shuffles only the rank table (one row per page) to meet them, and the sum by
    target aggregates partially before its shuffle, so heavily linked pages cost one
    partial row per task. A source on more than ``hot_source_lines`` lines would make
    one oversized partition of that cache, so its lines are spread over
    ``salt_buckets`` buckets and its rank row is repeated once per bucket in the join.
    Ranks are checkpointed to the session's checkpoint folder every
    ``checkpoint_every`` rounds, which cuts the plan's lineage and lets a lost executor
    recompute at most that many rounds. ``lines`` takes the place of ``distinct_targets(adj)``
    where a source's targets are spread over several rows.
    """
    spark = adj.sparkSession
    checkpoint_root(spark)
    lines = distinct_targets(adj) if lines is None else lines
    # one pass over the lines gives both the N sources of round 0 and the hot sources
    per_source = (
        adj.groupBy("src")
        .agg(F.sum(F.when(F.size("targets") > 0, 1).otherwise(0)).cast("long").alias("_lines"))
        .checkpoint(eager=True)
    )
    n_sources = per_source.count()
    hot = per_source.where(F.col("_lines") > hot_source_lines).select("src")
    salting = not hot.isEmpty()
    if salting:
        keyed, keys = salted_lines(lines, hot, salt_buckets), ["src", "salt"]
    else:
        keyed, keys = lines.select("src", "targets", "d"), ["src"]
    keyed = (keyed.repartition(num_partitions, *keys) if num_partitions
             else keyed.repartition(*keys)).persist()
    try:
        ranks = per_source.select(
            F.col("src").alias("node"), (F.lit(1.0) / F.lit(float(n_sources))).alias("rank"))
        yield 0, ranks
        for r in range(1, rounds + 1):
            if salting:
                joined = keyed.join(salted_ranks(ranks, hot, salt_buckets), keys)
            else:
                joined = keyed.join(ranks.withColumnRenamed("node", "src"), keys)
            contrib = joined.select(F.explode("targets").alias("node"),
                                    (F.col("rank") / F.col("d")).alias("share"))
            ranks = _sum_shares(contrib)
            if checkpoint_every and (r % checkpoint_every == 0 or r == rounds):
                ranks = ranks.checkpoint(eager=True)
            yield r, ranks
    finally:
        keyed.unpersist()


def pagerank(adj: DataFrame, rounds: int = 10, checkpoint_every: int = 3, **options) -> DataFrame:
    """``node, rank`` after exactly ``rounds`` rounds of undamped rank sharing."""
    final = None
    for _, ranks in rank_rounds(adj, rounds, checkpoint_every, **options):
        final = ranks
    return final


def rank_trace(adj: DataFrame, rounds: int = 10, **salting) -> DataFrame:
    """``round, node, rank`` for every round from 0 to ``rounds``.

    Each round is checkpointed, so the union reads materialised tables instead of
    recomputing earlier rounds.
    """
    parts = [
        ranks.select(F.lit(r).cast("int").alias("round"), "node", "rank")
        for r, ranks in rank_rounds(adj, rounds, checkpoint_every=1, **salting)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_order() -> list[Column]:
    return [F.col("rank").desc(), F.col("node")]


def fewest_links(links: DataFrame, start: str, path: str) -> DataFrame:
    """``page, depth``: the fewest links from ``start`` to every page that it reaches.

    ``links`` has the columns ``src`` and ``dst``. Each round follows the links of the pages found
    in the round before and stores the new ones under ``path``, until there are none. So every
    page's links are followed once, and a lost executor repeats one round at most.
    """
    spark, schema, depth = links.sparkSession, "page string, depth int", 0
    found = links.where((F.col("src") == start) | (F.col("dst") == start)).limit(1).select(
        F.lit(start).alias("page"), F.lit(0).alias("depth"))
    while True:
        found.write.parquet(f"{path}/depth-{depth}")
        newest = spark.read.schema(schema).parquet(f"{path}/depth-{depth}")
        if newest.isEmpty():
            return reached if depth else newest
        reached = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        depth += 1
        found = (
            links.join(newest, F.col("src") == F.col("page"), "left_semi").select(F.col("dst").alias("page")).distinct()
            .join(reached.select("page"), "page", "left_anti").withColumn("depth", F.lit(depth))
        )
