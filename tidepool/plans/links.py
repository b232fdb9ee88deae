"""Link-file jobs: adjacency lists, edges, reverse link indexes and page ranks.

Input is ``link_lines`` (one row per text line of the link files). See
``tidepool.operators.graph`` for the splitting and rank-sharing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidepool.functions.text import split_literal
from tidepool.operators import graph as G
from tidepool.session import scratch_path
from tidepool.sources.lines import read_text_lines, stage_line_files
from tidepool.sources.tables import load_table

ROUNDS = 10
TOP_K = 10


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.adjacency(load_table(spark, data_dir, "link_lines"))


def _link_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link lines written out as plain text files and read back line by line."""
    lines = load_table(spark, data_dir, "link_lines")
    path = stage_line_files(lines, scratch_path(spark, "link_text"), header=False)
    return read_text_lines(spark, path)


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as its source page and its list of targets, as written."""
    return _adjacency(spark, data_dir)


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line and distinct target, with the line's out-degree."""
    return G.edges(_adjacency(spark, data_dir))


def backlinks_from_lines(lines: DataFrame) -> DataFrame:
    """Reverse index of first targets from any table of link lines (``file, line_no, line``)."""
    pairs = G.first_target_pairs(G.adjacency(lines))
    return G.reverse_links(pairs).orderBy("target")


def backlink_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page named first on some line, the sorted sources naming it first.

    Runs from text files, the form in which link files are delivered.
    """
    return backlinks_from_lines(_link_text_files(spark, data_dir))


def backlink_report_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page named on some line, the sorted sources of every such link."""
    pairs = G.all_target_pairs(_adjacency(spark, data_dir))
    return G.reverse_links(pairs).orderBy("target")


def backlink_target_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pages named as the first target of a line."""
    pairs = G.first_target_pairs(_adjacency(spark, data_dir))
    return pairs.agg(F.count_distinct("target").alias("n_targets"))


def first_backlink_targets(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` smallest first targets with their sorted sources.

    The ``k`` targets are chosen first (a top-k over distinct targets), and only their
    source lists are gathered, instead of building every list and discarding most.
    """
    pairs = G.first_target_pairs(_adjacency(spark, data_dir))
    smallest = pairs.select("target").distinct().orderBy("target").limit(k)
    chosen = pairs.join(F.broadcast(smallest), "target", "left_semi")
    return G.reverse_links(chosen).orderBy("target")


def backlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines naming each page (a page counted once per line), most linked first."""
    counts = G.edges(_adjacency(spark, data_dir)).groupBy(F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return counts.orderBy(F.col("n_lines").desc(), F.col("target"))


def distinct_link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct source pages, the N behind the starting ranks."""
    return _adjacency(spark, data_dir).agg(F.count_distinct("src").alias("n_sources"))


def distinct_link_targets_approx(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated number of distinct target pages (HyperLogLog++, relative error ``rsd``)."""
    pairs = G.all_target_pairs(_adjacency(spark, data_dir))
    return pairs.agg(F.approx_count_distinct("target", rsd).cast("double").alias("n_targets"))


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 1/N for each of the N distinct source pages."""
    return G.initial_ranks(_adjacency(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each line passes to each distinct target in the first round."""
    adj = _adjacency(spark, data_dir)
    lines = G.distinct_targets(adj)
    contrib = G.contributions(lines, G.initial_ranks(adj), keep=("file", "line_no", "src"))
    return contrib.select("file", "line_no", "src", F.col("node").alias("dst"), "share")


def ranks_from_lines(lines: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Page ranks after ``rounds`` rounds from any table of link lines, highest first."""
    return G.pagerank(G.adjacency(lines), rounds).orderBy(*G.rank_order())


def click_depth(
    spark: SparkSession, data_dir: str, start: str = "www.hubportal.test/index", work: str | None = None
) -> DataFrame:
    """The fewest links to follow from the start page to every page; NULL if no path leads there."""
    work = work or scratch_path(spark, "click-depth")
    lines = _adjacency(spark, data_dir)
    # A page without targets links to itself here, which keeps it in the table and changes no depth.
    both = lines.select("src", F.explode(F.array_union(F.array("src"), "targets")).alias("dst")).distinct()
    both.write.parquet(f"{work}/links")
    links = spark.read.schema("src string, dst string").parquet(f"{work}/links")
    pages = links.select(F.col("dst").alias("page")).distinct()
    return pages.join(G.fewest_links(links, start, f"{work}/depths"), "page", "left")


def ranked_pages(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Page ranks after ``rounds`` rounds over link files read as text, highest first."""
    return ranks_from_lines(_link_text_files(spark, data_dir), rounds)


def pagerank_round_trace(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """The rank of every page holding one after each round 0..``rounds``."""
    return G.rank_trace(_adjacency(spark, data_dir), rounds).orderBy(
        "round", *G.rank_order()
    )


def pagerank_small_graph(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """The rank rounds of a small link table, whose ranks can be checked as exact fractions."""
    return G.rank_trace(G.adjacency(load_table(spark, data_dir, "small_link_lines")), rounds)


def account_ranks(spark: SparkSession, data_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Accounts of the feed ranked by who mentions whom, by the rounds used for pages.

    Each account passes its rank on to the distinct accounts it mentions in any post. A
    mention is a row of its own, so an account that mentions very many is no single row.
    """
    posts = load_table(spark, data_dir, "tweets", ["user_name", "user_mention_names"]).where(
        F.col("user_name").isNotNull()
    )
    mentions = posts.select(
        F.col("user_name").alias("src"), F.explode(split_literal("user_mention_names", ",")).alias("dst")
    ).where(F.col("dst") != "").distinct()
    degrees = mentions.groupBy("src").agg(F.count("*").alias("d"))
    lines = mentions.join(degrees, "src").select("src", F.array("dst").alias("targets"), "d")
    accounts = posts.select(F.col("user_name").alias("src"), split_literal("user_mention_names", ",").alias("targets"))
    ranks = G.pagerank(accounts, rounds, lines=lines)
    return ranks.select(F.col("node").alias("account"), "rank").orderBy(F.desc("rank"), "account")


def top_ranked_pages(
    spark: SparkSession, data_dir: str, rounds: int = ROUNDS, k: int = TOP_K
) -> DataFrame:
    """The ``k`` highest-ranked pages after ``rounds`` rounds, numbered from 1."""
    top = G.pagerank(_adjacency(spark, data_dir), rounds).orderBy(*G.rank_order()).limit(k)
    # at most k rows remain, so numbering them in one partition is cheap
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*G.rank_order())))
    return numbered.select(F.col("position").cast("int"), "node", "rank").orderBy("position")


# Expected results in DuckDB SQL. Lines are split on single spaces; src is the first token.

_LINES = """
WITH tok AS (
  SELECT file, line_no, string_split(line, ' ') AS t FROM link_lines
), adj AS (
  SELECT file, line_no, t[1] AS src, t[2:] AS targets FROM tok
)
"""

LINK_ADJACENCY_SQL = _LINES + """
SELECT file, line_no, src, targets, len(targets)::INTEGER AS n_targets FROM adj
"""

_EDGES = _LINES + """, dl AS (
  SELECT file, line_no, src, list_distinct(targets) AS dt FROM adj
), edges AS (
  SELECT file, line_no, src, unnest(dt) AS dst, len(dt)::INTEGER AS out_degree
  FROM dl WHERE len(dt) > 0
)
"""

LINK_EDGES_SQL = _EDGES + "SELECT * FROM edges"

BACKLINK_REPORT_SQL = _LINES + """
SELECT targets[1] AS target, list_sort(list(src)) AS sources
FROM adj WHERE len(targets) > 0 GROUP BY targets[1] ORDER BY target
"""

BACKLINK_REPORT_ALL_TARGETS_SQL = _LINES + """, pairs AS (
  SELECT unnest(targets) AS target, src FROM adj
)
SELECT target, list_sort(list(src)) AS sources FROM pairs GROUP BY target ORDER BY target
"""

BACKLINK_TARGET_COUNT_SQL = _LINES + """
SELECT count(DISTINCT targets[1])::BIGINT AS n_targets FROM adj WHERE len(targets) > 0
"""

FIRST_BACKLINK_TARGETS_SQL = f"SELECT * FROM ({BACKLINK_REPORT_SQL}) ORDER BY target LIMIT {TOP_K}"

BACKLINK_COUNTS_SQL = _EDGES + """
SELECT dst AS target, count(*)::BIGINT AS n_lines FROM edges GROUP BY dst
ORDER BY n_lines DESC, target
"""

DISTINCT_LINK_SOURCES_SQL = _LINES + "SELECT count(DISTINCT src)::BIGINT AS n_sources FROM adj"

INITIAL_RANKS_SQL = _LINES + """
SELECT src AS node, 1.0::DOUBLE / (SELECT count(DISTINCT src) FROM adj) AS rank
FROM adj GROUP BY src
"""

RANK_CONTRIBUTIONS_SQL = _EDGES + """, r0 AS (
  SELECT src AS node, 1.0::DOUBLE / (SELECT count(DISTINCT src) FROM adj) AS rank
  FROM adj GROUP BY src
)
SELECT e.file, e.line_no, e.src, e.dst, r0.rank / e.out_degree AS share
FROM edges e JOIN r0 ON e.src = r0.node
"""


def _rank_rounds_sql(rounds: int, edges: str = _EDGES) -> str:
    """SQL with one CTE per round, ``r0`` .. ``r<rounds>``, each a join and a sum."""
    ctes = [
        "r0 AS (SELECT src AS node, 1.0::DOUBLE / (SELECT count(DISTINCT src) FROM adj) "
        "AS rank FROM adj GROUP BY src)"
    ]
    for r in range(1, rounds + 1):
        ctes.append(
            f"r{r} AS (SELECT e.dst AS node, sum(p.rank / e.out_degree) AS rank "
            f"FROM edges e JOIN r{r - 1} p ON e.src = p.node GROUP BY e.dst)"
        )
    return edges + ", " + ",\n".join(ctes) + "\n"


RANKED_PAGES_SQL = _rank_rounds_sql(ROUNDS) + f"SELECT node, rank FROM r{ROUNDS} ORDER BY rank DESC, node"

PAGERANK_ROUND_TRACE_SQL = _rank_rounds_sql(ROUNDS) + " UNION ALL ".join(
    f"SELECT {r}::INTEGER AS round, node, rank FROM r{r}" for r in range(ROUNDS + 1)
)

PAGERANK_SMALL_GRAPH_SQL = PAGERANK_ROUND_TRACE_SQL.replace("FROM link_lines", "FROM small_link_lines")

_MENTIONS = """
WITH adj AS (
  SELECT DISTINCT user_name AS src FROM tweets WHERE user_name IS NOT NULL
), mentions AS (
  SELECT DISTINCT user_name AS src, unnest(string_split(user_mention_names, ',')) AS dst
  FROM tweets WHERE user_name IS NOT NULL
), edges AS (
  SELECT src, dst, count(*) OVER (PARTITION BY src) AS out_degree FROM mentions WHERE dst <> ''
)
"""

ACCOUNT_RANKS_SQL = _rank_rounds_sql(ROUNDS, _MENTIONS) + (
    f"SELECT node AS account, rank FROM r{ROUNDS} ORDER BY rank DESC, account"
)

TOP_RANKED_PAGES_SQL = _rank_rounds_sql(ROUNDS) + f"""
SELECT row_number() OVER (ORDER BY rank DESC, node)::INTEGER AS position, node, rank
FROM r{ROUNDS} ORDER BY position LIMIT {TOP_K}
"""
