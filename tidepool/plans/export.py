"""Loading the tweet feed's CSV export into a typed table, in batch and as a stream.

The export is held as text lines. Every line is one record parsed alone (a quoted
newline therefore breaks a record), fields bind by position to the declared 16-column
schema, blanks before a field are ignored, blank lines and header lines are not
records, and dates are ``yyyy-MM-dd HH:mm:ss`` in UTC. A record is malformed unless it
has exactly 16 fields, every integer field holds a 64-bit integer and the date is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType, StringType, StructField, StructType, TimestampType,
)

from tidepool.functions.text import split_literal
from tidepool.plans.tweets import TREND_THRESHOLD, WINDOW_SIZE, WINDOW_SLIDE, explode_tags
from tidepool.operators.windows import window_counts
from tidepool.session import scratch_path
from tidepool.sources.csv import CORRUPT, csv_options, parse_csv_lines, read_csv_files
from tidepool.sources.lines import is_blank, stage_line_files, with_headers
from tidepool.sources.tables import load_table
from tidepool.streaming.files import file_stream, run_with_arrivals

# The export's declared columns, in file order.
FEED_SCHEMA = StructType([
    StructField("ID", LongType()),
    StructField("lang", StringType()),
    StructField("Date", TimestampType()),
    StructField("Source", StringType()),
    StructField("len", LongType()),
    StructField("Orig_Tweet", StringType()),
    StructField("Tweet", StringType()),
    StructField("Likes", LongType()),
    StructField("RTs", LongType()),
    StructField("Hashtags", StringType()),
    StructField("UserMentionNames", StringType()),
    StructField("UserMentionID", StringType()),
    StructField("Name", StringType()),
    StructField("Place", StringType()),
    StructField("Followers", LongType()),
    StructField("Friends", LongType()),
])


def export_records(lines: DataFrame) -> DataFrame:
    """The lines that are records: not blank and not equal to their file's header."""
    return with_headers(lines).where((F.col("line") != F.col("header")) & ~is_blank("line"))


def parse_export_lines(lines: DataFrame, drop_malformed: bool) -> DataFrame:
    """Parse export lines in place (no files), strictly or leniently."""
    return parse_csv_lines(export_records(lines), FEED_SCHEMA, drop_malformed)


def ingest_export(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Stage the export as CSV files, read them strictly, and store the rows as Parquet.

    Malformed records are removed while all 16 columns are parsed, and the kept rows are
    written to Parquet; later jobs read that table, so which rows survive never depends
    on the columns a later query selects.
    """
    staged = stage_line_files(lines, f"{work}/staged")
    # every column is written, so the write itself parses them all
    rows = read_csv_files(spark, staged, FEED_SCHEMA, drop_malformed=True, materialize=False)
    rows.write.mode("overwrite").parquet(f"{work}/typed")
    return spark.read.parquet(f"{work}/typed")


def tweet_csv_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The export loaded with its declared schema, malformed records dropped."""
    lines = load_table(spark, data_dir, "tweet_export_lines")
    return ingest_export(spark, lines, work or scratch_path(spark, "export_ingest"))


def tweet_csv_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export loaded with its declared schema, bad values NULL and every record kept."""
    lines = load_table(spark, data_dir, "tweet_export_lines")
    return parse_export_lines(lines, drop_malformed=False)


def feed_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The feed and its CSV export as one archive of distinct records, in a folder per UTC day.

    Only records that the archive at ``path`` lacks are added, so loading the same input
    again changes nothing, and a load that was stopped half-way can be repeated.
    """
    path = path or scratch_path(spark, "feed_archive")
    feed = load_table(spark, data_dir, "tweets")
    records = feed.union(tweet_csv_ingest(spark, data_dir))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    # An empty load makes the folder, so that the first load is like any other.
    dated = feed.withColumn("day", day)
    dated.limit(0).write.mode("append").partitionBy("day").parquet(path)
    archive = spark.read.schema(dated.schema).parquet(path).select(*feed.columns)
    missing = records.subtract(archive).withColumn("day", day)
    missing.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return spark.read.schema(dated.schema).parquet(path).select(*feed.columns)


def trending_tags_from_export(
    spark: SparkSession, data_dir: str, work: str | None = None,
    more_than: int = TREND_THRESHOLD,
) -> DataFrame:
    """Trending tags computed end to end from the CSV export."""
    rows = tweet_csv_ingest(spark, data_dir, work).select("ID", "Date", "Hashtags")
    tags = explode_tags(rows, tags="Hashtags", id_col="ID", ts="Date")
    counts = window_counts(tags, "created_at", "tag", WINDOW_SIZE, WINDOW_SLIDE, more_than)
    return counts.orderBy("window_start", "n", "tag")


def latest_records(lines: DataFrame) -> DataFrame:
    """Of each post in a feed's exports the well-formed record exported last.

    File names sort by time; within a file a later line is newer. Records without an id are
    left out.
    """
    records = parse_csv_lines(export_records(lines), FEED_SCHEMA, True, keep=("file", "line_no")).where("ID IS NOT NULL")
    fields = F.struct("Date", "Hashtags", "Name", "Likes")
    newest = records.groupBy("ID").agg(F.max_by(fields, F.struct("file", "line_no")).alias("post"))
    return newest.select("ID", "post.*")


def trend_report(spark: SparkSession, data_dir: str, more_than: int = TREND_THRESHOLD) -> DataFrame:
    """Trending tags of a feed's daily exports, with the accounts using them and the top post.

    Uses are summed per account first, so a tag in a third of all posts is spread over its
    accounts, and no distinct account is sent twice.
    """
    posts = latest_records(load_table(spark, data_dir, "daily_export_lines")).where("Date IS NOT NULL AND Hashtags IS NOT NULL")
    # With its bits flipped, a smaller id is a greater number.
    top = F.struct("Likes", F.bitwise_not("ID").alias("flipped"))
    per_account = (
        posts.select("Date", "Name", top.alias("top"), F.explode(split_literal("Hashtags", ",")).alias("tag"))
        .groupBy(F.window("Date", WINDOW_SIZE, WINDOW_SLIDE).alias("window"), "tag", "Name")
        .agg(F.count("*").alias("n"), F.max("top").alias("top"))
    )
    trends = per_account.groupBy("window", "tag").agg(
        F.sum("n").alias("n"), F.count("Name").alias("accounts"), F.max("top").alias("top"))
    return trends.where(F.col("n") > more_than).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "tag", "n", "accounts",
        F.bitwise_not("top.flipped").alias("top_post"), F.col("top.Likes").alias("top_likes"),
    )


def tweet_stream_ingest(
    spark: SparkSession, data_dir: str, work: str | None = None, waves: int = 2,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Ingest export files as they arrive into a Parquet table, exactly once.

    The export files are staged into a watched folder in ``waves`` groups; after each
    group arrives the stream is (re)started from its checkpoint and appends the kept
    records of the new files to the output table. The file sink's commit log makes
    every record land once even when a run is stopped and restarted.
    """
    work = work or scratch_path(spark, "export_stream")
    lines = load_table(spark, data_dir, "tweet_export_lines")
    wave_of = F.pmod(F.xxhash64("file"), F.lit(waves))

    def arrival(w: int):
        return lambda: stage_line_files(lines.where(wave_of == w), f"{work}/watched/wave={w}")

    schema = StructType(list(FEED_SCHEMA.fields) + [StructField(CORRUPT, StringType())])

    def writer():
        stream = file_stream(spark, f"{work}/watched", "csv", schema, files_per_trigger,
                             **csv_options(header="true"))
        kept = stream.where(F.col(CORRUPT).isNull()).select(*FEED_SCHEMA.fieldNames())
        return (kept.writeStream.format("parquet").outputMode("append")
                .option("path", f"{work}/table")
                .option("checkpointLocation", f"{work}/checkpoint"))

    run_with_arrivals([arrival(w) for w in range(waves)], writer)
    return spark.read.parquet(f"{work}/table")


# Expected results in DuckDB SQL. A field is a quoted string (doubled quotes inside, any
# text after the closing quote kept), a quote left open to the end of the line, or a run
# of non-commas; blanks before a field are skipped.
_LONG_FIELDS = ["ID", "len", "Likes", "RTs", "Followers", "Friends"]

_EXPORT_FIELDS = r"""
WITH headers AS (
  SELECT file, arg_min(line, line_no) AS header FROM tweet_export_lines GROUP BY file
), records AS (
  SELECT x.line FROM tweet_export_lines x JOIN headers h ON x.file = h.file
  WHERE x.line <> h.header AND NOT regexp_full_match(x.line, '[\x00-\x20]*')
), tokens AS (
  SELECT line, regexp_extract_all(
    line, '(?:^|,) *("(?:[^"]|"")*"[^,]*|"(?:[^"]|"")*$|[^,]*)', 1) AS t
  FROM records
), fields AS (
  SELECT line, len(t) AS n_fields, list_transform(t, lambda x:
    CASE WHEN x = '' THEN NULL
         WHEN regexp_matches(x, '^"(?:[^"]|"")*"')
           THEN replace(regexp_extract(x, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1)
         WHEN starts_with(x, '"') THEN replace(x[2:], '""', '"')
         ELSE x END) AS f
  FROM tokens
), typed AS (
  SELECT n_fields,
""" + ",\n".join(
    f"    CASE WHEN f[{i + 1}] IS NULL THEN NULL WHEN regexp_full_match(f[{i + 1}], '[+-]?[0-9]+') "
    f"THEN TRY_CAST(f[{i + 1}] AS BIGINT) END AS {name},\n"
    f"    f[{i + 1}] IS NULL OR (regexp_full_match(f[{i + 1}], '[+-]?[0-9]+') "
    f"AND TRY_CAST(f[{i + 1}] AS BIGINT) IS NOT NULL) AS {name}_ok"
    if name in _LONG_FIELDS else
    (f"    CASE WHEN regexp_full_match(f[{i + 1}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
     f"THEN timezone('UTC', try_strptime(f[{i + 1}], '%Y-%m-%d %H:%M:%S')) END AS {name},\n"
     f"    f[{i + 1}] IS NULL OR (regexp_full_match(f[{i + 1}], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
     f"AND try_strptime(f[{i + 1}], '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS {name}_ok"
     if name == "Date" else f"    f[{i + 1}] AS {name}")
    for i, name in enumerate(FEED_SCHEMA.fieldNames())
) + """
  FROM fields
)
"""

_EXPORT_COLUMNS = ", ".join(FEED_SCHEMA.fieldNames())

TWEET_CSV_PERMISSIVE_SQL = _EXPORT_FIELDS + f"SELECT {_EXPORT_COLUMNS} FROM typed"

TWEET_CSV_INGEST_SQL = _EXPORT_FIELDS + f"""
SELECT {_EXPORT_COLUMNS} FROM typed
WHERE n_fields = 16 AND Date_ok AND {' AND '.join(f'{c}_ok' for c in _LONG_FIELDS)}
"""

FEED_ARCHIVE_SQL = f"SELECT * FROM tweets UNION ({TWEET_CSV_INGEST_SQL})"

TWEET_STREAM_INGEST_SQL = TWEET_CSV_INGEST_SQL

TRENDING_TAGS_FROM_EXPORT_SQL = f"""
WITH kept AS ({TWEET_CSV_INGEST_SQL}),
tags AS (
  SELECT unnest(string_split(Hashtags, ',')) AS tag, Date FROM kept
  WHERE Hashtags IS NOT NULL AND Date IS NOT NULL
), windowed AS (
  SELECT tag, epoch_us(Date) // 1800000000 - k AS w FROM tags, (VALUES (0), (1)) AS t(k)
)
SELECT to_timestamp(w * 1800) AS window_start, to_timestamp(w * 1800 + 3600) AS window_end,
       tag, count(*)::BIGINT AS n
FROM windowed GROUP BY w, tag HAVING count(*) > {TREND_THRESHOLD}
ORDER BY window_start, n, tag
"""
