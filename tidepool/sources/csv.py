"""Typed CSV: declared schemas bound by position, and strict or lenient bad-record rules.

Two equivalent routes are offered:

* ``parse_csv_lines`` parses a column of text lines with ``from_csv`` - a narrow map
  over a table of lines, with no files involved.
* ``read_csv_files`` reads staged CSV files with ``spark.read.csv``.

Both keep a corrupt-record column while parsing and filter on it when records must be
dropped. Spark's own ``DROPMALFORMED`` mode only checks the columns a query happens to
select, so the same file can give different rows under different projections. The
per-line route checks every declared field whatever is selected; the file route
materialises its kept rows for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidepool.session import checkpoint_root

CORRUPT = "_corrupt_record"

# How the exported timestamps are written; they are read as UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# For files that the jobs write and read themselves: NULL, empty text and quotes stay apart.
# Text goes through ``escape_text`` first, so that it never holds a line break or the NULL mark.
ROUND_TRIP = {"header": "true", "escape": '"', "nullValue": "\\N"}
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r"}


def _replaced(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    columns = []
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            for old, new in pairs:
                column = F.replace(column, F.lit(old), F.lit(new))
        columns.append(column.alias(field.name))
    return df.select(*columns)


def escape_text(df: DataFrame) -> DataFrame:
    """Text columns with line breaks and backslashes written as a backslash and a letter.

    A CSV file then has one record per line, so it can still be read in parts and as a stream.
    """
    return _replaced(df, list(ESCAPES.items()))


def unescape_text(df: DataFrame) -> DataFrame:
    """The text that ``escape_text`` was given; the backslash comes last, so none is read twice."""
    return _replaced(df, [(new, old) for old, new in reversed(ESCAPES.items())])


def csv_options(**extra: str) -> dict[str, str]:
    opts = {
        # A quote inside a quoted field is doubled; a backslash is a character like any other.
        "escape": '"',
        "ignoreLeadingWhiteSpace": "true",
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
        "columnNameOfCorruptRecord": CORRUPT,
        "mode": "PERMISSIVE",
    }
    opts.update(extra)
    return opts


def _with_corrupt(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    drop_malformed: bool,
    line: str = "line",
    keep: tuple[str, ...] = (),
    **options: str,
) -> DataFrame:
    """Parse each line alone as one CSV record under ``schema``, binding by position.

    With ``drop_malformed`` a record is kept only when it has exactly as many fields as
    the schema and every field converts; otherwise bad values become NULL, missing
    fields are NULL and extra fields are ignored. ``keep`` names input columns to carry
    along. Blank and header lines are the caller's to remove.
    """
    opts = csv_options(**options)
    rec = F.from_csv(F.col(line), _with_corrupt(schema).simpleString(), opts)
    parsed = lines.select(*keep, rec.alias("_rec"))
    if drop_malformed:
        parsed = parsed.where(F.col(f"_rec.{CORRUPT}").isNull())
    return parsed.select(*keep, *[F.col(f"_rec.`{f.name}`").alias(f.name) for f in schema.fields])


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, drop_malformed: bool,
    materialize: bool = True, **options: str,
) -> DataFrame:
    """Read CSV files with a header line each, under ``schema`` bound by position.

    The first line of every file is its header. With ``drop_malformed`` a record is kept
    only when all declared columns parse. The CSV reader parses only the columns a query
    needs, so a later narrower projection would no longer see a bad value in a column it
    does not select; the kept rows are therefore checkpointed (all columns parsed) to
    the session's checkpoint folder. A caller that immediately writes every column
    itself can pass ``materialize=False``.
    """
    opts = csv_options(header="true", recursiveFileLookup="true", **options)
    df = spark.read.options(**opts).schema(_with_corrupt(schema)).csv(path)
    if drop_malformed:
        df = df.where(F.col(CORRUPT).isNull())
    df = df.select(*[f.name for f in schema.fields])
    if drop_malformed and materialize:
        checkpoint_root(spark)
        df = df.checkpoint(eager=True)
    return df


def string_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_csv_with_header(
    spark: SparkSession, path: str, infer_types: bool = False, **options: str
) -> DataFrame:
    """CSV files whose first line names the columns; values as strings or inferred types.

    Type inference reads the data one extra time and can change its mind as data
    grows, so jobs that run repeatedly should declare a schema instead.
    """
    opts = {"header": "true", "recursiveFileLookup": "true", "escape": '"',
            "inferSchema": "true" if infer_types else "false"}
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def read_csv_files_native(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Spark's own ``DROPMALFORMED`` read, for comparison with ``read_csv_files``.

    Spark checks only the columns a query selects, so the rows kept can change with the
    projection (selecting fewer columns keeps more rows); ``read_csv_files`` checks all
    declared columns every time.
    """
    opts = csv_options(header="true", recursiveFileLookup="true", mode="DROPMALFORMED",
                       **options)
    opts.pop("columnNameOfCorruptRecord")
    return spark.read.options(**opts).schema(schema).csv(path)
