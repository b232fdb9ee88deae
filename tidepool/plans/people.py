"""Player-register jobs: the hand parse by field position, its rejects, and cohort counts.

The register arrives as CSV text lines. The hand parse splits each line on every comma
with no quote handling - so a quoted city holding a comma shifts later fields - and
keeps lines whose 18th field (height, in inches) is digits only. ``people_csv_load`` is the quote-aware alternative, binding fields by the
header's names.
"""

from __future__ import annotations

from csv import reader

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import scratch_path
from tidepool.sources.csv import parse_csv_lines, string_schema
from tidepool.sources.lines import drop_header_lines, file_headers, is_blank, with_headers
from tidepool.sources.tables import load_table

# 1-based positions of the fields the hand parse picks from a register line.
PLAYER_ID_FIELD = 1
BIRTH_COUNTRY_FIELD = 5
BIRTH_STATE_FIELD = 6
HEIGHT_FIELD = 18

PLAYERS_VIEW = "players"


def split_register_lines(lines: DataFrame) -> DataFrame:
    """Non-header lines with ``fields``: the line split on every comma, empty items kept."""
    body = drop_header_lines(lines)
    return body.withColumn("fields", F.split(F.col("line"), ",", -1))


def _field(n: int):
    return F.get(F.col("fields"), n - 1)


def _reject_reason():
    height = _field(HEIGHT_FIELD)
    return (
        F.when(F.size("fields") < HEIGHT_FIELD, F.lit("short"))
        .when(height == "", F.lit("no_height"))
        .when(~height.rlike("^[0-9]+$"), F.lit("bad_height"))
    )


def hand_parse(lines: DataFrame) -> DataFrame:
    """``playerID, birthCountry, birthState, height`` for every usable register line."""
    split = split_register_lines(lines)
    return split.where(_reject_reason().isNull()).select(
        _field(PLAYER_ID_FIELD).alias("playerID"),
        _field(BIRTH_COUNTRY_FIELD).alias("birthCountry"),
        _field(BIRTH_STATE_FIELD).alias("birthState"),
        _field(HEIGHT_FIELD).try_cast("long").alias("height"),
    )


def people_hand_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register's lines as typed rows, fields picked by position after a comma split."""
    return hand_parse(load_table(spark, data_dir, "people_csv"))


def people_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register lines the hand parse cannot use, with why: short, no_height or bad_height."""
    split = split_register_lines(load_table(spark, data_dir, "people_csv"))
    return split.select("file", "line_no", "line", _reject_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def register_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-parsed players, also registered as the temporary view ``players``."""
    players = people_hand_parse(spark, data_dir)
    players.createOrReplaceTempView(PLAYERS_VIEW)
    return players


def cohort_count(
    spark: SparkSession, data_dir: str, state: str = "CO", form: str = "sql"
) -> DataFrame:
    """Players born in ``state`` (matched exactly) with a recorded height.

    ``form='sql'`` asks the registered view in SQL; ``form='dataframe'`` builds the same
    count with DataFrame calls. Both give one row, ``n``.
    """
    players = register_players(spark, data_dir)
    if form == "sql":
        return spark.sql(
            f"SELECT count(*) AS n FROM {PLAYERS_VIEW} WHERE birthState = :state",
            args={"state": state},
        )
    return players.where(F.col("birthState") == F.lit(state)).agg(F.count(F.lit(1)).alias("n"))


def height_by_country(spark: SparkSession, data_dir: str, form: str = "sql") -> DataFrame:
    """Mean height per birth country (as written, '' included), tallest first."""
    players = register_players(spark, data_dir)
    if form == "sql":
        return spark.sql(
            f"SELECT birthCountry, avg(height) AS AverageHeight FROM {PLAYERS_VIEW} "
            "GROUP BY birthCountry ORDER BY AverageHeight DESC, birthCountry"
        )
    return (
        players.groupBy("birthCountry")
        .agg(F.avg("height").alias("AverageHeight"))
        .orderBy(F.desc("AverageHeight"), F.col("birthCountry"))
    )


def cohort_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players with a recorded height per birth state as written, largest first."""
    counts = people_hand_parse(spark, data_dir).groupBy("birthState").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.orderBy(F.col("n").desc(), F.col("birthState"))


# Columns the roster and register jobs take from a quote-aware read of the register.
REGISTER_COLUMNS = ["playerID", "nameFirst", "nameLast", "birthCountry", "birthState", "height"]


def _header_names(header: str) -> list[str]:
    return next(reader([header]), [])


def header_positions(lines: DataFrame, columns: list[str]) -> tuple[DataFrame, int]:
    """``header, positions``: where each distinct header has the wanted columns; its widest field count.

    Only the distinct header texts (one per file at most, normally one in all) come to
    the driver. A column missing from a header gets position NULL.
    """
    spark = lines.sparkSession
    headers = [r.header for r in file_headers(lines).select("header").distinct().collect()]
    rows = []
    for header in headers:
        at = {name: i for i, name in reversed(list(enumerate(_header_names(header))))}
        rows.append((header, [at.get(c) for c in columns]))
    positions = spark.createDataFrame(rows, "header string, positions array<int>")
    return positions, max((len(_header_names(h)) for h in headers), default=1) or 1


def register_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The register read as real CSV, one array per record: the values of ``columns`` in order.

    Quotes are honoured and fields bound by their file's header. Header and blank lines are not
    records; missing trailing fields and empty fields are NULL; extra fields are ignored; values
    are text and not trimmed. Each line is parsed once under generic field names, and the wanted
    fields are picked by the positions its own file's header gives them, so a column may have
    any name.
    """
    positions, width = header_positions(lines, columns)
    records = with_headers(lines).where(
        (F.col("line") != F.col("header")) & ~is_blank("line")
    )
    generic = [f"_c{i}" for i in range(width)]
    parsed = parse_csv_lines(
        records, string_schema(generic), drop_malformed=False, keep=("header",),
        ignoreLeadingWhiteSpace="false",
    )
    fields = parsed.select("header", F.array(*generic).alias("fields")).join(positions, "header")
    return fields.select(F.transform("positions", lambda at: F.get("fields", at)).alias("values"))


def register_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """The values of the wanted columns under their names."""
    values = register_values(lines, columns)
    return values.select(*(F.col("values")[i].alias(c) for i, c in enumerate(columns)))


def load_register(lines: DataFrame) -> DataFrame:
    """The register's main columns; ``height`` is a bigint, NULL unless it is an integer."""
    height = F.when(F.col("height").rlike("^[+-]?[0-9]+$"), F.col("height").try_cast("long"))
    return register_fields(lines, REGISTER_COLUMNS).withColumn("height", height)


def people_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player register loaded as CSV with names from its header."""
    return load_register(load_table(spark, data_dir, "people_csv"))


# What the values of each type look like, narrowest type first.
TYPE_PATTERNS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "boolean": r"^(?i:true|false)$",
}


def infer_types(values: DataFrame, n: int) -> list[str]:
    """The narrowest type that fits each of the ``n`` places of the arrays, found in one pass."""
    fits = values.agg(*[
        F.bool_and(F.when(value.isNotNull(), value.rlike(pattern) & value.try_cast(kind).isNotNull()))
        for value in (F.col("values")[i] for i in range(n)) for kind, pattern in TYPE_PATTERNS.items()
    ]).first()
    kinds = len(TYPE_PATTERNS)
    return [
        next((kind for kind, fit in zip(TYPE_PATTERNS, fits[i * kinds:(i + 1) * kinds]) if fit), "string")
        for i in range(n)
    ]


def people_inferred_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Load the register with names from its header and types from its values; report both.

    The typed table is stored as Parquet at ``path``. Names may differ in case only; such a table
    is read with ``spark.sql.caseSensitive``. An empty register has no columns.
    """
    lines = load_table(spark, data_dir, "people_csv")
    headers = [r.header for r in file_headers(lines).select("header").distinct().sort("header").collect()]
    names = list(dict.fromkeys(name for header in headers for name in _header_names(header)))
    report = "name string, type string, filled bigint"
    if not names:
        return spark.createDataFrame([], report)
    values = register_values(lines, names)
    types = infer_types(values, len(names))
    path = path or scratch_path(spark, "register")
    case_sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        values.select(*[
            F.col("values")[i].cast(kind).alias(c) for i, (c, kind) in enumerate(zip(names, types))
        ]).write.parquet(path)
        filled = spark.read.parquet(path).agg(*[F.count(F.col(f"`{c.replace('`', '``')}`")) for c in names]).first()
    finally:
        spark.conf.set("spark.sql.caseSensitive", case_sensitive)
    return spark.createDataFrame(list(zip(names, types, filled)), report)


_SPLIT_REGISTER = """
WITH headers AS (
  SELECT file, arg_min(line, line_no) AS header FROM people_csv GROUP BY file
), split AS (
  SELECT p.file, p.line_no, p.line, string_split(p.line, ',') AS f
  FROM people_csv p JOIN headers h ON p.file = h.file WHERE p.line <> h.header
), judged AS (
  SELECT *, CASE WHEN len(f) < 18 THEN 'short'
                 WHEN f[18] = '' THEN 'no_height'
                 WHEN NOT regexp_full_match(f[18], '[0-9]+') THEN 'bad_height' END AS reason
  FROM split
)
"""

_HAND_PARSED = _SPLIT_REGISTER + """, players AS (
  SELECT f[1] AS playerID, f[5] AS birthCountry, f[6] AS birthState,
         f[18]::BIGINT AS height
  FROM judged WHERE reason IS NULL
)
"""

PEOPLE_HAND_PARSE_SQL = _HAND_PARSED + "SELECT * FROM players"

PEOPLE_PARSE_REJECTS_SQL = _SPLIT_REGISTER + (
    "SELECT file, line_no, line, reason FROM judged WHERE reason IS NOT NULL"
)

COHORT_COUNT_SQL = _HAND_PARSED + (
    "SELECT count(*)::BIGINT AS n FROM players WHERE birthState = 'CO'"
)

HEIGHT_BY_COUNTRY_SQL = _HAND_PARSED + """
SELECT birthCountry, avg(height)::DOUBLE AS AverageHeight FROM players
GROUP BY birthCountry ORDER BY AverageHeight DESC, birthCountry
"""

COHORT_COUNTS_BY_STATE_SQL = _HAND_PARSED + """
SELECT birthState, count(*)::BIGINT AS n FROM players GROUP BY birthState
ORDER BY n DESC, birthState
"""

# The register read as CSV: a field is a quoted string (doubled quotes inside) or a run
# of non-commas; positions follow the register's header.
REGISTER_FIELDS_SQL = r"""
WITH headers AS (
  SELECT file, arg_min(line, line_no) AS header FROM people_csv GROUP BY file
), fields AS (
  SELECT regexp_extract_all(',' || p.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM people_csv p JOIN headers h ON p.file = h.file
  WHERE p.line <> h.header AND NOT regexp_full_match(p.line, '[\x00-\x20]*')
), register AS (
  SELECT list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL
           WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM fields
)
"""

PEOPLE_CSV_LOAD_SQL = REGISTER_FIELDS_SQL + """
SELECT f[1] AS playerID, f[14] AS nameFirst, f[15] AS nameLast, f[5] AS birthCountry,
       f[6] AS birthState,
       CASE WHEN regexp_full_match(f[18], '[+-]?[0-9]+') THEN TRY_CAST(f[18] AS BIGINT) END
         AS height
FROM register
"""
