import datetime as dt

import pytest

from pyspark.sql import functions as F

from tidepool.plans import export as X
from tidepool.plans import tweets as T
from tests.conftest import assert_same_rows

HEADER = ",".join(X.FEED_SCHEMA.fieldNames())


def _lines(spark, texts, file="e.csv"):
    rows = [(file, i + 1, t) for i, t in enumerate([HEADER] + texts)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def _rec(id_="1", date="2026-06-08 10:00:00", likes="5", tags='"a,b"', extra=""):
    f = [id_, "en", date, "app", "10", "orig", "tw", likes, "0", tags, "", "", "u", "", "1", "2"]
    return ",".join(f) + extra


GOOD = _rec()
CASES = [
    GOOD,
    _rec(likes="1.3K"),                      # count with a suffix
    _rec(date="2026-02-30 10:00:00"),        # impossible date
    _rec(date="08/06/2026 10:00"),           # foreign date
    "1,en,2026-06-08 10:00:00",              # too few fields
    _rec(extra=",x"),                        # too many fields
    _rec(id_="2", tags='"x,y"').replace(',"x,y",', ', "x,y",'),  # blank before a quoted field
    "",
    "   ",
    HEADER,
    _rec(id_="3", tags=""),                  # empty field becomes NULL
    '4,en,2026-06-08 10:00:00,app,10,"open quote',
]


def test_strict_and_permissive_rules(spark):
    lines = _lines(spark, CASES)
    strict = X.parse_export_lines(lines, drop_malformed=True).collect()
    assert sorted(r.ID for r in strict) == [1, 2, 3]
    by_id = {r.ID: r for r in strict}
    assert by_id[2].Hashtags == "x,y" and by_id[3].Hashtags is None
    assert by_id[1].Date == dt.datetime(2026, 6, 8, 10, 0)
    lenient = X.parse_export_lines(lines, drop_malformed=False).collect()
    # every line but the blank ones and the repeated header gives a row
    assert len(lenient) == len(CASES) - 3
    suffixed = [r for r in lenient if r.ID == 1 and r.Likes is None and r.Source == "app"]
    assert len(suffixed) == 1 and suffixed[0].lang == "en"


def test_strict_rows_do_not_depend_on_projection(spark):
    rows = X.parse_export_lines(_lines(spark, CASES), drop_malformed=True)
    assert rows.select("ID").count() == rows.count() == 3


def test_staged_files_match_in_place_parse(spark, sf001, tmp_path):
    lines = X.load_table(spark, sf001, "tweet_export_lines")
    staged = X.ingest_export(spark, lines, str(tmp_path / "w")).collect()
    in_place = X.parse_export_lines(lines, drop_malformed=True).collect()
    assert len(staged) > 0
    assert_same_rows(staged, in_place)


def test_staging_splits_large_files(spark, tmp_path):
    from tidepool.sources.lines import stage_line_files
    lines = _lines(spark, [_rec(id_=str(i)) for i in range(1, 26)])
    path = stage_line_files(lines, str(tmp_path / "s"), chunk_lines=10)
    files = spark.read.text(path).select(F.col("_metadata.file_path").alias("p")).distinct()
    assert files.count() == 3
    rows = X.read_csv_files(spark, path, X.FEED_SCHEMA, drop_malformed=True)
    assert sorted(r.ID for r in rows.collect()) == list(range(1, 26))


def test_permissive_keeps_every_record_line(spark, odd):
    lines = X.load_table(spark, odd, "tweet_export_lines")
    records = X.export_records(lines).count()
    assert X.tweet_csv_permissive(spark, odd).count() == records


def test_trending_from_export_matches_window_counts(spark, sf001, tmp_path):
    rows = X.tweet_csv_ingest(spark, sf001, str(tmp_path / "a"))
    tags = T.explode_tags(rows, tags="Hashtags", id_col="ID", ts="Date")
    expected = T.tag_counts_per_window(tags, more_than=1).collect()
    got = X.trending_tags_from_export(spark, sf001, str(tmp_path / "b"), more_than=1).collect()
    assert got and [tuple(r) for r in got] == sorted((tuple(r) for r in expected),
                                                     key=lambda r: (r[0], r[3], r[2]))


def test_stream_ingest_equals_batch(spark, sf001, tmp_path):
    batch = X.tweet_csv_ingest(spark, sf001, str(tmp_path / "batch")).collect()
    streamed = X.tweet_stream_ingest(spark, sf001, str(tmp_path / "stream"), waves=2).collect()
    assert_same_rows(streamed, batch)


# An independent reading of the record rules, line by line in Python, to compare with.
LONG_FIELDS = {0, 4, 7, 8, 14, 15}
DATE_FIELD = 2


def _py_fields(line):
    fields, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] == " ":
            i += 1
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != ",":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def _py_value(k, f):
    """(ok, value) for field ``k`` holding text ``f``."""
    import re
    if f == "":
        return True, None
    if k in LONG_FIELDS:
        if re.fullmatch(r"[+-]?\d+", f) and -2**63 <= int(f) < 2**63:
            return True, int(f)
        return False, None
    if k == DATE_FIELD:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f):
            return False, None
        try:
            return True, dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, f


def _py_rows(lines, strict):
    rows = []
    for line in lines:
        fields = _py_fields(line)
        if strict and len(fields) != 16:
            continue
        fields = (fields + [""] * 16)[:16]
        vals = [_py_value(k, f) for k, f in enumerate(fields)]
        if strict and not all(ok for ok, _ in vals):
            continue
        rows.append(tuple(v for _, v in vals))
    return rows





@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("strict", [True, False])
def test_parse_matches_line_by_line_python(spark, request, folder, strict):
    data_dir = request.getfixturevalue(folder)
    lines = X.load_table(spark, data_dir, "tweet_export_lines")
    texts = [r.line for r in X.export_records(lines).select("line").collect()]
    got = X.parse_export_lines(lines, drop_malformed=strict).collect()
    assert_same_rows(got, _py_rows(texts, strict))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_matches_result_sql(spark, request, folder, tmp_path):
    data_dir = request.getfixturevalue(folder)
    from tests.conftest import duck
    assert_same_rows(X.tweet_csv_permissive(spark, data_dir).collect(),
                     duck(X.TWEET_CSV_PERMISSIVE_SQL, data_dir))
    assert_same_rows(X.tweet_csv_ingest(spark, data_dir, str(tmp_path / "i")).collect(),
                     duck(X.TWEET_CSV_INGEST_SQL, data_dir))


def test_native_drop_malformed_depends_on_projection(spark, tmp_path):
    from tidepool.sources.csv import read_csv_files, read_csv_files_native
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    schema = StructType([StructField("k", LongType()), StructField("v", StringType()),
                         StructField("n", LongType())])
    path = tmp_path / "q"
    path.mkdir()
    # three of the four records are malformed: a bad number, too few and too many fields
    (path / "part.csv").write_text("k,v,n\n1,p,2\n2,q,bad\n3,r\n4,s,5,6\n")
    native = read_csv_files_native(spark, str(path), schema)
    assert len(native.select("k", "v").collect()) > len(native.collect())
    strict = read_csv_files(spark, str(path), schema, drop_malformed=True)
    assert [r.k for r in strict.collect()] == [1]
    assert [r.k for r in strict.select("k").collect()] == [1]


def test_doubled_quotes_and_backslashes(spark, tmp_path):
    from pyspark.sql.types import StructType

    from tidepool.sources import csv as C

    schema = StructType().add("a", "long").add("b", "string").add("c", "string")
    lines = ['1,"said ""hi"", ok",x', '2,"ends \\",y', '3,"",z', '4,"""q""",w']
    want = [(1, 'said "hi", ok', "x"), (2, "ends \\", "y"), (3, None, "z"), (4, '"q"', "w")]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    for strict in (True, False):
        got = C.parse_csv_lines(rows, schema, drop_malformed=strict).collect()
        assert [(r.a, r.b or None, r.c) for r in got] == want
    (tmp_path / "x.csv").write_text("\n".join(["a,b,c", *lines]) + "\n")
    for df in (C.read_csv_files(spark, str(tmp_path), schema, drop_malformed=True),
               C.read_csv_with_header(spark, str(tmp_path), infer_types=True)):
        assert sorted((r.a, r.b or None, r.c) for r in df.collect()) == want


def test_one_staged_file_for_each_input_file(spark, tmp_path):
    from tidepool.sources.lines import stage_line_files

    lines = spark.range(2_000_001).selectExpr("'f' file", "id + 1 AS line_no", "CAST(id AS string) line")
    path = stage_line_files(lines, str(tmp_path / "s"))
    (file,) = (tmp_path / "s").rglob("part-*")
    with open(file) as text:
        assert [next(text) for _ in range(3)] == ["0\n", "1\n", "2\n"]
    assert spark.read.option("recursiveFileLookup", "true").text(path).count() == 2_000_001
