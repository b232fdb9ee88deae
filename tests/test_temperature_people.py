import pytest
from pyspark.sql import functions as F

from tidepool.functions.numeric import fahrenheit_to_celsius, is_prime
from tidepool.plans import people as P
from tidepool.plans import temperature as TR
from tests.conftest import assert_same_rows, duck


def test_mean_above_freezing_excludes_freezing(spark):
    df = spark.range(0, 101).select(F.col("id").alias("temp_f"), F.lit("s").alias("station"))
    got = TR.above_freezing(df).agg(F.count("*").alias("k"), F.avg("temp_c").alias("m")).first()
    assert got.k == 68 and abs(got.m - 115 / 6) < 1e-12


def test_celsius_is_double_and_null_safe(spark):
    df = spark.createDataFrame([(212,), (None,), (-459,)], "f long")
    got = [r.c for r in df.select(fahrenheit_to_celsius("f").alias("c")).collect()]
    assert got[0] == 100.0 and got[1] is None and abs(got[2] - (-491 * 5 / 9)) < 1e-12


def test_primes(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 2, 3, 4, 9, 25, 29]], "n long")
    assert [r.n for r in df.where(is_prime("n")).collect()] == [2, 3, 29]
    assert spark.range(100, 10001).where(is_prime("id")).count() == 1204


@pytest.mark.parametrize("name", ["celsius_readings", "mean_above_freezing",
                                  "station_mean_above_freezing"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_temperature_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(TR, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(TR, name.upper() + "_SQL"), data_dir))


@pytest.mark.parametrize("name", ["people_hand_parse", "people_parse_rejects", "cohort_count",
                                  "height_by_country", "cohort_counts_by_state"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(P, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(P, name.upper() + "_SQL"), data_dir))


def _register(spark, lines):
    rows = [("m.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


HEADER = ",".join(f"c{i}" for i in range(1, 25))


def _line(pid, state, height, city="X"):
    f = [pid, "1990", "1", "1", "USA", state, city] + [""] * 10 + [height] + ["R"] * 6
    return ",".join(f)


def test_hand_parse_cases(spark):
    lines = [HEADER, _line("a", "CO", "70"), _line("b", "CO", "74"), _line("c", "CO", ""),
             _line("d", "CO", "6-1"), "short,line", HEADER, _line("e", " CO", "71"),
             _line("f", "CO", "72", city='"Denver, CO"')]
    df = _register(spark, lines)
    parsed = P.hand_parse(df)
    co = parsed.where(F.col("birthState") == "CO").agg(F.count("*").alias("k"),
                                                         F.avg("height").alias("m")).first()
    assert co.k == 2 and co.m == 72.0
    rejects = P.split_register_lines(df).select("line_no", P._reject_reason().alias("r"))
    reasons = {r.line_no: r.r for r in rejects.collect()}
    assert reasons[4] == "no_height" and reasons[5] == "bad_height" and reasons[6] == "short"
    assert 7 not in reasons  # the repeated header is dropped, not rejected
    # the quoted city shifts fields: field 18 is then the empty field 17
    assert reasons[9] == "no_height"


def test_sql_and_dataframe_forms_agree(spark, sf001):
    for state in ["CO", "CA", ""]:
        a = P.cohort_count(spark, sf001, state, form="sql").first().n
        b = P.cohort_count(spark, sf001, state, form="dataframe").first().n
        assert a == b
    assert P.height_by_country(spark, sf001, "sql").collect() == \
        P.height_by_country(spark, sf001, "dataframe").collect()


def test_register_load_honours_quotes(spark):
    names = ["playerID", "nameFirst", "nameLast", "birthCountry", "birthState", "height"]
    header = ",".join(names)
    df = _register(spark, [header, 'p1,"Ann, Jr",Lee,USA,CO,70', "p2,Bo,,USA,co,6-1", "",
                           header, "p3,Cy", 'p4,Di,Ng,USA, CO,72,extra'])
    got = sorted(tuple(r) for r in P.load_register(df).collect())
    assert got == [("p1", "Ann, Jr", "Lee", "USA", "CO", 70),
                   ("p2", "Bo", None, "USA", "co", None),
                   ("p3", "Cy", None, None, None, None),
                   ("p4", "Di", "Ng", "USA", " CO", 72)]


def test_register_load_on_tables(spark, sf001):
    loaded = P.people_csv_load(spark, sf001)
    body = P.split_register_lines(P.load_table(spark, sf001, "people_csv"))
    assert loaded.count() == body.where(F.trim("line") != "").count()
    assert loaded.where(F.col("playerID").isNull()).count() == 0


def test_register_with_inferred_types(spark, sf001, tmp_path):
    from tidepool.sources.csv import read_csv_with_header
    from tidepool.sources.lines import stage_line_files
    path = stage_line_files(P.load_table(spark, sf001, "people_csv"), str(tmp_path / "r"))
    typed = read_csv_with_header(spark, path, infer_types=True)
    assert typed.columns[:2] == ["playerID", "birthYear"]
    assert dict(typed.dtypes)["playerID"] == "string"
    assert typed.count() == P.split_register_lines(P.load_table(spark, sf001, "people_csv")).where(
        F.trim("line") != "").count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_register_load_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(P.people_csv_load(spark, data_dir).collect(),
                     duck(P.PEOPLE_CSV_LOAD_SQL, data_dir))


def test_register_binds_fields_by_each_files_header(spark):
    rows = [("a.csv", 1, "playerID,nameFirst,nameLast,birthCountry,birthState,height"),
            ("a.csv", 2, "p1,Ann,Lee,USA,CO,70"),
            ("b.csv", 1, "height,birthState,birthCountry,nameLast,nameFirst,playerID,extra"),
            ("b.csv", 2, "72,CA,USA,Ng,Di,p2,x"),
            ("b.csv", 3, "73,TX")]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = sorted((tuple(r) for r in P.load_register(df).collect()), key=lambda t: t[5])
    assert got == [("p1", "Ann", "Lee", "USA", "CO", 70), ("p2", "Di", "Ng", "USA", "CA", 72),
                   (None, None, None, None, "TX", 73)]


def test_large_primes(spark):
    primes = [2, 37, 41, 1681 - 12, 2**31 - 1, 2**61 - 1, 9223372036854775783, 4611686018427387847]
    others = [-7, 0, 1, 1681, 3215031751, 3825123056546413051, (2**31 - 1) ** 2, 2**62, 2**63 - 1, 25326001]
    rows = spark.createDataFrame([(n,) for n in [*primes, *others, None]], "n long")
    got = {r.n: r.p for r in rows.select("n", is_prime("n").alias("p")).collect()}
    assert got == {n: True for n in primes} | {n: False for n in others} | {None: None}


def test_prime_count_of_orders(spark, sf001):
    from tidepool.plans.orders import prime_count

    assert prime_count(spark, sf001).first().n == 1754


def test_an_empty_register(spark):
    assert P.load_register(spark.createDataFrame([], "file string, line_no long, line string")).count() == 0


def test_no_line_is_shuffled_for_its_header(spark, sf001):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = P.people_hand_parse(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert not [x for x in plan.splitlines() if "Exchange hashpartitioning" in x and "line#" in x]
    assert "SortMergeJoin" not in plan
