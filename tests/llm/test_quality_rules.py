import math
import os
import re

from pyspark.sql import functions as F

from tidepool.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def plain_counts(text):
    text = text or ""
    words, places = WORD.findall(text), {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {j for at in places.values() if len(at) > 1 for i in at for j in (i, i + 1, i + 2)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated,
            len(covered))


ODD = [
    None, "", " \n\t ", "a", "a b", "a b c", "a a a a", "a a a a a", "x y z x y z", "l\nl\n\nl\n",
    " wide space stays a\x0bword\x0cbreak\r\n", "\U0001f600 " * 70, "w " * 5000,
    " ".join(str(i % 97) for i in range(3000)), "#a *b $c %d &e |f <g >h\n" * 3,
]


def test_counts_equal_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(ODD)), "id int, text string")
    m = rows.select("id", Q.measures(F.col("text")).alias("m")).select("id", "m.*").collect()
    got = {r.id: (r.words.n, r.words.chars, r.n_symbols, r.n_dup_lines, r.words.repeated) for r in m}
    assert got == {i: plain_counts(t) for i, t in enumerate(ODD)}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 40), (12, 800), (5, 100000)]
    rows = spark.createDataFrame(cases, "k long, n long")
    for r in rows.select("k", "n", Q.log_binomial_cdf(F.col("k"), F.col("n"), 0.02).alias("p")).collect():
        terms = [math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1)
                 + i * math.log(0.02) + (r.n - i) * math.log(0.98) for i in range(r.k + 1)]
        top = max(terms)
        assert math.isclose(r.p, top + math.log(sum(math.exp(t - top) for t in terms)), rel_tol=1e-9)


def made_up(spark, n_good, n_bad):
    good = " ".join(f"w{i}" for i in range(60))
    bad = " ".join(f"w{i}###" for i in range(60))
    rows = [(i, good if i < n_good else bad, "en", "s", 1) for i in range(n_good + n_bad)]
    labels = [(i, int(i < n_good), 0) for i in range(n_good + n_bad)]
    return (spark.createDataFrame(rows, DOCS),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_a_rule_needs_enough_labelled_documents(spark):
    docs, labels = made_up(spark, 1500, 50)
    kept = {r.row.doc_id: r.kept for r in Q.judge(docs, labels).collect()}
    assert all(kept[i] == (i < 1500) for i in kept)
    docs, labels = made_up(spark, 100, 50)
    assert all(r.kept for r in Q.judge(docs, labels).collect())


def test_odd_tables(spark, odd, data_root):
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "a", None, None, None)], DOCS)
    docs = docs.withColumns({"kept": F.lit("mine"), "row": F.lit(1), "good": F.lit(2)})
    labels = spark.createDataFrame([(None, 1, 0), (1, None, 0)], "doc_id long, quality int, toxic int")
    out = Q.judge(docs, labels)
    assert [r.kept for r in out.collect()] == [False, False]
    assert out.select("row.*").columns == docs.columns
    assert Q.judge(docs.limit(0), labels.limit(0)).count() == 0
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    assert Q.document_quality(spark, odd).count() == n


def test_labelled_documents_are_split_as_promised(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    good = Q.document_quality(spark, data_dir).where("not base_failed").join(labels, "doc_id").where("quality = 1")
    assert good.where("not kept").count() <= 0.01 * good.count()


def test_windows_are_told_apart_by_their_full_hashes(spark):
    # All but four bits of each hash are taken up by the position, so most windows look alike.
    hashes = [k * 7919 << 40 for k in range(300)]
    hashes[250:253] = hashes[20:23]
    got = spark.createDataFrame([(hashes,)], "h array<long>").select(Q._covered(F.col("h"), F.lit(60)).alias("n")).first().n
    assert got == 10
