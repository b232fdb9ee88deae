"""Properties that hold whatever the data: literal splitting, rank conservation and
independence from the number of shuffle partitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tidepool.functions.text import split_literal
from tidepool.operators import graph as G
from tidepool.plans import links, tweets
from tests.conftest import assert_same_rows


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=["a", "B", " ", ",", "é", ".", "*", "\\"], max_size=12),
                min_size=1, max_size=8), st.sampled_from([" ", ",", "."]))
def test_split_literal_is_python_split(spark, texts, sep):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.p for r in df.select(split_literal("s", sep).alias("p")).collect()]
    assert got == [t.split(sep) for t in texts]


def _lines(spark, texts):
    rows = [("f", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abcdef"), min_size=1, max_size=4), min_size=6,
                max_size=6))
def test_rank_is_conserved_when_every_page_links_once(spark, targets):
    # pages a..f each on exactly one line with at least one target inside the graph
    texts = [" ".join([src] + t) for src, t in zip("abcdef", targets)]
    trace = G.rank_trace(G.adjacency(_lines(spark, texts)), 5).collect()
    totals = {}
    for r in trace:
        totals[r["round"]] = totals.get(r["round"], 0.0) + r.rank
    assert all(abs(v - 1.0) < 1e-12 for v in totals.values())


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ["3", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((tweets.tag_window_counts(spark, sf001).collect(),
                            links.ranked_pages(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0][0], results[1][0])
    assert_same_rows(results[0][1], results[1][1], places=12)
