from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidepool.operators import graph as G
from tidepool.plans import links as L
from tests.conftest import assert_same_rows, duck

# A hub with two pages that link back to it; one also links to a page without links.
SMALL = ["hub left right", "left hub", "right hub hub end"]


def _adj(spark, lines):
    rows = [("f", i + 1, line) for i, line in enumerate(lines)]
    return G.adjacency(spark.createDataFrame(rows, "file string, line_no long, line string"))


def test_adjacency_keeps_empty_tokens(spark):
    got = {r.line_no: (r.src, r.targets, r.n_targets)
           for r in _adj(spark, ["a  b ", "", "x", "y y"]).collect()}
    assert got == {1: ("a", ["", "b", ""], 3), 2: ("", [], 0), 3: ("x", [], 0),
                   4: ("y", ["y"], 1)}


def test_reverse_links_small_graph(spark):
    adj = _adj(spark, SMALL)
    first = {r.target: r.sources for r in G.reverse_links(G.first_target_pairs(adj)).collect()}
    assert first == {"left": ["hub"], "hub": ["left", "right"]}
    every = {r.target: r.sources for r in G.reverse_links(G.all_target_pairs(adj)).collect()}
    assert every == {"left": ["hub"], "right": ["hub"], "hub": ["left", "right", "right"], "end": ["right"]}


def test_small_graph_ranks_by_round(spark):
    # Worked out by hand: hub gives each side half, right gives hub and end half each, end's share is lost.
    expected = [
        {"hub": Fraction(1, 3), "left": Fraction(1, 3), "right": Fraction(1, 3)},
        {"hub": Fraction(1, 2), "left": Fraction(1, 6), "right": Fraction(1, 6), "end": Fraction(1, 6)},
        {"hub": Fraction(1, 4), "left": Fraction(1, 4), "right": Fraction(1, 4), "end": Fraction(1, 12)},
        {"hub": Fraction(3, 8), "left": Fraction(1, 8), "right": Fraction(1, 8), "end": Fraction(1, 8)},
        {"hub": Fraction(3, 16), "left": Fraction(3, 16), "right": Fraction(3, 16), "end": Fraction(1, 16)},
    ]
    by_round = [{} for _ in expected]
    for r in G.rank_trace(_adj(spark, SMALL), 4).collect():
        by_round[r["round"]][r.node] = r.rank
    for got, want in zip(by_round, expected, strict=True):
        assert got == {node: pytest.approx(float(rank), abs=1e-15) for node, rank in want.items()}


def test_rank_leaks_and_repeated_sources(spark):
    trace = G.rank_trace(_adj(spark, ["x y"]), 2).collect()
    assert [(r["round"], r.node, r.rank) for r in trace if r["round"] > 0] == [(1, "y", 1.0)]
    ranks = {r.node: r.rank for r in G.pagerank(_adj(spark, ["x y", "x z"]), 1).collect()}
    assert ranks == {"y": 1.0, "z": 1.0}


def test_ties_broken_by_node(spark):
    top = G.pagerank(_adj(spark, ["z b a c", "a c b"]), 1).orderBy(*G.rank_order()).collect()
    assert [r.node for r in top] == ["b", "c", "a"]


NAMES = ["link_adjacency", "link_edges", "backlink_report", "backlink_report_all_targets",
         "backlink_target_count", "first_backlink_targets", "backlink_counts",
         "distinct_link_sources", "initial_ranks", "rank_contributions", "ranked_pages",
         "pagerank_round_trace", "top_ranked_pages"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got = getattr(L, name)(spark, data_dir).collect()
    assert_same_rows(got, duck(getattr(L, name.upper() + "_SQL"), data_dir), places=12)


def test_ordered_reports(spark, sf001):
    ranked = L.ranked_pages(spark, sf001).collect()
    assert ranked == sorted(ranked, key=lambda r: (-r.rank, r.node))
    top = L.top_ranked_pages(spark, sf001).collect()
    # Both add up the same shares, but not always in the same order.
    assert_same_rows([(r.node, r.rank) for r in top], [tuple(r) for r in ranked[:10]], ordered=True, places=15)
    report = L.backlink_report(spark, sf001).collect()
    assert [r.target for r in report] == sorted(r.target for r in report)
    assert L.first_backlink_targets(spark, sf001).collect() == report[:10]
    assert L.backlink_target_count(spark, sf001).first().n_targets == len(report)


def test_distinct_targets_estimate(spark, sf001):
    exact = L.backlink_report_all_targets(spark, sf001).count()
    est = L.distinct_link_targets_approx(spark, sf001).first().n_targets
    assert abs(est - exact) <= 0.05 * exact


def test_plan_has_no_python(spark, sf001):
    plan = L.backlink_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "ReadSchema: struct<line:string>" in plan or "line:string" in plan


def test_salting_hot_sources_changes_nothing(spark, sf001):
    adj = G.adjacency(L.load_table(spark, sf001, "link_lines"))
    plain = G.rank_trace(adj, 4).collect()
    # every source counts as hot here, so every join goes through the salted path
    salted = G.rank_trace(adj, 4, hot_source_lines=0, salt_buckets=4).collect()
    assert_same_rows(salted, plain, places=12)
    hot_small = G.rank_trace(_adj(spark, SMALL + ["hub x", "hub y"]), 3, hot_source_lines=1,
                             salt_buckets=3).collect()
    base_small = G.rank_trace(_adj(spark, SMALL + ["hub x", "hub y"]), 3).collect()
    assert_same_rows(hot_small, base_small, places=15)


def test_text_files_round_trip(spark, sf001, tmp_path):
    from tidepool.sources.lines import read_text_lines, stage_line_files
    lines = L.load_table(spark, sf001, "link_lines")
    path = stage_line_files(lines, str(tmp_path / "text"), header=False)
    back = read_text_lines(spark, path)
    assert sorted(r.line for r in back.collect()) == sorted(r.line for r in lines.collect())
    assert L.backlinks_from_lines(back).collect() == L.backlink_report(spark, sf001).collect()
