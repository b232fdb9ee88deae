from collections import defaultdict
from datetime import timedelta

import pytest

from tests.conftest import assert_same_rows, duck
from tidepool.plans import export, links, temperature


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frost_spells(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(temperature.frost_spells(spark, data_dir).collect(), duck(temperature.FROST_SPELLS_SQL, data_dir))


@pytest.mark.parametrize("start", ["www.hubportal.test/index", "no such page", ""])
def test_click_depth(spark, odd, start):
    follow, pages = defaultdict(set), set()
    for (line,) in duck("SELECT line FROM link_lines", odd):
        source, *targets = line.split(" ")
        follow[source].update(targets)
        pages |= {source, *targets}
    depths, now, depth = {}, {start} & pages, 0
    while now:
        depths |= dict.fromkeys(now, depth)
        now = set().union(*(follow[p] for p in now)) - depths.keys()
        depth += 1
    got = dict(map(tuple, links.click_depth(spark, odd, start).collect()))
    assert got == {p: depths.get(p) for p in pages}


def test_trend_report(spark, odd):
    lines = spark.read.parquet(f"{odd}/daily_export_lines.parquet")
    kept = export.parse_csv_lines(export.export_records(lines), export.FEED_SCHEMA, True, keep=("file", "line_no"))
    posts = {}
    for r in sorted(kept.collect(), key=lambda r: (r.file, r.line_no)):
        if r.ID is not None:
            posts[r.ID] = r
    uses = defaultdict(list)
    for r in posts.values():
        if r.Date is not None and r.Hashtags is not None:
            start = r.Date - timedelta(minutes=r.Date.minute % 30, seconds=r.Date.second)
            for tag in r.Hashtags.split(","):
                for window in (start, start - timedelta(minutes=30)):
                    uses[window, tag].append(r)
    want = []
    for (start, tag), rows in uses.items():
        if len(rows) > 3:
            top = max(rows, key=lambda r: (r.Likes is not None, r.Likes or 0, -r.ID))
            names = {r.Name for r in rows} - {None}
            want.append((start, start + timedelta(hours=1), tag, len(rows), len(names), top.ID, top.Likes))
    assert want
    assert_same_rows(export.trend_report(spark, odd, more_than=3).collect(), want)
