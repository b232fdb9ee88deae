import base64
import hashlib

import pytest

from tidepool.llm import warc as W


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def expected(pages):
    largest = {}
    for page_id, _, html in pages:
        key = html or ""
        largest[key] = max(largest.get(key, -1), -1 if page_id is None else page_id)
    out = []
    for page_id, _, html in pages:
        to = largest[html or ""]
        to = None if to in (page_id, -1) else to
        out.append((page_id, len((html or "").encode()), digest(html), "response" if to is None else "revisit", to))
    return sorted(out, key=repr)


def test_round_trip_with_records_inside_payloads(spark, tmp_path):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 4\r\n\r\nfake\r\n\r\n"
    pages = [(1, "u 1", "é same"), (2, None, "é same"), (3, "u", fake), (4, "u", f"a{fake}b WARC/1.1\r\n{fake}"),
             (5, "u", None), (6, "u", ""), (7, "u", fake[:-4]), (None, "u", "é same"), (None, "u", "x"),
             (8, "u", "WARC/1.1\r\nContent-Length: 999999\r\n\r\n"), (9, "u", "\r\n\r\n" * 3), (9, "u", "\r\n\r\n" * 3)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    W.write_archives(df, f"{tmp_path}/a")
    got = W.read_archives(spark, f"{tmp_path}/a").collect()
    assert sorted((tuple(r)[:1] + tuple(r)[2:6] for r in got), key=repr) == expected(pages)
    stored = {r.page_id: bytes(r.payload).decode() for r in got if r.payload is not None and r.page_id}
    assert all(stored[i] == (html or "") for i, _, html in pages if i in stored)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_pages(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    pages = [tuple(r) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted(map(tuple, W.archived_pages(spark, data_dir).collect()), key=repr) == expected(pages)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert W.archived_pages(spark, str(tmp_path)).count() == 0
