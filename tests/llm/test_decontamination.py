import hashlib
import os
import re

from pyspark.sql import functions as F

from tidepool.llm import decontamination as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain_overlap(docs, items):
    phrases = {}
    for item_id, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            phrases.setdefault(tuple(w[i:i + size]), set()).add(item_id)
    out = []
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in phrases:
                    hit |= set(range(i, i + size))
                    ids |= phrases[tuple(w[i:i + size])]
        ids = sorted(str(i) for i in ids if i is not None)
        out.append((doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=repr)


def result(spark, tmp_path, docs, items):
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return exact(D.benchmark_overlap(spark, str(tmp_path)))


def exact(overlap):
    return sorted(map(tuple, overlap.drop("close_items").collect()), key=repr)


def test_overlap_equals_a_plain_search(spark, tmp_path):
    a = " ".join(f"a{i}" for i in range(30))
    items = [(1, a), (2, "a5 a6 a7 a8 a9 a10 a11 a12 a13 a14 a15 a16 a17 other"), (3, "Short item"),
             (10, "one"), (4, None), (5, " .. "), (None, "nobody's child"), (1, a),
             (6, "the the the the the the the the the the the the the the"), (7, "never seen")]
    docs = [(1, f"x {a} y"), (2, "A5, A6-a7 a8 a9 a10 a11 a12 a13 a14 a15 a16 a17!"), (3, "short. ITEM short item"),
            (4, None), (5, ""), (6, "the " * 40), (7, " ".join(f"a{i}" for i in range(12))),
            (8, "nobody's child"), (None, "one"), (9, "x " * 300 + "one"), (1, f"x {a} y"), (1, "other text"),
            (11, f"{a} {a} gap {a}"), (12, "Ünal École one")]
    assert result(spark, tmp_path, docs, items) == plain_overlap(docs, items)


def test_changed_passages_are_found_by_their_rarest_terms(spark):
    # Made-up passages: every fourth word changed, a word inserted after every third, or shuffled apart.
    item = [f"a{i}" for i in range(60)]
    changed = [f"new{i}" if i % 4 == 3 else w for i, w in enumerate(item)]
    inserted = [x for i, w in enumerate(item[13:39]) for x in ([w, f"in{i}"] if i % 3 == 2 else [w])]
    apart = [x for w in item for x in [w, *["gap"] * 12]]
    texts = {1: ["start"] * 50 + changed + ["end"] * 50, 2: inserted, 3: apart, 4: item[:4], 5: item, 6: None}
    docs = spark.createDataFrame([(i, t and " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "gap end"), (9, None)], "item_id long, text string")
    found = {r.doc.id: r for r in D.close_passages(docs, items).collect()}
    assert {(i, r.item_id) for i, r in found.items()} == {(1, "7"), (2, "7"), (5, "7")}
    assert 50 <= found[1].lo < found[1].hi <= 110
    exact = {r.doc.id: r.n_hit for r in D.contamination(docs, items.where("item_id = 7")).collect()}
    assert exact == {1: 0, 2: 0, 3: 0, 4: 0, 5: 60, 6: 0}


def test_documents_list_the_items_they_resemble(spark, tmp_path):
    # Made-up passages: one as it is, one with every fourth word changed, and a text of its own.
    item = [f"a{i}" for i in range(60)]
    texts = {1: item, 2: [f"new{i}" if i % 4 == 3 else w for i, w in enumerate(item)], 3: ["own"] * 30, 4: None}
    docs = [(i, t and " ".join(t)) for i, t in texts.items()]
    result(spark, tmp_path, docs, [(7, " ".join(item)), (None, " ".join(item)), (8, "own text")])
    rows = D.benchmark_overlap(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_hit, r.close_items) for r in rows} == {1: (60, ["7"]), 2: (0, ["7"]), 3: (0, []), 4: (0, [])}


def test_given_tables(spark, data_root, odd):
    for data_dir in (os.path.join(data_root, "sf0.01"), odd):
        docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()]
        items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text").collect()]
        got = exact(D.benchmark_overlap(spark, data_dir))
        assert got == plain_overlap(docs, items)


def test_dropping_keeps_columns_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, "p q r")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "p q r"), (2, "p q"), (None, None)], "doc_id long, text string")
    docs = docs.withColumns({"doc": F.lit(1), "term": F.lit("t"), "pos": F.lit(0)})
    kept = D.drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, None]
    assert D.drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0
