import os
import random

from pyspark.sql import functions as F

from tidepool.llm import line_dedup as L


def words(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def cleaned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r.row.doc_id: r.text for r in L.deduplicated(docs).collect()}


def test_later_runs_go_and_the_first_stays(spark):
    long, parts = words("p", 60), [words("q", 20), words("r", 15), words("s", 20)]
    out = cleaned(spark, [
        (1, f"{words('a', 30)}\n{long}\nend one"),
        (2, f"start\n{long}\n\nend two"),
        (3, "\n".join(["top", *parts, "tail"])),
        (4, "\n".join(["other", parts[0], "", parts[1], parts[2], "different"])),
        (5, "\n".join([long, "mid", long])),
        (6, "short line\nshort line\nshort line"),
        (7, f"{long}\n{parts[0]}"),
    ])
    assert out[1] == f"{words('a', 30)}\n{long}\nend one"
    assert out[2] == "start\n\nend two"
    assert out[3] == "\n".join(["top", *parts, "tail"])
    assert out[4] == "other\ndifferent"
    assert out[5] == "mid"
    assert out[6] == "short line\nshort line\nshort line"
    assert out[7] == parts[0]


def test_whole_runs_go_whatever_surrounds_them(spark):
    rows, n = [], 60
    for k in range(n):
        run = [words(f"r{k}x", 40), words(f"s{k}x", 40)]
        for copy in (0, n):
            own = [words(f"{side}{k + copy}x", 10) for side in "ab"]
            rows.append((k + copy, "\n".join([own[0], *run, own[1]])))
    out = cleaned(spark, rows)
    for k in range(n):
        assert out[k] == rows[2 * k][1]
        assert out[k + n] == "\n".join([words(f"a{k + n}x", 10), words(f"b{k + n}x", 10)])


def test_a_common_line_does_not_hide_the_passage_around_it(spark):
    rows, n = [(-1, "\n".join(words(f"c{k}x", 50) for k in range(40)))], 40
    for k in range(n):
        passage = [words(f"a{k}x", 20), words(f"c{k}x", 50), words(f"b{k}x", 20)]
        for i in (k, k + n):
            rows.append((i, "\n".join([words(f"s{i}x", 60), *passage, words(f"t{i}x", 60)])))
    out = cleaned(spark, rows)
    for k in range(n):
        assert out[k + n] == "\n".join([words(f"s{k + n}x", 60), words(f"t{k + n}x", 60)])
        assert [x.split()[0] for x in out[k].split("\n")] == [f"s{k}x0", f"a{k}x0", f"b{k}x0", f"t{k}x0"]


def test_every_repeated_run_goes_as_in_a_plain_search(spark):
    pick = random.Random(5)
    lines = [words(f"w{i}x", pick.choice([1, 4, 9, 15, 24, 30, 55])) for i in range(40)]
    passages = [pick.choices(lines, k=pick.randint(2, 9)) for _ in range(30)]
    texts = []
    for i in range(250):
        text = []
        for k in range(pick.randint(1, 6)):
            text += pick.choice(passages) if pick.random() < 0.6 else [words(f"own{i}k{k}x", pick.randint(1, 40))]
        texts.append(text)
    out = cleaned(spark, [(i, "\n".join(text)) for i, text in enumerate(texts)])
    runs, seen = set(), set()
    for i, text in enumerate(texts):
        repeated = set()
        for lo in range(len(text)):
            for hi in range(lo + 1, len(text) + 1):
                run = tuple(text[lo:hi])
                if sum(len(x.split()) for x in run) >= 50:
                    if run in runs:
                        repeated.update(range(lo, hi))
                    runs.add(run)
        kept = out[i].split("\n") if out[i] else []
        must_stay = [x for k, x in enumerate(text) if x not in seen and x not in text[:k]]
        may_stay = [x for k, x in enumerate(text) if k not in repeated]
        rest = iter(may_stay)
        assert all(x in rest for x in kept), i
        rest = iter(kept)
        assert all(x in rest for x in must_stay), i
        seen.update(text)


def test_periodic_lines_keep_one_copy(spark):
    a, b = words("a", 30), words("b", 30)
    out = cleaned(spark, [(1, "\n".join([a, b] * 6)), (2, "\n".join([b, a] * 4)), (None, a), (3, None), (4, "")])
    assert out == {1: f"{a}\n{b}", 2: "", None: a, 3: None, 4: ""}


def test_ids_may_be_texts_or_large_numbers(spark):
    long = words("p", 60)
    for kind, ids in [("string", ["b", "a", "", None]), ("long", [2**62 + 1, 2**62, 5, None])]:
        rows = [(ids[0], long), (ids[1], f"own\n{long}"), (ids[2], "short"), (ids[3], f"{long}\nend")]
        docs = spark.createDataFrame(rows, f"doc_id {kind}, text string")
        out = L.drop_repeated_lines(spark, docs, "")
        assert out.schema == docs.schema
        assert {r.doc_id: r.text for r in out.collect()} == {
            ids[0]: "", ids[1]: f"own\n{long}", ids[2]: "short", ids[3]: "end"}


def test_no_long_run_occurs_twice_in_the_given_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    before = docs.collect()
    after = {r.doc_id: r.text for r in L.drop_repeated_lines(spark, docs, "").collect()}
    assert len(after) == len(before)
    lines = lambda texts: [x for t in texts for x in t.split("\n") if len(x.encode().split()) >= 50]
    kept = lines(after.values())
    assert len(kept) == len(set(kept))
    assert set(kept) == set(lines(r.text for r in before))


def test_odd_tables(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).withColumns({"cut": F.lit(1), "runs": F.lit(2)})
    out = L.drop_repeated_lines(spark, docs, "")
    assert out.schema.simpleString() == docs.schema.simpleString()
    assert out.count() == docs.count()
    assert L.drop_repeated_lines(spark, docs.limit(0), "").count() == 0
