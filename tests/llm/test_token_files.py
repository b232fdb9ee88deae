import numpy as np
import pytest

from tidepool.llm.token_files import token_counts


def plain_counts(name, ids, separator):
    out, start = [], 0
    for i, x in enumerate([*ids, separator]):
        if x == separator and (i < len(ids) or start < i):
            out.append((name, len(out), start, i - start))
            start = i + 1
    return out


@pytest.fixture
def small_splits(spark):
    """Files are cut into splits of 100 bytes, as large files are into larger ones."""
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in usual:
        spark.conf.set(k, 100)
    yield
    for k, v in usual.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("width, separator, pieces", [
    (4, 50256, 7), (2, 50256, 1000), (4, 50256, 1), (4, 0, 3), (4, 0, 1), (2, 0, 1), (4, 2, 2), (1, 9, 2),
])
def test_counts_equal_a_plain_split(spark, tmp_path, small_splits, width, separator, pieces):
    rng = np.random.default_rng(3)
    # Ids that share bytes with the separator, so that it also shows where no token starts.
    others = [1, 2 << 8, 3, 50256 >> 8, 80 << 8, 5] if width > 1 else [1, 2, 3, 4, 5, 6]
    want = []
    for name in "abcdef":
        ids = rng.choice([*others, separator], 400, p=[0.15] * 6 + [0.1]).tolist()
        ids += {"a": [separator], "b": [5], "c": [separator] * 3, "d": [1, 3]}.get(name, [])
        # Some files end with a part of an id, which may look like that of a separator.
        rest = {"b": b"\x00", "c": separator.to_bytes(width, "little"), "e": b"\x07"}.get(name, b"")[:width - 1]
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, f"<u{width}").tobytes() + rest)
        want += plain_counts(name, ids, separator)
    (tmp_path / "empty.bin").write_bytes(b"")
    (tmp_path / "h.bin").write_bytes(b"\x01" * (width - 1))
    got = [(r.file[-5], r.document, r.first_token, r.n_tokens)
           for r in token_counts(spark, str(tmp_path), separator, width, pieces).collect()]
    assert sorted(got) == want
