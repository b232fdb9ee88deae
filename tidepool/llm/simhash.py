"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; two documents are linked if at most ``radius`` of them differ.
Equal fingerprints are merged first. The others are sorted into tiles by how many bits are set
in each quarter of the fingerprint: those four counts change by at most one per flipped bit,
so only tiles whose counts differ by ``radius`` or less in total can hold a linked pair, and
all other pairs of tiles are skipped. What remains is compared with exclusive-or and bit
counts over whole arrays. No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidepool.llm.columns import document_key, stored, without
from tidepool.llm.components import connected_components
from tidepool.operators.relational import broadcast_if_bounded
from tidepool.sources.tables import load_table

QUARTERS = 4
QUARTER_BITS = 16
#: Compared at once: rows and columns of a block of fingerprints.
BLOCK = (256, 8192)


def fingerprint_of(text: bytes | None, width: int) -> int:
    """The SimHash of a UTF-8 text's shingles of ``width`` words, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    n = len(words) - width + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for part in np.split(hashes, range(1 << 16, n, 1 << 16)):
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """SimHash of each text: bit i is set if it is set in over half of the shingles' XXH64."""

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint_of(t, width)).astype("int64")

    return simhash(F.coalesce(text.cast("binary"), F.lit(b"")))


def merged(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over the links ``a[i], b[i]``."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        for end in (a, b):
            np.minimum.at(label, label[end], low)
            np.minimum.at(label, end, low)
        label = label[label]
    return label


def links_in_tile(home: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all of ``home`` and ``guests`` that pairs within the radius connect.

    Pairs of two guests are left to their own tile. Only one link per fingerprint is
    returned, as a dense group would have the square of its size.
    """
    every = np.concatenate([home, guests])
    label = np.arange(len(every))
    rows, columns = BLOCK
    for i in range(0, len(home), rows):
        for j in range(i, len(every), columns):
            near = np.bitwise_count(home[i:i + rows, None] ^ every[None, j:j + columns]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            if len(a := a[keep := a < b]):
                label = merged(len(every), np.append(a, np.arange(len(every))), np.append(b[keep], label))
    moved = label != np.arange(len(every))
    return every[moved], every[label[moved]]


def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``tile``, cut anew so that each frame holds whole tiles."""
    rest = []
    for batch in batches:
        if len(batch) and (last := batch["tile"].iat[-1]) != batch["tile"].iat[0] or (
            rest and len(batch) and rest[0]["tile"].iat[0] != last
        ):
            cut = batch["tile"].searchsorted(last)
            yield pd.concat([*rest, batch[:cut]])
            rest, batch = [], batch[cut:]
        if len(batch):
            rest.append(batch)
    if rest:
        yield pd.concat(rest)


def near_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fp``) that connect all near ones."""
    counts = [
        F.bit_count(F.shiftrightunsigned("fp", QUARTER_BITS * i).bitwiseAND((1 << QUARTER_BITS) - 1))
        for i in range(QUARTERS)
    ]
    # Room for the radius on both sides keeps one count's change out of the next one's digits.
    base = QUARTER_BITS + 2 * radius + 1
    tile = sum((c + radius) * base**i for i, c in enumerate(counts))
    steps = {
        sum(d * base**i for i, d in enumerate(change))
        for change in product(range(-radius, radius + 1), repeat=QUARTERS)
        if sum(map(abs, change)) <= radius
    }
    homes = fingerprints.select("fp", tile.cast("long").alias("home"))
    placed = homes.select(
        "fp", "home",
        F.explode(F.array(*(F.col("home") + s for s in sorted(steps) if s >= 0))).alias("tile"),
    )
    # At most (QUARTER_BITS + 1) ** QUARTERS tiles exist, whatever the number of documents.
    placed = placed.join(
        broadcast_if_bounded(homes.select(F.col("home").alias("tile")).distinct()), "tile", "left_semi"
    ).select("tile", (F.col("tile") != F.col("home")).alias("guest"), "fp")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in tiles(batches):
            fp, guest = frame["fp"].to_numpy().view(np.uint64), frame["guest"].to_numpy()
            starts = np.flatnonzero(np.diff(frame["tile"].to_numpy(), prepend=-1))
            found = [
                links_in_tile(fp[i:j][~guest[i:j]], fp[i:j][guest[i:j]], radius)
                for i, j in zip(starts, [*starts[1:], len(fp)], strict=True)
            ]
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            yield pd.DataFrame({"a": a, "b": b})

    return (
        placed.repartition("tile").sortWithinPartitions("tile").mapInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """Rows ``doc, fp, component_id``: the smallest id among the documents linked to each.

    NULL and empty texts have the fingerprint zero and are linked like any others. Repeated
    rows and repeated ids are separate documents; a NULL id is never the smallest unless all
    ids of a group are NULL. An empty table gives an empty result.
    """
    marked = stored(
        docs.select(document_key().alias("doc"), fingerprint(F.col("text"), width).alias("fp")),
        "simhash-fingerprints", batch_rows=1000,
    )
    firsts = stored(marked.groupBy("fp").agg(F.min("doc.id").alias("first")), "simhash-distinct")
    roots = connected_components(near_links(firsts.select("fp"), radius))
    member = firsts.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root")
    )
    # Stored before the join, so that a very large group can be split over several tasks there.
    smallest = stored(
        member.groupBy("root").agg(F.min("first").alias("component_id")), "simhash-smallest"
    )
    return marked.join(member.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    docs = load_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_duplicates(docs).select(
        F.col("doc.id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, with the columns it came with: the one of the smallest id."""
    groups = stored(near_duplicates(docs.select("doc_id", "text")), "simhash-groups")
    # Smallest id first, NULL ids last; of one id, the smallest text hash.
    order = F.struct(F.col("doc.id").isNull().alias("last"), "doc")
    chosen = stored(groups.groupBy("root").agg(F.min(order)["doc"].alias("keep")), "simhash-chosen")
    dropped = groups.join(chosen, "root").where(~F.col("doc").eqNullSafe(F.col("keep")))
    rest = without(docs, dropped.select("doc").distinct())
    # A row that is repeated whole has one key; of its copies one stays, too.
    copies = stored(groups.groupBy("doc").count().where("count > 1").select("doc"), "simhash-copies")
    rows = rest.select(F.struct("*").alias("row"), document_key().alias("doc"))
    repeated = rows.join(broadcast_if_bounded(copies), "doc", "left_semi").dropDuplicates(["doc"])
    return without(rest, copies).union(repeated.select("row.*"))
