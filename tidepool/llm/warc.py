"""Writing pages to WARC archives and reading them back.

The text "WARC/1.1" may also stand inside a page, so a reader that splits an archive there
finds false records. Each place is therefore only a candidate, with the offset at which its
record would end. A record is real if it can be reached from the start of the file over these
offsets. Candidates that follow each other without a gap are first joined into segments;
then all segments double the length of their jumps in each round, so the number of rounds is
logarithmic in the number of false starts, not of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.columns import stored
from tidepool.operators.relational import broadcast_if_bounded
from tidepool.session import scratch_path
from tidepool.sources.tables import load_table

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, 40 bits at a time."""
    digest = F.sha1(payload)
    parts = (F.conv(F.substring(digest, i, 10), 16, 32) for i in (1, 11, 21, 31))
    digits = F.concat(*(F.lpad(p, 8, "0") for p in parts))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def record_text(refers_to: Column) -> Column:
    """A page's record, without the gap that follows it."""
    revisit = refers_to.isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(GAP),
    )
    body = F.when(revisit, http).otherwise(F.concat(http, F.col("html")))
    # Control characters and blanks would break the header line apart.
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def urn(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    return F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("WARC-Refers-To", F.when(revisit, urn(refers_to))),
        line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit(GAP), body,
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to gzip files.

    Of the pages with equal payloads of at least ``min_bytes`` the one of the largest id is
    stored whole, the others refer to it. A NULL payload is an empty one. Rows that share the
    largest id are all stored whole; a NULL id is smaller than any other.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn(
        "digest", payload_digest(F.col("html"))
    )
    kept = (
        rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies"))
        .where("copies > 1 AND kept_id IS NOT NULL").select("digest", "kept_id")
    )
    other = ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    rows.join(broadcast_if_bounded(kept), "digest", "left").select(
        record_text(F.when(other, F.col("kept_id"))).alias("value")
    ).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def candidates(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``file, start, next, after, chunk``: what lies between one magic and the next.

    ``start`` is the offset of the magic, ``next`` that of the one behind it, and ``after`` the
    offset where the next record starts if this is one. ``chunk`` is the text after the magic.
    """
    chunks = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("chunk"),
    )
    in_order = Window.partitionBy("file").orderBy("block", "place")
    end = F.sum(F.octet_length("chunk") + len(MAGIC)).over(in_order)
    head = F.octet_length(F.substring_index("chunk", GAP, 1)) + len(GAP)
    length = F.regexp_extract(F.substring_index("chunk", GAP, 1), r"(?i)(?:^|\n)Content-Length: *(\d{1,18})\r?(?:\n|$)", 1)
    return chunks.withColumn("next", end - len(MAGIC)).select(
        "file", (F.col("next") - F.octet_length("chunk") - len(MAGIC)).alias("start"), "next", "chunk",
        head.alias("head"),
        length.try_cast("long").alias("length"),
    ).where("start >= 0").select(
        "file", "start", "next", "chunk", "head", "length",
        (F.col("start") + len(MAGIC) + F.col("head") + F.col("length") + len(GAP)).alias("after"),
    )


def reachable(places: DataFrame) -> DataFrame:
    """The rows ``file, start`` of ``places`` that the chain from each file's start reaches."""
    targets = places.where("after <> next").select("file", F.col("after").alias("start")).distinct()
    in_order = Window.partitionBy("file").orderBy("start")
    heads = places.join(targets.withColumn("target", F.lit(True)), ["file", "start"], "left").withColumn(
        "head", F.col("target").isNotNull() | ~F.lag("after").over(in_order).eqNullSafe(F.col("start"))
    )
    marked = stored(
        heads.select(
            "file", "start", "after",
            F.last(F.when(F.col("head"), F.col("start")), ignorenulls=True).over(in_order).alias("segment"),
        ),
        "warc-segments",
    )
    jumps = marked.groupBy("file", "segment").agg(F.max_by("after", "start").alias("to"))
    reached = jumps.where("segment = 0").select("file", "segment")
    count, before = reached.count(), -1
    while count != before:
        step = reached.join(jumps, ["file", "segment"]).select("file", F.col("to").alias("segment"))
        reached = stored(
            reached.union(step.join(jumps, ["file", "segment"], "left_semi")).distinct(), "warc-reached"
        )
        onward = jumps.select("file", F.col("segment").alias("to"), F.col("to").alias("far"))
        jumps = stored(
            jumps.join(onward, ["file", "to"], "left").select("file", "segment", F.coalesce("far", "to").alias("to")),
            "warc-jumps",
        )
        count, before = reached.count(), count
    return marked.join(reached, ["file", "segment"], "left_semi").select("file", "start")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``: header fields, ``payload`` and its digest.

    Columns ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``
    (NULL for revisits). Size and digest are those of the full payload: of a response they
    are computed anew from what was read.
    """
    found = stored(candidates(spark, path), "warc-candidates")
    places = found.select("file", "start", "next", "after")
    real = reachable(places).withColumn("real", F.lit(True))
    in_order = Window.partitionBy("file").orderBy("start")
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(in_order)
    # A page that holds the magic itself was cut there; its pieces are joined again. They are
    # few, so that usually no other page is moved for them.
    cut = stored(
        places.join(real, ["file", "start"], "left").withColumn("owner", owner)
        .where("NOT (coalesce(real, false) AND after <= next)").select("file", "start", "owner", "real"),
        "warc-cut",
    )
    cut = broadcast_if_bounded(cut)
    whole = found.join(cut, ["file", "start"], "left_anti").select("chunk", "head", "length")
    pieces = F.transform(F.array_sort(F.collect_list(F.struct("start", "chunk"))), lambda x: x["chunk"])
    joined = found.join(cut, ["file", "start"]).groupBy("file", "owner").agg(
        F.array_join(pieces, MAGIC).alias("chunk"), F.max(F.when(F.col("real"), F.col("head"))).alias("head"),
        F.max(F.when(F.col("real"), F.col("length"))).alias("length"),
    ).where("head IS NOT NULL").select("chunk", "head", "length")
    header = F.substring_index("chunk", GAP, 1)
    block = F.substring(F.col("chunk").cast("binary"), F.col("head") + 1, F.col("length")).cast("string")
    records = whole.union(joined).select(header.alias("header"), block.alias("block"))

    def field(name: str, value: str = "(.*?)", of: str = "header") -> Column:
        text = F.regexp_extract(of, rf"(?:^|\n){name}: {value}\r?(?:\n|$)", 1)
        return F.when(text != "", text)

    http = F.octet_length(F.substring_index("block", GAP, 1)) + len(GAP)
    response = F.col("record_type") == "response"
    return records.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").cast("long").alias("page_id"),
        field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*)>").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest", "sha1:(.*?)").alias("digest"),
        field("Content-Length", r"(\d+)", "block").cast("long").alias("full_bytes"),
        F.substring(F.col("block").cast("binary"), http + 1, F.octet_length("block")).alias("body"),
    ).select(
        "page_id", "url",
        F.when(response, F.octet_length("body").cast("long")).otherwise(F.col("full_bytes")).alias("payload_bytes"),
        F.when(response, payload_digest(F.col("body"))).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type", "refers_to", F.when(response, F.col("body")).alias("payload"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    path = scratch_path(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    return read_archives(spark, path).drop("url", "payload")
