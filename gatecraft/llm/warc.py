"""Write web pages to WARC archives and read them back, checking every record's place.

An archive is split at each ``WARC/1.0`` line, so that many tasks can read one
file. A page may hold such a line as well. So each split point is only a
candidate: its header says how long the record is, and with that where the next
one begins. A record counts only if the chain of these links leads to it from
the start of the file.

Where a record ends exactly at the next candidate, the link needs no search.
Such runs of records form segments, and only the links between segments are
followed, by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatecraft.llm.common import stored, whole_text

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MIN_REVISIT_BYTES = 1000


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page; each partition becomes one archive in ``folder``.

    Of pages with equal content of at least 1000 bytes, the one with the largest
    key is a ``response``. The others are ``revisit`` records, which name it
    and have no content. A null page is empty.
    """
    pages = pages.select(F.col(key).cast("string").alias("id"), F.col(key).alias("key"),
                         F.col(url).cast("string").alias("url"), whole_text(html).alias("body")).select(
        "*", F.octet_length("body").alias("size"), F.sha1(F.col("body").cast("binary")).alias("digest"))
    shared = stored(
        pages.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
        .select("digest", "original"), "repeated-pages")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("key"))

    def line(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("body")))
    record = F.concat(
        F.lit(MAGIC), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        line("WARC-Refers-To", F.when(revisit, F.concat(
            F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    pages.join(shared, "digest", "left").select(record.alias("value")).write.option(
        "lineSep", GAP).option("compression", "none").text(folder)


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("head", rf"(?:^|\r\n){name}: {pattern}", 1)
    return F.when(found != "", found)


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What lies between the candidates, in order within each block of a file."""
    text = spark.read.option("lineSep", MAGIC).text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")


def _parsed(chunks: DataFrame) -> DataFrame:
    """Header fields, content and the record's length as its header states it."""
    return (
        chunks.withColumn("head", F.substring_index("value", GAP, 1))
        .withColumn("length", F.octet_length("head") + 2 * len(GAP)
                    + _field("Content-Length", r"([0-9]{1,18})(?![0-9])").cast("bigint"))
        .withColumn("payload", F.expr(
            f"substring(value, char_length(head) + {len(GAP) + len(HTTP_HEAD) + 1},"
            f" char_length(value) - char_length(head) - {2 * len(GAP) + len(HTTP_HEAD)})"))
        .select(
            "*", _field("WARC-Type", r"([^\r]*)").alias("record_type"),
            _field("WARC-Record-ID", r"<urn:page:([^>\r]*)>").alias("id"),
            _field("WARC-Target-URI", r"([^\r]*)").alias("url"),
            _field("WARC-Refers-To", r"<urn:page:([^>\r]*)>").alias("refers_to"),
            _field("WARC-Payload-Digest", r"sha1:([^\r]*)").alias("stated_digest"),
            _field("Payload-Length", r"([0-9]*)").cast("bigint").alias("stated_bytes")))


FIELDS = ("id", "url", "record_type", "refers_to", "stated_digest", "stated_bytes")


def _content(records: DataFrame) -> DataFrame:
    """Size and digest of the content that was read; a revisit has those of the page it names."""
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "*", F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(
            F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"))


def _reached(links: DataFrame) -> DataFrame:
    """Where the chain from the start of each file enters each segment: file, segment, entry.

    ``links`` has the one link that leaves each segment: file, segment, target, entry.
    """
    starts = links.select("file", F.lit(0).cast("bigint").alias("segment")).distinct()
    reached = stored(starts, "reached")
    jump = links.select("file", "segment", "target")
    while True:
        more = stored(reached.union(reached.join(jump, ["file", "segment"]).select(
            "file", F.col("target").alias("segment"))).distinct(), "reached")
        if more.count() == reached.count():
            break
        reached = more
        jump = stored(jump.join(jump.select(
            "file", F.col("segment").alias("target"), F.col("target").alias("next")), ["file", "target"]
        ).select("file", "segment", F.col("next").alias("target")), "jumps")
    return links.join(reached, ["file", "segment"])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the chain from the start of their file reaches.

    Returns id, url, record_type, refers_to, stated_digest, stated_bytes,
    payload_bytes and payload_digest; the last two are computed from what was
    read. Text inside a page that looks like a record is part of that page. A
    page without a key has a record without an id.
    """
    step = len(MAGIC)
    read = stored(_content(_parsed(_chunks(spark, folder))).select(
        "file", "block", "row", F.octet_length("value").alias("bytes"), "length", *FIELDS,
        "payload_bytes", "payload_digest"), "archive-records")
    # The text before the first candidate of a file is empty and begins the first segment.
    whole = F.coalesce(F.col("length") == F.col("bytes"), F.col("bytes") == 0)
    read = read.withColumn("broken", F.when(whole, 0).otherwise(1))
    in_block = Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = read.groupBy("file", "block").agg(
        F.sum(F.col("bytes") + step).alias("size"), F.sum("broken").alias("breaks")).select(
        "file", "block", F.coalesce(F.sum("size").over(in_file), F.lit(0)).alias("start"),
        F.coalesce(F.sum("breaks").over(in_file), F.lit(0)).alias("first"))
    placed = (
        read.withColumn("at", F.coalesce(F.sum(F.col("bytes") + step).over(in_block), F.lit(0)))
        .withColumn("nth", F.coalesce(F.sum("broken").over(in_block), F.lit(0)))
        .join(before, ["file", "block"])
        .withColumn("at", F.col("at") + F.col("start")).withColumn("segment", F.col("nth") + F.col("first"))
        .drop("nth", "start", "first"))
    placed = stored(placed, "placed-records")
    ends = placed.where("broken = 1")
    if ends.isEmpty():
        return placed.where("record_type is not null").select(*FIELDS, "payload_bytes", "payload_digest")
    links = stored(
        ends.select("file", "segment", (F.col("at") + F.col("length") + step).alias("entry")).join(
            placed.select("file", F.col("at").alias("entry"), F.col("segment").alias("target")),
            ["file", "entry"], "left").where("entry is not null"), "segment-links")
    reached = stored(_reached(links), "reached-segments")
    entries = reached.select("file", F.col("target").alias("segment"), "entry").union(
        placed.select("file", F.lit(0), F.lit(0)).distinct())
    good = placed.join(entries, ["file", "segment"]).where("at >= entry and record_type is not null")
    simple = good.where("broken = 0").select(*FIELDS, "payload_bytes", "payload_digest")
    # A record that is longer than its chunk goes on in the chunks before the next record.
    owner = good.where("broken = 1").select("file", "segment", F.col("at").alias("owner"),
                                            (F.col("at") + F.col("length") + step).alias("end"))
    last = placed.groupBy("file").agg(F.max("segment").alias("last"))
    spans = owner.join(reached.select("file", "segment", "target"), ["file", "segment"], "left").join(
        last, "file").select("file", "owner", "end", F.explode(F.sequence(
            "segment", F.coalesce("target", "last"))).alias("segment"))
    parts = placed.join(spans, ["file", "segment"]).where("at >= owner and at < end").select(
        "file", "block", "row", "at", "owner")
    joined = (
        _chunks(spark, folder).join(stored(parts, "record-parts"), ["file", "block", "row"])
        .groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value")))
    return simple.union(_content(_parsed(joined)).select(*FIELDS, "payload_bytes", "payload_digest"))
