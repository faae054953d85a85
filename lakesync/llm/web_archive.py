"""A web archive that stores equal payloads once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.session import new_work_dir
from lakesync.sources.folder import read_table

# Shorter payloads are always written as responses: a revisit record would save nothing.
REVISIT_BYTES = 1000


def header_line(name: str, value: Column) -> Column:
    """``name: value`` with its line end; no line where the value is NULL."""
    # A line break inside a value would start another header.
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) under ``path`` as record headers and payloads.

    ``headers`` has each record's exact WARC header block and the SHA-256 address of its
    payload; ``payloads`` has the bytes of every address once. Of pages with equal payloads of
    at least ``REVISIT_BYTES``, the one with the largest page_id is the response and the
    others revisit it. Fully equal rows with that page_id are all responses. A NULL html is an
    empty payload, a NULL url gives a record without target, and a NULL page_id ranks last.
    ``date`` is when the pages were captured (now, if not given; UTC if without time zone).
    """
    captured = date or datetime.now(timezone.utc)
    captured = captured.astimezone(timezone.utc) if captured.tzinfo else captured
    records = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
               .withColumn("address", F.sha2("payload", 256)))
    small = F.octet_length("payload") < REVISIT_BYTES
    newest = records.groupBy("address").agg(F.max("page_id").alias("response_id"))
    described = (records.select("page_id", "url", "address", F.sha1("payload").alias("sha1"),
                                F.octet_length("payload").alias("size"), small.alias("small"))
                 .join(newest, "address"))
    revisit = ~F.col("small") & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        header_line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header_line("WARC-Record-ID", record_id(F.col("page_id"))),
        header_line("WARC-Date", F.lit(captured.strftime("%Y-%m-%dT%H:%M:%SZ"))),
        header_line("WARC-Target-URI", F.col("url")),
        header_line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        header_line("WARC-Refers-To", F.when(revisit, record_id(F.col("response_id")))),
        header_line("WARC-Profile", F.when(revisit, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        header_line("Content-Length", F.when(revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"))
    described.select("page_id", F.encode(header, "UTF-8").alias("header"), "address").write.parquet(f"{path}/headers")
    # An address meets its rows in one task each, without their duplicates: partial
    # aggregation keeps one payload per address and task before anything is moved.
    (records.select("address", "payload").dropDuplicates(["address"])
     .write.parquet(f"{path}/payloads"))


def header_value(name: str) -> Column:
    return F.nullif(F.regexp_extract(F.col("head"), rf"\r\n{name}: ([^\r\n]*)", 1), F.lit(""))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: header fields, exact ``header`` bytes and full ``payload``.

    Payload bytes are checked against their address; a damaged payload fails the read.
    """
    payloads = (spark.read.parquet(f"{path}/payloads")
                .withColumn("payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload"))
                            .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))))))
    page = r"^<urn:page:(-?\d+)>$"
    return (spark.read.parquet(f"{path}/headers").join(payloads, "address")
            .withColumn("head", F.decode("header", "UTF-8"))
            .select("page_id", "header", "payload",
                    header_value("WARC-Type").alias("record_type"),
                    header_value("WARC-Target-URI").alias("url"),
                    F.regexp_extract(header_value("WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("payload_digest"),
                    F.regexp_extract(header_value("WARC-Refers-To"), page, 1).try_cast("long").alias("refers_to")))


def warc_records(records: DataFrame) -> DataFrame:
    """Complete WARC records as bytes: the header, the payload of responses, two line ends."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return records.select("page_id", F.concat("header", body, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe what each record holds."""
    path = new_work_dir(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages", "page_id", "url", "html"), path)
    return read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")
