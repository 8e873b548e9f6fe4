"""A content-addressed WARC archive: payload bytes once, record headers apart.

``payloads`` holds every distinct payload once under its SHA-256 digest.  ``records``
holds the exact header of every record and the digest of its payload.  Joining the two
gives the original records back, and every digest is computed anew from the stored
bytes.  Copies of a payload are collapsed before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.storage import written

HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


@dataclass
class Archive:
    """Where an archive's two tables are."""

    payloads: str
    records: str


def _header(kind: Column, refers_to: Column, date: str) -> Column:
    """The header of a WARC 1.1 record, up to and with its empty line."""
    def record_id(page: Column) -> Column:
        return F.concat(F.lit("<urn:x-page:"), page.cast("string"), F.lit(">"))

    length = F.lit(len(HTTP_HEADER)) + F.when(kind == "revisit", 0).otherwise(F.col("payload_bytes"))
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(kind == "revisit", F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(kind == "revisit", F.concat(F.lit("WARC-Refers-To: "), record_id(refers_to))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Archives one record per row of ``pages`` under ``path``.

    Of the records with equal payloads of at least ``least_bytes``, the one with the
    largest id is a response and the others revisit it; smaller payloads are always
    responses.  A null payload is empty, a null url has no target line, and rows that
    share the largest id are all responses.  A null id counts as the smallest and
    has no record id line.
    """
    payload = F.coalesce(F.encode(F.col(payload_column), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    facts = rows.select("id", "url", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("sha1"), F.unhex(F.sha2("payload", 256)).alias("digest"))
    facts = written(facts, "facts")
    newest = facts.groupBy("digest").agg(F.max("id").alias("stored"))

    archive = Archive(f"{path}/payloads", f"{path}/records")
    placed = facts.join(newest, "digest")
    revisits = (F.col("payload_bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("stored"))
    kind = F.when(revisits, "revisit").otherwise("response")
    placed.select(_header(kind, F.col("stored"), date).alias("header"), "digest").write.parquet(archive.records)

    stored = rows.groupBy(F.unhex(F.sha2("payload", 256)).alias("digest")).agg(F.first("payload").alias("payload"))
    stored.write.option("compression", "zstd").parquet(archive.payloads)
    return archive


def _field(name: str) -> Column:
    # Only CR and LF end a field; other line separators may stand in a URL.
    found = F.regexp_extract("header", rf"(?s)\r\n{name}: (.*?)\r\n", 1)
    return F.when(found != "", found)


def _page(name: str) -> Column:
    return F.regexp_extract(_field(name), "(?s)^<urn:x-page:(.*)>$", 1)


def read_archive(spark: SparkSession, archive: Archive) -> DataFrame:
    """One row per record: its header's fields, the exact ``header`` and ``record`` bytes, and the full ``payload``.

    A revisit's payload is that of the record it refers to; its own bytes end with
    the HTTP header.  ``verified`` says whether the stored bytes still have the
    digest that they are kept under.
    """
    payloads = spark.read.parquet(archive.payloads).select(
        "digest", "payload", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"), (F.unhex(F.sha2("payload", 256)) == F.col("digest")).alias("verified")
    )
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (
        spark.read.parquet(archive.records)
        .join(payloads, "digest")
        .select(
            _page("WARC-Record-ID").alias("record_id"), _field("WARC-Type").alias("record_type"), _page("WARC-Refers-To").alias("refers_to"),
            _field("WARC-Target-URI").alias("url"), "payload_bytes", "payload_digest", "verified", "header", "payload",
        )
        .withColumn("record", F.concat(F.encode(F.concat("header", F.lit(HTTP_HEADER)), "UTF-8"), block, F.lit(b"\r\n\r\n")))
    )
