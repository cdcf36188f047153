"""Content-addressed archive of web records.

Each payload is stored once, under the SHA-256 of its bytes.  The exact header
block of every record is kept apart, with the digest of its payload.  Joining
the two restores the original records byte for byte.  The first record of a
payload is a ``response``; later ones are ``revisit`` records that name it.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.session import run_folder
from stockpulse.sources.tables import read_table

RESPONSE, REVISIT = "response", "revisit"
MIN_SHARED_BYTES = 100  # smaller payloads cost less than a reference to another record
END_OF_RECORD = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BYTES_AT_ONCE = 1 << 24  # of records that a reading task hands on together


def records_of(pages: DataFrame, id_col: str, url_col: str, body_col: str,
               min_shared_bytes: int = MIN_SHARED_BYTES, captured_at: Column | None = None) -> DataFrame:
    """One record per row: ``record_id, record_type, refers_to, digest, header, payload``.

    A null body is an empty payload and a null URL is left out of the header.
    Among records with equal payloads of at least ``min_shared_bytes`` bytes
    the smallest id is the response.  Rows that repeat this id are responses
    too, and so is a row without an id, which bears its payload's digest as
    id and which nothing refers to.  ``captured_at`` is the time of each row's
    capture; without it, or where it is null, records bear the present time.
    """
    now = F.current_timestamp()
    rows = pages.select(F.col(id_col).alias("record_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("payload"),
                        (now if captured_at is None else F.coalesce(captured_at, now)).alias("captured_at"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("bytes", F.length("payload"))
    # Only digests and ids are grouped, combined before the shuffle: a payload shared by a third of all pages is one row.
    first = rows.where(F.col("bytes") >= min_shared_bytes).groupBy("digest").agg(F.min("record_id").alias("first_id"))
    revisit = F.col("first_id").isNotNull() & (F.col("record_id") != F.col("first_id"))
    rows = rows.join(first, "digest", "left") \
        .withColumn("refers_to", F.when(revisit, F.col("first_id"))) \
        .withColumn("record_type", F.when(revisit, REVISIT).otherwise(RESPONSE))
    return rows.select("record_id", "record_type", "refers_to", "digest", _header().alias("header"), "payload")


def _header() -> Column:
    """The header block of a record, with the empty line that ends it."""
    def field(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    fields = [F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")),
              field("WARC-Record-ID", F.coalesce(F.concat(F.lit("<urn:page:"), F.col("record_id"), F.lit(">")),
                                                 F.concat(F.lit("<urn:sha256:"), F.col("digest"), F.lit(">")))),
              field("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()),
                                               "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              field("WARC-Target-URI", F.regexp_replace("url", "[\\r\\n]", "")),
              field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to"), F.lit(">"))),
              field("WARC-Profile", F.when(F.col("record_type") == REVISIT, SAME_PAYLOAD)),
              field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
              field("Content-Length", F.when(F.col("record_type") == REVISIT, 0).otherwise(F.col("bytes")))]
    return F.concat(*[F.coalesce(f, F.lit("")) for f in fields], F.lit("\r\n")).cast("binary")


def write_archive(records: DataFrame, path: str) -> None:
    """Store the records below ``path``: ``headers`` (one row each) and ``payloads`` (one row per digest).

    The payload table is rebuilt from the bytes themselves, never from a
    digest that a record claims.
    """
    records.drop("payload").write.parquet(f"{path}/headers")
    unique = records.select("payload").withColumn("digest", F.sha2("payload", 256)).dropDuplicates(["digest"])
    unique.select("digest", "payload").write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records as they were written, ``payload`` included.

    Every stored payload is hashed again; one that no longer matches its
    digest fails the read.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    return spark.read.parquet(f"{path}/headers").join(stored.select("digest", checked.alias("payload")), "digest")


def header_field(name: str) -> Column:
    """The value of one header field, null where the record lacks it."""
    value = F.regexp_extract(F.col("header").cast("string"), f"(?m)^{name}: ([^\\r\\n]*)", 1)
    return F.when(value != "", value)


def export_warc(records: DataFrame, path: str) -> None:
    """Write the records as gzip-compressed WARC files, one per partition.

    A revisit has no payload of its own there, as the format demands.
    """
    body = F.when(F.col("record_type") == REVISIT, F.lit("").cast("binary")).otherwise(F.col("payload"))
    records.select(F.concat("header", body).cast("string").alias("value")) \
        .write.option("lineSep", END_OF_RECORD).option("compression", "gzip").text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``header, payload`` of every record in the WARC files at ``path``, compressed or not.

    The payload is the record's whole block, empty for revisits.  A file is
    read by one task, record after record.  A file that ends within a record
    or holds anything else fails the read and is named.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                found, size = [], 0
                for record in _records_in(file, content):
                    found.append(record)
                    size += len(record[0]) + len(record[1])
                    if size >= BYTES_AT_ONCE:
                        yield pd.DataFrame(found, columns=["header", "payload"])
                        found, size = [], 0
                yield pd.DataFrame(found, columns=["header", "payload"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(records, "header binary, payload binary")


def _records_in(file: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while line := stream.readline():
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length:
            raise ValueError(f"no WARC record where one should start in {file}")
        payload = stream.read(int(length[1]))
        if len(payload) < int(length[1]) or stream.read(len(END_OF_RECORD)) != END_OF_RECORD.encode():
            raise ValueError(f"incomplete WARC record in {file}")
        yield header, payload


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back and report what it holds of each page.

    Type, reference and digest come from the stored headers, the size from
    the restored payload.
    """
    path = run_folder(spark, "page-archive")
    write_archive(records_of(read_table(spark, data_dir, "pages"), "page_id", "url", "html"), path)

    def number(name: str) -> Column:
        return F.regexp_extract(header_field(name), r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        F.when(header_field("WARC-Refers-To").isNotNull(), number("WARC-Refers-To")).alias("refers_to"))
