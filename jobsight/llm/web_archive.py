"""A content-addressed archive of WARC records.

Payload bytes are stored once, under their SHA-256 digest. The exact header
bytes of every record lie in a table of their own, and a join on the digest
puts a record together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HEX_BASE32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_END = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The payload's SHA-1 digest in base 32, as WARC headers give it."""
    digest = F.sha1(payload)
    # Five hex digits are as many bits as four digits of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), _HEX_BASE32, _BASE32)


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write a record for each row under ``path``, in ``payloads`` and ``headers``.

    ``pages`` has ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored. The payload is the html in UTF-8, none for a null. Of the pages with
    equal payloads, that with the smallest page_id becomes a response, and the
    others become revisits that refer to it; rows that repeat this page_id too
    are responses. A page without id is a response if no page with an id has its
    payload. A null url gives a record without target.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = records.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.first("payload").alias("payload"))
    stored = stored.select("*", F.octet_length("payload").cast("long").alias("n_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    stored.write.parquet(f"{path}/payloads")

    stored = spark.read.parquet(f"{path}/payloads").select("digest", "first_id", "n_bytes", "sha1")
    known = records.select("page_id", "url", "digest").join(stored, "digest")
    is_first = F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "n_bytes", F.lit(2 * _END))
    written = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    # A line break in a URL would start another header line.
    target = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(is_first, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), written),
        F.concat(F.lit("WARC-Target-URI: "), target),
        F.when(~is_first, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(~is_first, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("first_id")))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "sha1"),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(is_first, F.col("n_bytes")).otherwise(0)),
    ]
    header = F.concat(F.concat_ws(_END, *lines), F.lit(2 * _END), http)
    known.select("digest", header.cast("binary").alias("header")).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive, put together again.

    Returns page_id, record_type, refers_to, url, header, payload (also that of
    revisits), payload_bytes, payload_digest (SHA-1 in base 32, of the bytes as
    read) and record: the bytes as they stand in a WARC file, where a revisit has
    no payload. Fails if a payload does not have the digest that it is stored by.
    """
    payload, digest = F.col("payload"), F.col("digest")
    verified = F.when(F.sha2(payload, 256) == digest, payload).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), digest)).cast("binary"))
    stored = spark.read.parquet(f"{path}/payloads").select("digest", verified.alias("payload"))
    # Computed before the join, these do not take the payloads through it.
    stored = stored.select("*", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(payload).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/headers").withColumn("text", F.col("header").cast("string")).join(stored, "digest")

    def field(name: str, value: str = r"([^\r]*)") -> Column:
        return F.nullif(F.regexp_extract("text", rf"\r\n{name}: {value}", 1), F.lit(""))

    kind = field("WARC-Type")
    body = F.when(kind == "response", payload).otherwise(F.lit(b""))
    return records.select(
        field("WARC-Record-ID", r"<urn:page:(-?\d*)>").cast("long").alias("page_id"),
        kind.alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d*)>").cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.concat("header", body, F.lit(2 * _END).cast("binary")).alias("record"),
    )
