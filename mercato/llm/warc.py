"""Keep crawled pages as a content-addressed WARC archive.

The archive has two tables. ``payloads`` holds each distinct payload once, under its SHA-256
digest. ``records`` holds the exact header block of every WARC record, with the digest of its
payload. Of pages with equal payloads one record is a ``response``; the others are ``revisit``
records that refer to it. Reading joins the two, checks every payload against its address and
returns the records byte for byte; :func:`export_warc` writes them out as WARC files.

Copies of a payload are merged within each task before they are shuffled, so a payload that a
third of all pages share is moved a few times, not once a page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import written
from mercato.sources import read_table

END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """SHA-1 as 32 characters of upper-case base32, as WARC headers have it."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines for the fields that aren't null."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in fields])


def write_archive(pages: DataFrame, id: str = "page_id", url: str = "url", payload: str = "html",
                  least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """Archive ``pages`` and return the written tables ``payloads`` and ``records``.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the largest id is the
    response. Null payloads are empty; a null URL leaves its header line out. Rows that repeat
    both id and payload are each a response or revisit alike; a row without an id is a response
    only if no equal payload has one. Line breaks in URLs are percent-encoded."""
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.sha2(body, 256).alias("digest"), body.alias("payload"))
    payloads = written(keyed.groupBy("digest").agg(F.first("payload").alias("payload"), F.max("id").alias("response")), "payloads")
    addresses = payloads.select("digest", "response", F.octet_length("payload").cast("long").alias("bytes"),
                                base32_sha1(F.col("payload")).alias("sha1"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.url_encode(c.cast("string")), F.lit("")), F.lit(">"))
    revisits = (F.col("bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("response"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(END * 2))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    warc = F.concat(F.lit(f"WARC/1.1{END}"), _lines(
        ("WARC-Type", F.when(revisits, "revisit").otherwise("response")), ("WARC-Record-ID", name(F.col("id"))),
        ("WARC-Target-URI", address), ("WARC-Date", F.lit(date)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        ("WARC-Refers-To", F.when(revisits, name(F.col("response")))), ("WARC-Profile", F.when(revisits, F.lit(REVISIT_PROFILE))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(http) + F.when(revisits, 0).otherwise(F.col("bytes")))), F.lit(END))
    records = keyed.select("id", "url", "digest").join(addresses, "digest").select("digest", F.concat(warc, http).alias("header"))
    return payloads.select("digest", "payload"), written(records, "records")


def read_archive(payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Every record: its ``header`` block, ``record_type``, page ids ``id`` and ``refers_to``
    (as text), the full ``payload`` even of revisits, with its size and SHA-1 as counted from the
    bytes read, and ``record``, the whole WARC record. A damaged payload raises an error."""
    field = lambda name: F.nullif(F.regexp_extract("header", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.url_decode(F.nullif(F.regexp_extract(field(name), "^<urn:page:(.*)>$", 1), F.lit("")))
    sound = payloads.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    whole = F.concat(F.col("header").cast("binary"), F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b"")))
    return (records.join(sound, "digest")
            .withColumns({"record_type": field("WARC-Type"), "id": page("WARC-Record-ID"), "refers_to": page("WARC-Refers-To")})
            .withColumn("record", whole))


def export_warc(archived: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the records of :func:`read_archive` as WARC files, one for each partition."""
    archived.select(F.col("record").cast("string")).write.option("lineSep", END * 2).option("compression", compression).text(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's record, with the digest of the
    whole record as rebuilt from the archive."""
    found = read_archive(*write_archive(read_table(spark, folder, "pages")))
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"),
                        F.sha2("record", 256).alias("record_sha256"))
