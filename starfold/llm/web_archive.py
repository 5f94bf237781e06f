"""A content-addressed store for WARC records.

An archive folder holds two tables. ``payloads`` has the bytes of each distinct
payload once, under their SHA-256; ``headers`` has every record's header block,
exactly as written, with the address of its payload. A record is its header
block, its payload and the closing line breaks, so joining the two tables on the
address gives back the records byte for byte.

Of records with equal payloads, the one with the largest page id is the
response and the others are revisits that refer to it; payloads under
``smallest_shared`` bytes are always responses. Payloads are merged within each
task before they are shuffled, so a payload that a third of all pages share
moves once per task. Its headers are dealt into parts of about ``PART_RECORDS``,
and rebuilding the records takes one copy of the payload for each part, so no task
has to rebuild all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART_RECORDS = 200
_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    one_line = F.regexp_replace(value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), one_line, F.lit(_LINE)), F.lit(""))


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", smallest_shared: int = 1000,
                  captured_at: dt.datetime | None = None) -> None:
    """Writes one record per row of ``pages`` into a new archive ``folder``.

    The payload is the column's text in UTF-8 (null: empty). A null url leaves
    out the target line. Rows need distinct ids; a row without an id is written
    but can't be referred to. Other columns are ignored. Records are
    dated ``captured_at``, by default now.
    """
    date = (captured_at or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    payload = F.coalesce(F.col(f"`{payload_col}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{id_col}`").alias("page_id"), F.col(f"`{url_col}`").alias("url"),
                        payload.alias("payload"))
    address = F.sha2("payload", 256).alias("address")
    parts = F.ceil(F.count(F.lit(1)) / PART_RECORDS).cast("long").alias("parts")
    (rows.groupBy(address).agg(F.first("payload").alias("payload"), parts)
     .write.parquet(f"{folder}/payloads", compression="zstd"))

    slim = rows.select("page_id", "url", address, F.sha1("payload").alias("sha1"),
                       F.octet_length("payload").cast("long").alias("size"))
    sharable = F.when(F.col("size") >= smallest_shared, F.col("page_id"))
    groups = slim.groupBy("address").agg(F.max(sharable).alias("keeper"), parts)
    records = slim.join(groups, "address")
    revisit = F.col("page_id") < F.col("keeper")
    header = F.concat(
        F.lit("WARC/1.1" + _LINE),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(f"{date:%Y-%m-%dT%H:%M:%SZ}")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        _header("WARC-Profile", F.when(revisit, _PROFILE)),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("keeper")))),
        _header("Content-Length", F.col("size")), F.lit(_LINE))
    part = F.pmod(F.xxhash64("page_id"), F.col("parts")).alias("part")
    (records.select("page_id", "address", part, header.alias("header"))
     .write.parquet(f"{folder}/headers", compression="zstd"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    headers = spark.read.parquet(f"{folder}/headers")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "address", "payload", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        .alias("part"))
    record = F.concat(F.col("header").cast("binary"), "payload", F.lit(b"\r\n\r\n"))
    return headers.join(payloads, ["address", "part"]).select(
        "page_id", "address", record.alias("record"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, byte for byte: ``page_id`` and ``record``.

    A revisit's record is rebuilt with the full payload that it shares.
    """
    return _records(spark, folder).drop("address")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive's records say, each rebuilt and checked against its own payload.

    ``verified`` is false where the payload's bytes don't have the address, or the
    size or digest that the record states. Columns: page_id, payload_bytes,
    payload_digest, record_type, refers_to, verified.
    """
    def field(name: str, value: str = r"[^\r]*") -> Column:
        found = F.regexp_extract("header", rf"(?dm)^{name}: ({value})\r$", 1)
        return F.when(found != "", found)

    # The header block ends at the first empty line, the payload before the last one.
    header = F.concat(F.substring_index(F.col("record").cast("string"), _LINE * 2, 1),
                      F.lit(_LINE))
    start = F.octet_length("header") + len(_LINE)
    payload = F.substring("record", start + 1, F.octet_length("record") - start - 2 * len(_LINE))
    records = _records(spark, folder)
    read = (records.withColumn("header", header).withColumn("payload", payload)
            .select("page_id", "header", F.octet_length("payload").cast("long")
                    .alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
                    (F.sha2("payload", 256) == F.col("address")).alias("intact")))
    target = F.regexp_extract(field("WARC-Refers-To"), r"^<urn:page:(.*)>$", 1)
    return read.select(
        "page_id", "payload_bytes", "payload_digest", field("WARC-Type").alias("record_type"),
        target.cast(records.schema["page_id"].dataType).alias("refers_to"),
        (F.col("intact") & (field("Content-Length").cast("long") == F.col("payload_bytes"))
         & (field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")))
        .alias("verified"))
