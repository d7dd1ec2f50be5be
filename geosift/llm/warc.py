"""Web archives (WARC 1.1) in which each payload is stored once.

Records are shuffled by payload digest. In each group of equal payloads one record stays a
response; the others become revisit records that refer to it and carry no payload. Archives are
written by Spark's text writer: the line separator between rows is the blank line that ends a
WARC record, so any store that Spark can write to will do."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geosift.llm import tables

END = "\r\n\r\n"
#: Smaller payloads cost less than a reference to another record and are always stored.
LEAST_BYTES = 1000
ID_PREFIX = "urn:page:"


def captures(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """`id` (text), `number` (the key, to order by), `url`, `payload`, `digest` and `size`.

    A null payload counts as an empty one."""
    body = F.coalesce(F.col(payload), F.lit(""))
    return pages.select(
        F.col(key).cast("string").alias("id"),
        F.col(key).alias("number"),
        F.col(url).alias("url"),
        body.alias("payload"),
        F.sha1(body).alias("digest"),
        F.octet_length(body).cast("long").alias("size"),
    )


def resolved(records: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The captures with `refers_to`: null for a response, the response's id for a revisit.

    Of equal payloads of at least `least_bytes`, the record with the largest key is the
    response. Records that tie for it are all responses; a record with a null key is a revisit
    if another one has a key. Only digests and keys are grouped, summed up before the shuffle."""
    originals = (
        records.where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("number").alias("original"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND original IS NOT NULL")
        .select(F.col("digest").alias("original_digest"), "original")
    )
    joined = records.join(originals, records["digest"] == F.col("original_digest"), "left")
    other = ~F.col("number").eqNullSafe(F.col("original"))
    return joined.select(*records.columns, F.when(other, F.col("original").cast("string")).alias("refers_to"))


def write_archives(records: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Write resolved captures as gzip-compressed WARC files with fresh headers.

    White space in a URL, which would break the header, is percent-encoded."""
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("id"), F.lit("")), F.lit(">")),
        F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("refers_to"), F.lit(">")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    lines = records.select(F.concat(header, F.lit(END), block).alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def unpacked(data: bytes) -> bytes:
    """The bytes of a file that may be gzip-compressed, in one member or one for each record."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and payload of each record, found by content length."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(fields["content-length"])
        block = data[end + 4 : at]
        if fields.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield fields, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder: `id`, `record_type`, `refers_to`, `url`, `digest`
    (as the header has it) and `payload` (binary, empty for revisits)."""

    def bare(field: str | None) -> str | None:
        return None if field is None else field.strip("<>").removeprefix(ID_PREFIX) or None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found = [
                    (bare(f["warc-record-id"]), f["warc-type"], bare(f.get("warc-refers-to")), f.get("warc-target-uri"), f["warc-payload-digest"].partition(":")[2], body)
                    for f, body in parsed(unpacked(content.as_py()))
                ]
                if found:
                    types = [pa.string()] * 5 + [pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    names = ["id", "record_type", "refers_to", "url", "digest", "payload"]
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(rows, "id string, record_type string, refers_to string, url string, digest string, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the web pages as deduplicated archives and describe each record as read back.

    Size and digest are taken from the payload that the archives hold: a revisit record is
    joined to a response with its payload digest."""
    folder = tables.new_folder(spark, "warc")
    write_archives(resolved(captures(tables.read(spark, data_dir, "pages"))), folder)
    records = read_archives(spark, folder).select(
        "id", "record_type", "refers_to", "digest", F.octet_length("payload").cast("long").alias("size"), F.sha1("payload").alias("sha1")
    )
    responses = records.where("record_type = 'response'")
    stored = responses.groupBy("digest").agg(F.max("size").alias("stored_size"), F.max("sha1").alias("stored_sha1"))
    revisits = records.where("record_type = 'revisit'").drop("size", "sha1").join(stored, "digest", "left")
    columns = ["record_type", F.col("refers_to").cast("long").alias("refers_to")]
    page = F.col("id").cast("long").alias("page_id")
    return responses.select(page, F.col("size").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), *columns).unionAll(
        revisits.select(page, F.col("stored_size").alias("payload_bytes"), F.col("stored_sha1").alias("payload_digest"), *columns)
    )
