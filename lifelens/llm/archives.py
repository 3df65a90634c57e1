"""Web archives (WARC) with revisit resolution.

Equal payloads are stored once. Headers meet by payload digest, the record that keeps the payload is
chosen, and all others become revisit records that refer to it. Reading joins revisits to their
original responses, so that each record again has its full payload's digest and size.
"""
from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifelens.llm.frames import table
from lifelens.sources.files import work_dir

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "type string, page_id long, record_id string, refers_to_id string, uri string, digest string, payload binary"


def record_id(page_id: Column, digest: Column) -> Column:
    """A URN that depends on the page and its payload only, so a task that runs again writes the same record."""
    h = F.md5(F.concat_ws("/", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """pages (page_id, url, html) plus payload_bytes, digest (SHA-1) and original, the page that keeps the payload.

    Of pages with equal payloads of at least `least_bytes`, that with the largest page_id is the
    original and the others revisit it; original is null for a page that keeps its own payload.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload.cast("binary")).alias("digest"))
    shared = pages.where(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    original = F.when((F.col("payload_bytes") >= least_bytes) & (F.col("page_id") != F.col("original")), F.col("original"))
    return pages.join(shared, "digest", "left").withColumn("original", original)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write one WARC/1.1 record per page to gzip files under path; revisit records carry no payload.

    A null html is an empty payload. Control characters in a URL are left out, a null URL gives an
    empty one, and a null page_id an empty page field.
    """
    p = resolve_revisits(pages, least_bytes)
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes").cast("string"), F.lit(END))
    body = F.when(revisit, http).otherwise(F.concat(http, "html"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", record_id(F.col("page_id"), F.col("digest"))),
        field("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "")),
        field("Page-ID", F.coalesce(F.col("page_id").cast("string"), F.lit(""))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(PROFILE)), field("WARC-Refers-To", record_id(F.col("original"), F.col("digest"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(END),
    )
    # Each record ends with two line ends, which is what the text writer puts after a row. Files that
    # are compressed as a whole are read by one task each, so records never break at a split.
    p.select(F.concat(header, body).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the bytes between double line ends, in order.

    Blocks are measured by their Content-Length, so whatever they hold, line ends at their edges
    included, stays as it is.
    """
    end = END.encode()
    out: list[tuple] = []
    size = missing = 0
    header: dict[str, str] | None = None
    block: list[bytes] = []
    for batch in batches:
        rest = b""
        for piece in batch.column("value"):
            rest += piece.as_py() + end
            while rest:
                if header is None:
                    rest = rest.lstrip(b"\r\n")
                    head, found, after = rest.partition(end)
                    if not found:
                        break
                    header, rest = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), after
                    block, missing = [], int(header["Content-Length"])
                part, rest = rest[:missing], rest[missing:]
                block.append(part)
                missing -= len(part)
                if missing:
                    break
                payload = b"".join(block).split(end, 1)[1]
                page = header["Page-ID"]
                out.append((header["WARC-Type"], int(page) if page else None, header["WARC-Record-ID"], header.get("WARC-Refers-To"), header["WARC-Target-URI"], header["WARC-Payload-Digest"].removeprefix("sha1:"), payload))
                size += len(payload)
                header = None
                if size > 8_000_000:
                    yield record_batch(out)
                    out, size = [], 0
    if out:
        yield record_batch(out)


def record_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=[c.split()[0] for c in RECORD.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records (type, page_id, record_id, refers_to_id, uri, digest, payload) of the archives under path."""
    return spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary").alias("value")).mapInArrow(parse_records, RECORD)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as archives, read them back and join revisits to their responses.

    Every row gives one record; rows that repeat a page and its payload are responses or revisits alike.
    """
    path = work_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    records = read_archives(spark, path).select("type", "page_id", "record_id", "refers_to_id", F.octet_length("payload").cast("long").alias("n"), F.sha1("payload").alias("sha1"))
    revisits = records.where("type = 'revisit'").select("page_id", "refers_to_id")
    originals = records.where("type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), "n", "sha1").dropDuplicates(["refers_to_id"])
    columns = ["page_id", F.col("n").alias("payload_bytes"), F.col("sha1").alias("payload_digest"), F.col("type").alias("record_type"), "refers_to"]
    kept = records.where("type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return kept.select(*columns).unionByName(revisits.join(originals, "refers_to_id").withColumn("type", F.lit("revisit")).select(*columns))
