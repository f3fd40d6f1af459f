"""Web archives: writing pages as WARC records with an index, and reading chosen records back.

The index is made first.  The header of a record depends only on the page's
key, address, size and digest, so every record's offset in its archive is known
before the archives are written.  Reading sorts the wanted records by place and
fetches neighbours with one range request.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.storage import stored

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32."""
    digest = F.sha1(data)
    letters = []
    for i in range(8):  # five hexadecimal digits are four base-32 letters
        bits = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1))
                    for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_from: int = 0,
                   archive_bytes: int = 64 << 20, key: str = "page_id", url: str = "url",
                   html: str = "html") -> DataFrame:
    """Write one record per page below ``path`` and return their index.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one
    with the largest key is a response and the others are revisits of it,
    without a body of their own.  A null page has an empty payload; a null
    address has no target header.  ``key`` holds distinct integers.  The index
    (key, url, archive, offset, length, digest) is written beside the archives,
    for ``read_index``.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    listed = stored(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), base32_sha1(payload).alias("digest"),
                                 F.octet_length(payload).cast("long").alias("bytes")), "page-digests")
    first = stored(listed.where(F.col("bytes") >= revisit_from).groupBy("digest", "bytes")
                   .agg(F.max("key").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
                   "repeated-payloads")
    target = F.regexp_replace("url", r"[\x00-\x20]+", "%20")
    name = lambda k: F.concat(F.lit("<urn:page:"), k.cast("string"), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    again = F.col("response").isNotNull() & (F.col("response") != F.col("key"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("key")), F.lit(f"\r\nWARC-Date: {date}"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), target), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Profile: {_REVISIT}\r\nWARC-Refers-To: "), name(F.col("response"))))
        .otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(again, 0).otherwise(F.col("bytes"))).cast("string"), F.lit("\r\n\r\n"), http)
    total = listed.agg(F.sum("bytes")).first()[0] or 0
    archive = F.pmod(F.xxhash64("key"), F.lit(total // archive_bytes + 1)).cast("int").alias("archive")
    heads = stored(listed.join(first, ["digest", "bytes"], "left").select(
        "key", "url", "digest", archive, head.alias("head"),
        (F.octet_length(head) + F.when(again, 0).otherwise(F.col("bytes")) + 4).alias("length"),
        again.alias("again")), "record-heads")

    # Heads and bodies meet in the order of their archive, so that pages are shuffled once.  Each line gets
    # another line end; the body that follows a revisit's head is left out.
    line_end = F.lit("\r\n")
    lines = heads.select("archive", "key", F.lit(0).alias("part"), "again", F.when(F.col("again"), F.concat("head", line_end))
                         .otherwise(F.expr("left(head, length(head) - 2)")).alias("line"))
    bodies = pages.select(F.col(key).alias("key"), F.coalesce(F.col(html), F.lit("")).alias("html")).select(
        archive, "key", F.lit(1).alias("part"), F.lit(False).alias("again"), F.concat("html", line_end).alias("line"))
    in_order = Window.partitionBy("archive").orderBy("key", "part")
    (lines.union(bodies).withColumn("left_out", F.lag("again", 1, False).over(in_order)).where("not left_out")
     .sortWithinPartitions("archive", "key", "part").select("archive", "line")
     .write.partitionBy("archive").option("lineSep", "\r\n").option("maxRecordsPerFile", 0).text(f"{path}/archives"))

    spark = pages.sparkSession
    files = (spark.createDataFrame([], "archive int, path string") if heads.isEmpty() else
             spark.read.format("binaryFile").load(f"{path}/archives").select("archive", "path"))
    before = Window.partitionBy("archive").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    (heads.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
     .join(files, "archive").select(F.col("key").alias(key), "url", F.col("path").alias("archive"), "offset",
                                    "length", "digest").write.parquet(f"{path}/index"))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record of the archives below ``path`` lies."""
    return spark.read.parquet(f"{path}/index")


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(re.fullmatch(r"<urn:page:(-?\d+)>", fields[name])[1]) if name in fields else None
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    else:
        payload = None
    return page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), size, digest, payload


def read_records(wanted: DataFrame, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """Read the records of the given index rows (archive, offset, length).

    Records less than ``gap`` bytes apart come with one request of up to
    ``most`` bytes (or one record).  Returns page_id, record_type, refers_to,
    payload_bytes, payload_digest and payload; a revisit has the size and digest
    of the payload it refers to, and no payload.  Damaged records raise an error.
    """
    names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def fetch(path, ranges):
        store, inner = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
        start = ranges[0][0]
        with store.open_input_file(inner) as file:
            data = file.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
        rows = [_parse(data[at - start:at - start + n]) for at, n in ranges]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    def read(batches):
        path, ranges = None, []
        for batch in batches:
            for archive, at, n in zip(*(c.to_pylist() for c in batch.columns)):
                if ranges and (archive != path or at > sum(ranges[-1]) + gap or at + n > ranges[0][0] + most):
                    yield fetch(path, ranges)
                    ranges = []
                path = archive
                ranges.append((at, n))
        if ranges:
            yield fetch(path, ranges)

    part = F.floor(F.col("offset") / most)
    return (wanted.select("archive", "offset", "length").repartition("archive", part)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(read, "page_id long, record_type string, refers_to long, payload_bytes long, "
                              "payload_digest string, payload binary"))
