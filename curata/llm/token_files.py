"""Token ids of a corpus as Parquet files made for selective reads.

Every document is one row: its key, how many ids it has, where they start in
its shard, and the ids as a list column.  Ids are dictionary-encoded and
bit-packed; counts and offsets are delta-encoded.  Row groups are bounded in
bytes and pages in rows, and the page indexes that the Parquet writer adds let
a reader fetch the metadata columns, or the ids of a few documents, alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curata.llm.chunks import encoder, slices

#: Writer settings: version 2 pages (delta encoding), 32 MB row groups, short pages.
LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write its ids to ``path`` in ascending key order.

    A null or empty text has the end id alone.  Equal keys keep one row each;
    rows with a null key come first.  Other columns are not read.  A shard is
    one range of keys; shards are numbered in key order.
    """
    def encode(batches):
        # The encoder lives in the task's Python process, not in the plan.
        words, shard, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, n in slices(batch.column(1), 2 << 20):
                ids, bounds, _ = words.encode(batch.column(1).slice(at, n), end_id)
                tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(np.full(n, shard), pa.int32()),
                     pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), tokens],
                    [key, "shard", "shard_start", "n_tokens", "tokens"])
                start += int(bounds[-1])

    kind = docs.schema[key].dataType.simpleString()
    (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
     .mapInArrow(encode, f"`{key}` {kind}, shard int, shard_start long, n_tokens long, tokens array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Token files with ``start``: the ids of all documents before each one.

    Only what a caller selects is read: offsets need no ids.
    """
    rows = spark.read.parquet(path)
    # One row per shard is windowed here, not one per document.
    shards = (rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    return (rows.join(F.broadcast(shards), "shard")  # so that no ids are shuffled
            .withColumn("start", F.col("before") + F.col("shard_start")).drop("before"))


def with_checksum(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Replace the ids by ``ids_crc32``, the crc32 of them as little-endian 32-bit integers."""
    kept = [c for c in rows.columns if c != tokens]

    def checksum(batches):
        for batch in batches:
            lists = batch.column(len(kept))
            ids = np.ascontiguousarray(lists.values, dtype="<i4")
            at = np.asarray(lists.offsets)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(crc, pa.int64())],
                                             [*kept, "ids_crc32"])

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept, tokens).mapInArrow(checksum, f"{schema}, ids_crc32 long")
