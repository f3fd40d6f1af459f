"""Reading the input tables.

Tables are Parquet datasets named ``<root>/<name>.parquet`` (a file or a
folder).  Reads are lazy, so column pruning and filter pushdown reach the
scan once a job selects and filters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from curata.session import shared_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back.

    For frames that several branches of a job read: they are computed once, and
    later steps start from files that survive a lost executor.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
