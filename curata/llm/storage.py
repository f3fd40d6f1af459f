"""Written intermediate tables in the shared folder of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from curata.session import shared_dir


def new_folder(spark, name: str) -> str:
    """A fresh path below the session's shared folder (nothing is created yet)."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Later steps then start from files that survive a lost executor, and work
    that feeds several of them is done once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
