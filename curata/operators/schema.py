"""Schema contracts: alignment, drift reporting and strict enforcement.

Alignment is one ``select`` over the input: contract columns in contract
order, each taken from the matching input column (names matched regardless
of case, an exact spelling preferred), from a declared
alias, or as a typed NULL when absent.  Values are converted with
``try_cast`` semantics, so a value that does not fit becomes NULL instead of
failing the job; the drift report counts those losses.  Text-to-double uses
a strict number rule rather than Spark's permissive cast.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.numbers import parse_decimal_text

log = logging.getLogger("curata.drift")

# The five-column order contract; only order_id is declared non-nullable.
ORDER_CONTRACT = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.IntegerType(), True),
    T.StructField("product_id", T.IntegerType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("country", T.StringType(), True),
])

# Declared renames of the second order feed: input name -> contract name.
FEED_V2_ALIASES = {"cust_id": "customer_id"}

DRIFT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("change", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("cast_failures", T.LongType()),
])


class SchemaDriftError(ValueError):
    """Raised in strict mode; carries the drift rows as (column, change) pairs."""

    def __init__(self, source: str, drift: list[tuple[str, str]]):
        self.source = source
        self.drift = drift
        super().__init__(f"schema drift in {source}: {drift}")


@dataclass(frozen=True)
class FieldMatch:
    field: T.StructField
    source: str | None       # input column name, None when missing
    source_type: T.DataType | None
    via_alias: bool


def match_fields(df: DataFrame, contract: T.StructType,
                 aliases: Mapping[str, str] | None = None) -> tuple[list[FieldMatch], list[T.StructField]]:
    """Pair each contract field with an input column; return (matches, extras).

    Names match regardless of case; when an input has several columns that
    differ only in case, the one spelled exactly like the contract wins.
    """
    exact = {f.name: f for f in df.schema.fields}
    folded: dict[str, T.StructField] = {}
    for f in df.schema.fields:
        folded.setdefault(f.name.lower(), f)

    def find(name: str):
        return exact.get(name) or folded.get(name.lower())

    alias_for: dict[str, list[str]] = {}
    for src, dst in (aliases or {}).items():
        alias_for.setdefault(dst.lower(), []).append(src)
    used: set[str] = set()
    matches = []
    for field in contract.fields:
        src = find(field.name)
        via_alias = False
        if src is None:
            for alias in alias_for.get(field.name.lower(), []):
                if find(alias) is not None:
                    src, via_alias = find(alias), True
                    break
        if src is not None:
            used.add(src.name)
        matches.append(FieldMatch(field, src.name if src else None,
                                  src.dataType if src else None, via_alias))
    extras = [f for f in df.schema.fields if f.name not in used]
    return matches, extras


def convert(column: Column, source_type: T.DataType, target_type: T.DataType) -> Column:
    """Convert a column to the contract type; values that cannot fit give NULL."""
    if source_type == target_type:
        return column
    if isinstance(source_type, T.StringType) and isinstance(target_type, (T.DoubleType, T.FloatType)):
        return parse_decimal_text(column).cast(target_type)
    return column.try_cast(target_type)


def align(df: DataFrame, contract: T.StructType = ORDER_CONTRACT,
          aliases: Mapping[str, str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` onto the contract in a single ``select``.

    ``carry`` names input columns kept unchanged after the contract columns
    (such as arrival time or batch id, which the dedup order and per-batch
    reports need).  The row count never changes.
    """
    matches, _ = match_fields(df, contract, aliases)
    cols = []
    for m in matches:
        if m.source is None:
            cols.append(F.lit(None).cast(m.field.dataType).alias(m.field.name))
        else:
            cols.append(convert(F.col(f"`{m.source}`"), m.source_type, m.field.dataType)
                        .alias(m.field.name))
    contract_names = {f.name.lower() for f in contract.fields}
    for c in carry:
        if c.lower() in contract_names:
            raise ValueError(f"carried column {c} is part of the contract")
        cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def schema_drift(df: DataFrame, contract: T.StructType = ORDER_CONTRACT,
                 aliases: Mapping[str, str] | None = None) -> list[tuple[str, str, str | None, str | None, bool]]:
    """Schema-only drift: (column, change, actual_type, expected_type, may_lose_values).

    Column order and nullability are not drift; a name differing only in case
    is not drift.
    """
    matches, extras = match_fields(df, contract, aliases)
    rows = []
    for m in matches:
        expected = m.field.dataType.simpleString()
        if m.source is None:
            rows.append((m.field.name, "missing", None, expected, False))
        elif m.via_alias:
            rows.append((m.field.name, "renamed", m.source_type.simpleString(), expected,
                         m.source_type != m.field.dataType))
        elif m.source_type != m.field.dataType:
            rows.append((m.field.name, "type_changed", m.source_type.simpleString(), expected, True))
    for f in extras:
        rows.append((f.name, "extra", f.dataType.simpleString(), None, False))
    return rows


def drift_report(df: DataFrame, contract: T.StructType = ORDER_CONTRACT,
                 aliases: Mapping[str, str] | None = None, alert: bool = True) -> DataFrame:
    """One row per drifted column, with the count of values lost in conversion.

    The schema diff is driver-side metadata; the loss counts come from one
    aggregate over the data that covers every converted column at once.
    When ``alert`` is set and anything drifted, a warning is logged.
    """
    spark = df.sparkSession
    drift = schema_drift(df, contract, aliases)
    if alert and drift:
        log.warning("schema drift: %s", [(c, ch) for c, ch, *_ in drift])
    matches = {m.field.name: m for m in match_fields(df, contract, aliases)[0]}
    lossy = [d for d in drift if d[4]]
    base = spark.createDataFrame([(c, ch, a, e) for c, ch, a, e, _ in drift],
                                 "column_name string, change string, actual_type string, expected_type string")
    if not lossy:
        return base.withColumn("cast_failures", F.lit(0).cast("bigint"))
    aggs = []
    for i, (name, *_rest) in enumerate(lossy):
        m = matches[name]
        src = F.col(f"`{m.source}`")
        aggs.append(F.count_if(src.isNotNull() & convert(src, m.source_type, m.field.dataType).isNull())
                    .alias(f"f{i}"))
    counts = df.agg(*aggs)
    losses = counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"f{i}").alias("cast_failures"))
        for i, (name, *_rest) in enumerate(lossy)])).alias("x")).select("x.*")
    # ``losses`` has one row per converted column, so broadcasting it is bounded by the schema.
    return (base.join(F.broadcast(losses), "column_name", "left")
            .select("column_name", "change", "actual_type", "expected_type",
                    F.coalesce("cast_failures", F.lit(0)).cast("bigint").alias("cast_failures")))


def strict_drift(df: DataFrame, contract: T.StructType = ORDER_CONTRACT) -> list[tuple[str, str]]:
    """Drift under strict mode: no aliases, so a rename is one missing and one extra column."""
    return [(c, ch) for c, ch, *_ in schema_drift(df, contract, aliases=None)]


def enforce_strict(df: DataFrame, source: str, contract: T.StructType = ORDER_CONTRACT) -> DataFrame:
    """Return the aligned frame, or raise SchemaDriftError on any drift."""
    drift = strict_drift(df, contract)
    if drift:
        raise SchemaDriftError(source, drift)
    return align(df, contract)
