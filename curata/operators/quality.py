"""Data quality: one-pass reports, the fail-fast gate and the clean/quarantine split.

Invariant of the split: every input row lands in exactly one of clean and
quarantine.  Rows are validated first and deduplicated second, so an
invalid early copy never hides a valid later one.

Scale notes.  Dedup keeps the first row per key with an aggregate
(``min`` of a struct ordered by the tie-break columns), which combines
partially on the map side: a key holding a third of all rows shrinks to one
row per map task before the shuffle, unlike a window that would sort all of
that key's rows in one task.  The same aggregate counts the copies, so only keys that repeat are
joined back to find the copies that lose; rows are told apart by a tag taken at
the scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curata.functions.rules import (ALLOWED_COUNTRIES, DUPLICATE_REASON, ORDER_CHECK_RULES, ORDER_SPLIT_RULES,
                                    Rule, breaks_any, reasons_column)

# Tie-break order for "first to arrive": arrival time, then the row's values.
FIRST_ARRIVAL_ORDER = ("ingested_at", "customer_id", "product_id", "amount", "country")

REPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
])

ROW_TAG = "__row_tag"
_COPIES = "__copies"


class QualityGateError(RuntimeError):
    """Raised by the fail-fast gate; carries the quality report rows."""

    def __init__(self, failed_total: int, report: list):
        self.failed_total = failed_total
        self.report = report
        super().__init__(f"data quality gate tripped: {failed_total} check failures")


def quality_counts(df: DataFrame, rules: Sequence[Rule] = ORDER_CHECK_RULES) -> DataFrame:
    """One row: total_count and one failure count per rule, in a single scan."""
    return df.agg(F.count(F.lit(1)).alias("total_count"),
                  *[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name) for r in rules])


def run_timestamp(run_time: _dt.datetime | None = None) -> Column:
    """The run time as a literal, so every row and every re-read agree."""
    ts = run_time or _dt.datetime.now(_dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def quality_report(df: DataFrame, dataset: str = "orders", key: str = "order_id",
                   rules: Sequence[Rule] = ORDER_CHECK_RULES,
                   run_time: _dt.datetime | None = None) -> DataFrame:
    """Seven-row report (dataset, check_name, failed_count, total_count, checked_at).

    All checks come from one aggregate.  ``duplicate_<key>`` is rows minus
    distinct keys, where all NULL keys count as one value.
    """
    dup_name = f"duplicate_{key}"
    k = F.col(key)
    stats = df.agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name) for r in rules],
        (F.count(F.lit(1)) - F.count_distinct(k)
         - F.max(F.when(k.isNull(), 1).otherwise(0))).alias(dup_name))
    names = [r.name for r in rules] + [dup_name]
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"),
                                        F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("failed_count"))
                               for n in names]))
    return (stats.select("total_count", rows.alias("c"))
            .select(F.lit(dataset).alias("dataset"), "c.check_name", "c.failed_count",
                    F.col("total_count").cast("bigint").alias("total_count"),
                    run_timestamp(run_time).alias("checked_at")))


def failed_total(report: DataFrame) -> int:
    """Sum of failed_count over the report (one small job; the report has 7 rows)."""
    value = report.agg(F.sum("failed_count")).first()[0]
    return int(value or 0)


def gate(report: DataFrame, fail_fast: bool) -> int:
    """Evaluate the fail-fast gate; raise QualityGateError when it trips."""
    rows = report.collect()  # the report is a fixed handful of rows
    total = sum(int(r["failed_count"] or 0) for r in rows)
    if fail_fast and total > 0:
        raise QualityGateError(total, rows)
    return total


def tag_reasons(df: DataFrame, rules: Sequence[Rule] = ORDER_SPLIT_RULES) -> DataFrame:
    """Add ``reasons``: names of the rules each row breaks, in rule order."""
    return df.withColumn("reasons", reasons_column(rules))


def keep_first(df: DataFrame, key: str, order_by: Sequence[str], copies: str | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the smallest by ``order_by`` (NULLs first).

    Implemented as ``groupBy(key).agg(min(struct(order_by..., rest...)))`` so
    that hot keys are combined map-side before the shuffle.  ``copies`` names a
    column for the number of rows that each key had.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    first = F.min(F.struct(*[F.col(f"`{c}`") for c in list(order_by) + rest])).alias("__first")
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    return (df.groupBy(key).agg(first, *counted)
            .select(*[F.col(key) if c == key else F.col(f"__first.`{c}`").alias(c) for c in df.columns],
                    *([copies] if copies else [])))


def dedup_first_arrival(df: DataFrame, key: str = "order_id",
                        order_by: Sequence[str] = FIRST_ARRIVAL_ORDER) -> DataFrame:
    """Keep the first row per non-NULL key; rows with a NULL key pass through.

    NULL-key rows are never grouped: at scale they would all meet in one task.
    """
    k = F.col(key)
    return keep_first(df.filter(k.isNotNull()), key, order_by).unionByName(df.filter(k.isNull()))


@dataclass
class Split:
    """The two halves of a curation split plus the tagged input they came from."""

    clean: DataFrame        # input columns, one row per key
    quarantine: DataFrame   # input columns + reasons
    tagged: DataFrame       # input columns + reasons
    kept: DataFrame         # the clean rows with their row tag; persist it to share one dedup
    columns: list = field(default_factory=list, repr=False)
    duplicate_reason: str = DUPLICATE_REASON
    tagged_with_tag: DataFrame | None = field(default=None, repr=False)
    key: str = "order_id"

    def persist(self, level=None) -> "Split":
        """Share one dedup between the clean and quarantine outputs."""
        from pyspark import StorageLevel
        return self.sharing(self.kept.persist(level or StorageLevel.MEMORY_AND_DISK))

    def sharing(self, kept: DataFrame) -> "Split":
        """The same split with ``kept`` read from a stored copy of itself."""
        return _assemble(self.tagged_with_tag, kept, self.columns, self.duplicate_reason, self.key)

    def unpersist(self) -> None:
        self.kept.unpersist()


def split_clean_quarantine(df: DataFrame, key: str = "order_id",
                           order_by: Sequence[str] = FIRST_ARRIVAL_ORDER,
                           rules: Sequence[Rule] = ORDER_SPLIT_RULES,
                           duplicate_reason: str = DUPLICATE_REASON) -> Split:
    """Validate, then keep the first valid row per key; everything else is quarantined.

    Rows are told apart by a tag taken at the scan (see ``with_row_tag``), so
    the clean and quarantine outputs agree even when they are computed by
    separate jobs, after retried tasks or lost executors.
    """
    cols = [c for c in df.columns if c != ROW_TAG]
    tagged = tag_reasons(df if ROW_TAG in df.columns else with_row_tag(df), rules)
    valid = tagged.filter(F.size("reasons") == 0).drop("reasons")
    order = [c for c in _with_batch(order_by, cols) if c in cols]
    kept = keep_first(valid, key, order + [ROW_TAG], copies=_COPIES)
    return _assemble(tagged, kept, cols, duplicate_reason, key)


def with_row_tag(df: DataFrame) -> DataFrame:
    """Add an exact, stable row tag.

    For Parquet scans (and projections or filters of them) the tag is
    (hash of the file path, row index within the file): it depends only on the
    data, not on how the files are split into tasks, which can change between
    jobs when executors come and go.  The path itself would be most of a row
    wherever rows are sorted.  Other inputs fall back to the row's position in
    its partition, which is stable only for a fixed partitioning.
    """
    try:
        return df.withColumn(ROW_TAG, F.struct(F.xxhash64("_metadata.file_path").alias("file"),
                                                F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        return df.withColumn(ROW_TAG, F.struct(F.lit(0).cast("bigint").alias("file"),
                                                F.monotonically_increasing_id().alias("row")))


def _assemble(tagged: DataFrame, kept: DataFrame, cols: Sequence[str], duplicate_reason: str, key: str) -> Split:
    repeated = kept.filter(F.col(_COPIES) > 1).select(key, F.col(ROW_TAG).alias("__kept_tag"))
    losers = (tagged.filter(F.size("reasons") == 0).drop("reasons").join(repeated, key)
              .filter(F.col(ROW_TAG) != F.col("__kept_tag")).drop("__kept_tag"))
    dups = losers.withColumn("reasons", F.array(F.lit(duplicate_reason)))
    broken = tagged.filter(F.size("reasons") > 0)
    quarantine = broken.unionByName(dups).select(*cols, "reasons")
    return Split(clean=kept.select(*cols), quarantine=quarantine, tagged=tagged.drop(ROW_TAG), kept=kept,
                 columns=list(cols), duplicate_reason=duplicate_reason, tagged_with_tag=tagged, key=key)


def repaired_country(column: str = "country") -> Column:
    """An allowed country code written in other case or between spaces, as that code; else the value itself."""
    # Only ASCII letters change case: upper() would also turn other letters into ASCII ones.
    code = F.translate(F.trim(column), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(code.isin(*ALLOWED_COUNTRIES), code).otherwise(F.col(column))


def repair_countries(clean: DataFrame, quarantine: DataFrame, key: str = "order_id") -> tuple[DataFrame, DataFrame]:
    """Rows that only the spelling of their country kept out of ``clean``, and the quarantine without them.

    Both frames must be Parquet tables.  A key that has a clean row stays as it
    is; of several repaired rows of a key the first to arrive is recovered.
    """
    tagged = with_row_tag(quarantine)
    fixed = tagged.drop("reasons").withColumn("country", repaired_country()).where(~breaks_any())
    order = _with_batch(FIRST_ARRIVAL_ORDER, quarantine.columns) + [ROW_TAG]
    recovered = keep_first(fixed, key, order)
    # The clean table is cut to the few keys in question before they are dropped.
    taken = clean.select(key).join(recovered.select(key), key, "left_semi")
    recovered = recovered.join(taken, key, "left_anti")
    left = tagged.join(recovered.select(ROW_TAG), ROW_TAG, "left_anti")
    return recovered.drop(ROW_TAG), left.drop(ROW_TAG)


def clean_rows(df: DataFrame, key: str = "order_id",
               order_by: Sequence[str] = FIRST_ARRIVAL_ORDER,
               rules: Sequence[Rule] = ORDER_SPLIT_RULES) -> DataFrame:
    """Only the clean half: valid rows, first per key (no row tag needed)."""
    return keep_first(df.filter(~breaks_any(rules)), key, _with_batch(order_by, df.columns))


def _with_batch(order_by: Sequence[str], cols: Sequence[str]) -> list[str]:
    # Rows tied on every ordering value keep the lowest load batch, so the
    # kept row's batch does not depend on how the input was split.
    extra = [c for c in ("batch_id",) if c in cols and c not in order_by]
    return list(order_by) + extra


def split_counts(df: DataFrame, key: str = "order_id",
                 rules: Sequence[Rule] = ORDER_SPLIT_RULES) -> DataFrame:
    """raw_rows, clean_rows, quarantined_by_rule, quarantined_as_duplicate in one row.

    clean_rows is the number of distinct keys among valid rows, computed by a
    distinct aggregate that combines map-side; no row is materialised twice.
    """
    bad = breaks_any(rules)
    stats = df.agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_if(bad).alias("quarantined_by_rule"),
                   F.count_distinct(F.when(~bad, F.col(key))).alias("clean_rows"))
    return stats.select(
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        F.col("quarantined_by_rule").cast("bigint").alias("quarantined_by_rule"),
        (F.col("raw_rows") - F.col("quarantined_by_rule") - F.col("clean_rows"))
        .cast("bigint").alias("quarantined_as_duplicate"))
