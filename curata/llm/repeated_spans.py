"""Removing passages that repeat anywhere in a corpus, byte for byte.

Every byte covered by a string of ``length`` bytes that starts in a second
place too is removed.  Sorting the suffixes of a whole corpus would be the
direct way; here only suffixes that can matter are sorted:

1. Each window of ``length`` bytes is named by its smallest short substring
   (its anchor), which depends on the window's bytes alone.  Neighbouring
   windows share anchors, so there is one row per run of windows, and runs whose
   anchor occurs once in the corpus are done.
2. A run whose whole excerpt occurs again under the same anchor is repeated
   throughout.  One run of each different excerpt stands for the others.
3. Different excerpts that share an anchor meet in a task with their bytes.  The
   suffixes from their anchors are merge-sorted; two suffixes are compared at the
   end of their common extension, which a binary search over prefix hashes finds.
   Neighbours in that order share the longest extensions to the right, so they
   settle most windows and rule out the others; matches are checked byte by byte.
   Windows that may still match a farther suffix are compared by window hash.
4. Where too many different excerpts share an anchor, their runs are halved by
   where the anchor lies in a window.  The bytes that all windows of a half have
   in common are a longer anchor, shared by fewer texts, and steps 2 and 3 follow
   again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from curata.llm.chunks import give_back_memory, slices
from curata.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

#: Anchors have at least this many bytes, and a quarter of a window's: shorter ones repeat by chance.
SHORTEST_ANCHOR = 32
#: Bytes of a text that are hashed at a time.
PIECE = 1 << 18
_RUNS = "array<struct<name:long,whole:long,first:int,last:int,anchor:int>>"
_INDEX_BITS = np.uint64(24)


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive keys."""
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.uint64(2 ** 64 - 1))
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _anchor_size(length: int) -> int:
    return min(length, max(SHORTEST_ANCHOR, length // 4))


def anchored_runs(data: np.ndarray, length: int):
    """(anchor hash, first window, last window, anchor position) of each run of windows in one text."""
    found, size = [], _anchor_size(length)
    for at in range(0, len(data) - length + 1, PIECE):
        part = data[at:at + PIECE + length - 1]
        prefix = prefix_hashes(part)
        starts = np.arange(len(part) - size + 1)
        names = substring_hashes(prefix, starts, starts + size)
        # The leftmost of equal hashes wins: its index fills the low bits.
        keys = (names >> _INDEX_BITS << _INDEX_BITS) | starts.astype(np.uint64)
        anchor = (_sliding_least(keys, length - size + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        found.append((names[anchor[first]].view(np.int64), first + at, last + at, anchor[first] + at))
    return [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 4


def excerpt_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the excerpts [start, end), sorted by start, as signed integers."""
    found = [np.empty(0, np.int64)]
    for at in range(0, len(data), PIECE):
        own = slice(*np.searchsorted(start, [at, at + PIECE]))
        if own.start < own.stop:
            prefix = prefix_hashes(data[at:end[own].max()])
            found.append(substring_hashes(prefix, start[own] - at, end[own] - at).view(np.int64))
    return np.concatenate(found)


def _scan(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches):
        for batch in batches:
            for at, n in slices(batch.column(1), 1 << 20):
                data, bounds = text_bytes(batch.column(1).slice(at, n))
                runs = [anchored_runs(data[a:b], length) for a, b in zip(bounds[:-1], bounds[1:])]
                name, first, last, anchor = (np.concatenate(x) for x in zip(*runs))
                sizes = [len(r[0]) for r in runs]
                offsets, text = np.concatenate([[0], np.cumsum(sizes)]), np.repeat(bounds[:-1], sizes)
                whole = excerpt_hashes(data, text + first, text + last + length)
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()),
                    pa.StructArray.from_arrays(
                        [pa.array(name), pa.array(whole), *(pa.array(x, pa.int32()) for x in (first, last, anchor))],
                        ["name", "whole", "first", "last", "anchor"]))
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(np.diff(bounds)),
                                                  pa.array(digests, pa.binary()), lists],
                                                 ["id", "n_bytes", "digest", "runs"])

    return docs.mapInArrow(scan, f"id long, n_bytes long, digest binary, runs {_RUNS}")


class Suffixes:
    """Suffixes of one byte array, each with its own end, compared by prefix hashes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.start, self.end = data, start, end
        self.prefix = prefix_hashes(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes a and b, by binary search."""
        x, y = self.start[a], self.start[b]
        low, high = np.zeros(len(a), np.int64), np.minimum(self.end[a] - x, self.end[b] - y)
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            same = substring_hashes(self.prefix, x, x + middle) == substring_hashes(self.prefix, y, y + middle)
            low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
        return low

    def less(self, a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts before b; ``ties`` is the answer for equal ones."""
        n = self.common(a, b)
        x, y = self.start[a] + n, self.start[b] + n
        ended_a, ended_b = x >= self.end[a], y >= self.end[b]
        top = len(self.data) - 1
        return np.where(ended_a | ended_b, np.where(ended_a & ended_b, ties, ended_a),
                        self.data[np.minimum(x, top)] < self.data[np.minimum(y, top)])

    def order(self, group: np.ndarray) -> np.ndarray:
        """Merge sort within groups (equal values of ``group`` are adjacent): indexes in suffix order."""
        begin = np.searchsorted(group, group)
        end = np.searchsorted(group, group, "right")
        order, width = np.arange(len(group)), 1
        while (active := np.flatnonzero(end - begin > width)).size:
            place = active - begin[active]
            base = begin[active] + place // (2 * width) * (2 * width)
            middle = np.minimum(base + width, end[active])
            in_left = active < middle
            low = np.where(in_left, middle, base)
            other = low.copy()
            high = np.where(in_left, np.minimum(base + 2 * width, end[active]), middle)
            while (open_ := np.flatnonzero(low < high)).size:  # the rank of each suffix in the other run
                at = (low[open_] + high[open_]) >> 1
                before = self.less(order[at], order[active[open_]], ~in_left[open_])
                low[open_[before]] = at[before] + 1
                high[open_[~before]] = at[~before]
            own = active - np.where(in_left, base, middle)
            merged = order.copy()
            merged[base + own + low - other] = order[active]
            order, width = merged, 2 * width
        return order


def repeated_windows(data: np.ndarray, start: np.ndarray, anchor: np.ndarray, end: np.ndarray,
                     group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts [start, end) that some other text of the same group has too.

    ``anchor`` is where the shared substring lies in each text; texts of a
    group are adjacent.  Returns indexes of texts and window starts.
    """
    suffixes = Suffixes(data, anchor, end)
    order = suffixes.order(group)
    a, b = order[:-1], order[1:]
    near = group[a] == group[b]
    a, b = a[near], b[near]
    right = suffixes.common(a, b)
    # Common extension to the left of the anchors, by the same search.
    low, high = np.zeros(len(a), np.int64), np.minimum(anchor[a] - start[a], anchor[b] - start[b])
    while (open_ := low < high).any():
        middle = (low + high + 1) >> 1
        same = (substring_hashes(suffixes.prefix, anchor[a] - middle, anchor[a])
                == substring_hashes(suffixes.prefix, anchor[b] - middle, anchor[b]))
        low, high = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, high)
    raw = data.tobytes()
    for i in np.flatnonzero(low + right >= length):
        p, q = anchor[a[i]], anchor[b[i]]
        if raw[p - low[i]:p + right[i]] != raw[q - low[i]:q + right[i]]:  # a hash collision
            low[i] = right[i] = 0

    n = len(start)
    farthest = np.zeros(n, np.int64)
    for x in (a, b):
        np.maximum.at(farthest, x, right)
    windows = np.maximum(end - length - start + 1, 0)
    base = np.concatenate([[0], np.cumsum(windows)])
    edge = np.zeros(base[-1] + 1, np.int64)
    for x in (a, b):  # windows that hold the anchor and lie inside the common extension
        first = np.maximum(anchor[x] - low, start[x])
        last = np.minimum(anchor[x] + right, end[x]) - length
        fits = last >= first
        np.add.at(edge, base[x[fits]] + first[fits] - start[x[fits]], 1)
        np.add.at(edge, base[x[fits]] + last[fits] - start[x[fits]] + 1, -1)
    settled = np.cumsum(edge)[:-1] > 0

    # No suffix reaches farther than a neighbour does: later windows can't match at all.
    text = np.repeat(np.arange(n), windows)
    at = np.arange(base[-1]) - base[text] + start[text]
    possible = ~settled & (at + length <= anchor[text] + farthest[text])
    doubtful = np.zeros(len(group), bool)
    doubtful[text[possible]] = True
    if doubtful.any():
        mixed = np.isin(group, group[doubtful])
        test = np.flatnonzero(mixed[text])
        test = test[np.argsort(substring_hashes(suffixes.prefix, at[test], at[test] + length), kind="stable")]
        names = substring_hashes(suffixes.prefix, at[test], at[test] + length)
        twin = np.flatnonzero(names[1:] == names[:-1])
        settled[test[twin]] = settled[test[twin + 1]] = True
    return text[settled], at[settled]


def _spans(ids: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Runs of consecutive window starts per id, as (id, first, last)."""
    order = np.lexsort((at, ids))
    ids, at = ids[order], at[order]
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (at[1:] > at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(at[first]), pa.array(at[last])],
                                      ["id", "first", "last"])


def _compare_excerpts(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settle the runs whose whole excerpt (``whole``: its hash) occurs again under the same name.

    Returns these (id, first, last), and one run of each different excerpt of the
    names under which some excerpt occurs once, with ``size``, their number.
    """
    others = [c for c in runs.columns if c not in ("name", "whole")]
    kinds = stored(runs.groupBy("name", "whole").agg(F.count("*").alias("n"), F.first(F.struct(*others)).alias("one")),
                   "different-excerpts", compression="zstd")
    again = runs.join(kinds.where("n > 1").select("name", "whole"), ["name", "whole"]).select("id", "first", "last")
    open_ = kinds.groupBy("name").agg(F.count("*").alias("size"), F.min("n").alias("least")).where(
        "size > 1 and least = 1").select("name", "size")
    return again, kinds.join(open_, "name").select("name", "size", "one.*")


def _halves(cuts: DataFrame, length: int) -> DataFrame:
    """Halve runs by how far before the anchor their windows start (``low`` to ``high`` - 1 bytes).

    All windows of a half have some bytes in common, which name it.
    """
    def halve(batches):
        for batch in batches:
            for row, n in slices(batch["cut"]):
                part = batch.slice(row, n)
                data, bounds = text_bytes(part["cut"])
                raw, prefix, begin = data.tobytes(), prefix_hashes(data), bounds[:-1]
                first, anchor, low, high = (np.asarray(part[c]) for c in ("first", "anchor", "low", "high"))
                middle = (low + high) >> 1
                for near, far in ((low, middle), (middle, high)):
                    start = np.maximum(anchor - far + 1, 0)
                    last = np.minimum(anchor - near, np.diff(bounds) - length)
                    own = np.flatnonzero((start <= last) & (near < far))
                    at, end = (begin + start)[own], (begin + last)[own] + length
                    core = (begin + anchor)[own]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(substring_hashes(prefix, core - near[own], core - far[own] + 1 + length).view(np.int64)),
                         pa.array(substring_hashes(prefix, at, end).view(np.int64)), part["id"].take(pa.array(own)),
                         *(pa.array(x[own]) for x in (first + start, first + last, anchor - start, near, far)),
                         pa.array([raw[a:b] for a, b in zip(at, end)], pa.binary())],
                        ["name", "whole", "id", "first", "last", "anchor", "low", "high", "cut"])

    return cuts.mapInArrow(halve, "name long, whole long, id long, first long, last long, anchor long, "
                                  "low long, high long, cut binary")


def with_text(docs: DataFrame, rows: DataFrame, key: str = "id") -> DataFrame:
    """Join ``rows`` to the documents they are about; most texts of others are left out before the shuffle.

    Every task gets a bitmap of hashed keys, two bytes for each of ``rows``.
    One in sixteen other texts passes it, and the join drops those.
    """
    slot = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(16 * max(1, rows.count())))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot).cast("int")
    marks = rows.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = (docs.join(F.broadcast(marks), bucket == F.col("__bucket"))
              .where(F.getbit(byte, bit.bitwiseAND(7)) == 1).select(*docs.columns))
    return marked.join(rows, key)


def repeated_spans(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text",
                   group_limit: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Find every byte covered by a string of ``length`` bytes that starts in two places.

    ``key`` holds distinct integers; a null text is empty.  Returns two tables:
    texts (id, n_bytes, digest: SHA-256 of the whole text, copied: whether the
    whole text repeats as another row) and spans (id, spans: sorted disjoint
    [start, end) byte ranges), the latter for texts with anything repeated that
    aren't whole copies.  No more than ``group_limit`` different excerpts are
    compared in one task at a time.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    scanned = stored(_scan(docs, length), "anchors", compression="zstd")
    copies = scanned.where(F.col("n_bytes") >= length).groupBy("digest").agg(
        (F.count("*") > 1).alias("copied")).where("copied")
    texts = stored(scanned.select("id", "n_bytes", "digest").join(copies, "digest", "left").select(
        "id", "n_bytes", "digest", F.coalesce("copied", F.lit(False)).alias("copied")), "texts")

    runs = scanned.select("id", F.inline("runs"))
    names = runs.groupBy("name").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike")).where("n > 1")
    # Most shared anchors have one excerpt everywhere; those runs are settled and keep no hashes.
    shared = stored(runs.join(names.select("name", "alike"), "name").select(
        "id", "first", "last", *[F.when(~F.col("alike"), F.col(c)).alias(c) for c in ("name", "whole", "anchor")]),
        "shared-anchors", compression="zstd")
    again, differing = _compare_excerpts(shared.where("name is not null"))
    wanted = stored(differing.groupBy("id").agg(
        F.collect_list(F.struct("name", "size", "first", "last", "anchor")).alias("runs")), "wanted-excerpts")
    kinds = "array<struct<name:long,size:long,first:int,last:int,anchor:int>>"

    def excerpts(batches):
        for batch in batches:
            for at, n in slices(batch.column(1)):
                data, bounds = text_bytes(batch.column(1).slice(at, n))
                lists = batch.column(2).slice(at, n)
                own = lists.flatten()
                name, size, first, last, anchor = (np.asarray(x) for x in own.flatten())
                row = np.repeat(np.arange(n), np.diff(np.asarray(lists.offsets)))
                raw = data.tobytes()
                begin = bounds[row] + first
                cut = [raw[a:b] for a, b in zip(begin, bounds[row] + last + length)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name), pa.array(size), batch.column(0).slice(at, n).take(pa.array(row)),
                     pa.array(first, pa.int64()), pa.array(anchor - first, pa.int64()), pa.array(cut, pa.binary())],
                    ["name", "size", "id", "first", "anchor", "cut"])

    cuts = (with_text(docs, wanted).select("id", "text", F.col("runs").cast(kinds))
            .mapInArrow(excerpts, "name long, size long, id long, first long, anchor long, cut binary"))
    cuts = stored(cuts, "excerpts", compression="zstd").select(
        "*", F.lit(0).cast("long").alias("low"), F.lit(length - _anchor_size(length) + 1).cast("long").alias("high"))

    def compare(table: pa.Table):
        """Compare the texts of each name, about a megabyte at a time."""
        name = np.asarray(table["name"])
        done = np.cumsum(np.asarray(pc.binary_length(table["cut"]), dtype=np.int64))
        at = 0
        while at < len(name):
            full = min(int(np.searchsorted(done, (done[at - 1] if at else 0) + (1 << 20), "right")), len(name) - 1)
            end = int(np.searchsorted(name, name[full]))  # names stay together
            end = end if end > at else int(np.searchsorted(name, name[full], "right"))
            yield compared(table.slice(at, end - at))
            at = end
        give_back_memory()

    def compared(table: pa.Table) -> pa.RecordBatch:
        data, bounds = text_bytes(table["cut"].combine_chunks())
        name, ids, first, anchor = (np.asarray(table[c]) for c in ("name", "id", "first", "anchor"))
        text, at = repeated_windows(data, bounds[:-1], bounds[:-1] + anchor, bounds[1:], name, length)
        return _spans(ids[text], at - bounds[text] + first[text])

    def meet(batches):
        waiting: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by name; the last name of a batch may go on in the next
            if not len(batch):
                continue
            name = np.asarray(batch.column(0))
            if waiting and waiting[-1].column(0)[-1].as_py() != name[0]:
                yield from compare(pa.Table.from_batches(waiting))
                waiting = []
            last = int(np.searchsorted(name, name[-1]))
            if last:
                yield from compare(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from compare(pa.Table.from_batches(waiting))

    found = shared.where("name is null").select("id", "first", "last").union(again)
    while True:
        few = cuts.where(F.col("size") <= group_limit).select("name", "id", "first", "anchor", "cut")
        found = found.union(few.repartition("name").sortWithinPartitions("name")
                            .mapInArrow(meet, "id long, first long, last long"))
        many = cuts.where(F.col("size") > group_limit)
        if many.isEmpty():
            break
        again, cuts = _compare_excerpts(stored(_halves(many, length), "halved-excerpts", compression="zstd"))
        found = found.union(again)

    ranges = F.array_sort(F.collect_set(F.struct(F.col("first").alias("start"),
                                                 (F.col("last") + length).alias("end"))))
    joined = F.aggregate(
        ranges, F.lit([]).cast("array<struct<start:long,end:long>>"),
        lambda done, x: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= x["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1),
                     F.array(F.struct(F.element_at(done, -1)["start"].alias("start"),
                                      F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(x))))
    spans = found.groupBy("id").agg(joined.alias("spans"))
    spans = spans.join(texts.where("copied").select("id"), "id", "left_anti")
    return texts, stored(spans, "repeated-spans")


@F.arrow_udf(BinaryType())
def kept_bytes(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, as bytes."""
    return pa.array([_cut(t, s, False) for t, s in zip(text, spans)], pa.binary())


@F.arrow_udf(StringType())
def kept_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text; a character that a span covers in part stays."""
    return pa.array([_cut(t, s, True).decode() for t, s in zip(text, spans)], pa.string())


def _cut(text: pa.Scalar, spans: pa.Scalar, whole_characters: bool) -> bytes:
    data = text.as_buffer().to_pybytes() if text.is_valid else b""
    parts, done = [], 0
    for span in spans.as_py() or []:
        start, end = span["start"], span["end"]
        if whole_characters:
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(data) and data[end] & 0xC0 == 0x80:
                end -= 1
        parts.append(data[done:start])
        done = end
    return b"".join([*parts, data[done:]])


def without_repeated_spans(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut out of their text; documents of which nothing is left go.

    All columns stay.  Texts that were null or empty before stay as they are.
    """
    texts, spans = repeated_spans(docs, length, key, text)
    found = (texts.where("copied").select(F.col("id").alias("__id"), F.lit(None).cast(
        spans.schema["spans"].dataType).alias("__spans")).union(spans))
    cut = docs.join(found, F.col(key) == F.col("__id"), "left")
    left = F.when(F.col("__id").isNull(), F.col(text)).when(
        F.col("__spans").isNull(), F.lit("")).otherwise(kept_text(F.col(text), F.col("__spans")))
    return (cut.withColumn(text, left).where(F.col("__id").isNull() | (F.length(text) > 0))
            .select(*docs.columns))
