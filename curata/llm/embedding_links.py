"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to it if their inner product
is large.  Close vectors share some filter with near certainty, others hardly
ever.  Directions form product codes: each is a combination of one codeword
per half of a randomly rotated space, so a vector finds all its filters by
combining its best codewords instead of trying every direction.  Filters of one
code depend on each other, so there are several codes with rotations of their
own, as many as sample pairs need to meet.  Vectors meet in their filters, and
exact cosines decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.components import connected_components
from curata.llm.storage import stored

BLOCK = 1024


class CapFilters:
    """Filters for ``count`` vectors of ``size`` numbers, to find pairs of at least ``cosine``.

    At most ``missed`` of the sample pairs with just that cosine share no
    filter; closer pairs are missed less.  Up to ``BLOCK`` vectors are all in one filter.
    """

    def __init__(self, count: int, size: int, cosine: float, missed: float = 0.001, per_filter: int = 100):
        self.codes: list[tuple[np.ndarray, np.ndarray]] = []
        self.words = 0
        if count <= BLOCK or cosine <= 0:  # caps tell nothing about vectors at right angles
            return
        random = np.random.default_rng(5)
        room = max(size, 8)  # short vectors are filled up with zeros
        # A higher bar keeps the filters of a larger table as small.
        share = min(0.05, per_filter / count)
        angles = np.linspace(0, np.pi, 100_001)
        within = np.cumsum(np.sin(angles) ** (room - 2))
        self.bar = float(np.cos(angles[np.searchsorted(within, share * within[-1])]))
        self.words = int(np.ceil((2 / share) ** 0.5))  # a vector has about two filters of each code

        one, other = random.normal(size=(2, 4000, room))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(axis=1, keepdims=True) * one
        other *= max(1 - cosine ** 2, 0) ** 0.5 / np.linalg.norm(other, axis=1, keepdims=True)
        other += cosine * one
        allowed = missed * len(one)
        while len(one) > allowed:  # pairs that share no filter yet
            turn = np.linalg.qr(random.normal(size=(room, room)))[0]
            code = []
            for half in (turn[:, :room // 2], turn[:, room // 2:]):
                words = random.normal(size=(half.shape[1], self.words))
                code.append(half @ (words / np.linalg.norm(words, axis=0)) / 2 ** 0.5)
            pairs = [row * self.words ** 2 + found for row, found in (self._reached(x, code) for x in (one, other))]
            apart = np.ones(len(one), bool)
            apart[np.intersect1d(*pairs) // self.words ** 2] = False
            one, other = one[apart], other[apart]
            self.codes.append((code[0][:size], code[1][:size]))

    def _reached(self, vectors: np.ndarray, code) -> tuple[np.ndarray, np.ndarray]:
        """Row and filter wherever a vector reaches the bar of a filter of one code, in rising order."""
        x, y = vectors @ code[0], vectors @ code[1]
        row, i = np.nonzero(x >= self.bar - y.max(axis=1, keepdims=True))  # no other codeword can reach the bar
        at, j = np.nonzero(y[row] >= self.bar - x[row, i][:, None])
        return row[at], i[at] * self.words + j

    def decode(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The filters of each unit vector, in rising order."""
        if not self.codes:
            return [np.zeros(1, np.int64)] * len(vectors)
        lists = []
        for part in np.split(vectors, range(BLOCK, len(vectors), BLOCK)):
            rows, found = zip(*(self._reached(part, code) for code in self.codes))
            row = np.concatenate(rows)
            found = np.concatenate([n * self.words ** 2 + f for n, f in enumerate(found)])
            lists += np.split(found[np.argsort(row, kind="stable")],
                              np.cumsum(np.bincount(row, minlength=len(part)))[:-1])
        return lists


def unit_vectors(column: pa.Array) -> np.ndarray:
    """The vectors of a list column in double precision, scaled to length one."""
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(units, ids, copies, filters, own, cell, here, cosine):
    """Links of one filter: summed copies of the partners, and the smallest id of each local component."""
    close = units @ units.T >= cosine
    np.fill_diagonal(close, False)
    if cell[0] != cell[1]:
        close &= own[:, None] != own
    root = np.arange(len(ids))
    while True:  # smallest index within reach
        least = np.minimum(root, np.where(close, root, len(ids)).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    # A pair counts in the first filter that it shares.
    linked = np.flatnonzero(close.any(axis=1))
    earlier = [f[f < here] for f in (filters[i] for i in linked)]
    names, at = np.unique(np.concatenate(earlier or [np.empty(0, np.int64)]), return_inverse=True)
    counted = close[np.ix_(linked, linked)]
    if len(names):
        member = np.zeros((len(linked), len(names)), np.float32)
        member[np.repeat(np.arange(len(linked)), [len(f) for f in earlier]), at] = 1
        counted &= member @ member.T == 0
    return ids[linked], counted @ copies[linked], ids[root[linked]]


def embedding_groups(vectors: DataFrame, cosine: float = 0.9, key: str = "vec_id",
                     embedding: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` and group them.

    Returns (key, n_links, component_id, kept).  ``key`` holds distinct
    integers.  Vectors of each length are compared among themselves.  Vectors that
    are null or zero, or hold null or non-finite numbers, are linked with nothing.
    Equal vectors are compared as one and counted as many.
    """
    numbers = F.col(embedding).cast("array<double>")
    sound = (F.forall(numbers, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
             & F.exists(numbers, lambda x: x != 0))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(embedding).alias("vector"),
                          F.coalesce(sound, F.lit(False)).alias("sound"))
    classes = stored(rows.where("sound").groupBy("vector").agg(F.min("id").alias("lead"), F.count("*").alias("copies")),
                     "vector-classes")
    lengths = classes.groupBy(F.size("vector").alias("length")).count().where(F.col("count") > BLOCK).collect()
    caps = {r["length"]: CapFilters(r["count"], r["length"], cosine) for r in lengths}
    few = CapFilters(0, 1, cosine)

    def place(batches):
        for batch in batches:
            sizes = np.asarray(batch.column(2).value_lengths())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                found = caps.get(int(size), few).decode(unit_vectors(part.column(2)))
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]), pa.int32()),
                    pa.array(np.concatenate(found) + (int(size) << 40), pa.int64()))  # each length has its own filters
                yield pa.RecordBatch.from_arrays([*part.columns, lists], ["id", "copies", "vector", "filters"])

    kind = rows.schema["vector"].dataType.simpleString()
    placed = stored(classes.select(F.col("lead").alias("id"), "copies", "vector").mapInArrow(
        place, f"id long, copies long, vector {kind}, filters array<long>"), "filtered-vectors")
    # Filters with many vectors are compared block against block.
    sizes = (placed.select(F.explode("filters").alias("filter")).groupBy("filter").count().where("count > 1")
             .select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (placed.select("*", F.explode("filters").alias("filter")).join(sizes, "filter").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("filter", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                     "id", "copies", "vector", "filters")
             .repartition("filter", "i", "j").sortWithinPartitions("filter", "i", "j"))

    def meet(table: pa.Table):
        table = table.combine_chunks()
        here, i, j, own, ids, copies = (np.asarray(table[c]) for c in ("filter", "i", "j", "own", "id", "copies"))
        vectors = table["vector"].chunk(0)
        lists = table["filters"].chunk(0)
        flat, at = np.asarray(lists.flatten()), np.asarray(lists.offsets)
        at = at - at[0]
        new = np.flatnonzero((np.diff(here, prepend=-1) != 0) | (np.diff(i, prepend=-1) != 0) | (np.diff(j, prepend=-1) != 0))
        for a, b in zip(new, [*new[1:], len(here)]):
            if b - a > 1:
                filters = [flat[at[x]:at[x + 1]] for x in range(a, b)]
                found = _links(unit_vectors(vectors.slice(a, b - a)), ids[a:b], copies[a:b], filters, own[a:b], (i[a], j[a]), here[a], cosine)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "links", "root"])

    def compare(batches):
        waiting: list[pa.RecordBatch] = []
        cell = lambda batch, row: tuple(batch.column(c)[row].as_py() for c in range(3))
        for batch in batches:  # a cell may go on in the next batch
            if not len(batch):
                continue
            if waiting and cell(waiting[-1], -1) != cell(batch, 0):
                yield from meet(pa.Table.from_batches(waiting))
                waiting = []
            keys = np.stack([np.asarray(batch.column(c), dtype=np.int64) for c in range(3)])
            last = len(batch) - int((keys == keys[:, -1:]).all(axis=0)[::-1].cumprod().sum())
            if last:
                yield from meet(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from meet(pa.Table.from_batches(waiting))

    links = stored(dealt.mapInArrow(compare, "id long, links long, root long"), "vector-links")
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    of_class = (classes.select("vector", "lead", "copies")
                .join(links.groupBy(F.col("id").alias("lead")).agg(F.sum("links").alias("links")), "lead", "left")
                .join(groups.withColumnRenamed("id", "lead"), "lead", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                        F.coalesce("component", "lead").alias("component")))
    out = rows.where("sound").join(of_class, "vector").select("id", "links", "component").union(
        rows.where("not sound").select("id", F.lit(0).cast("long"), "id"))
    return out.select(F.col("id").alias(key), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      (F.col("id") == F.col("component")).alias("kept"))
