"""Near-duplicate documents by SetSketch registers, confirmed on the full shingle sets.

A document's set of word shingles is summarised by registers that hold the
logarithm of minima of exponential variables, rounded down.  Registers of a
union are the larger of each pair, and two sets agree in a register about as
often as their similarity says.  Documents that agree in a whole band of
registers are candidates; a likelihood estimate from all registers sorts out
the hopeless ones, and the full sets decide.

No step looks at all pairs of a group of copies.  Equal sets are one class
from the start.  In every bucket the members are first compared with its
smallest document, which links almost all of them; only members that are still
in different components are then compared with each other, in blocks, and a
finer sketch keeps texts that merely share a template from becoming candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.chunks import slices
from curata.llm.components import connected_components
from curata.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Registers hold floor(1 - log_BASE(minimum)), cut to 16 bits.
BASE = 1.001
BLOCK = 1024
#: Bins of the finer sketch, one byte each.
BINS = 1024

_SEEDS = np.random.default_rng(7).integers(0, 1 << 32, (2, REGISTERS, 1), dtype=np.uint32)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def shingle_sets(column: pa.Array, words: int):
    """The sorted 64-bit hashes of each text's distinct word shingles, one array per text.

    Words are separated by ASCII white space and compare with A-Z in lower
    case.  A text of fewer words has one shingle, a text without words none.
    """
    data, bounds = text_bytes(column)
    data = _FOLD[data]
    space = _SPACE[data]
    inside = ~space
    # A word starts after white space or where a text starts.
    opens = inside.copy()
    opens[1:] &= space[:-1]
    opens[bounds[:-1][bounds[:-1] < len(data)]] = inside[bounds[:-1][bounds[:-1] < len(data)]]
    start = np.flatnonzero(opens)
    closes = np.append(space, True)
    closes[bounds] = True
    stops = np.flatnonzero(closes)
    end = stops[np.searchsorted(stops, start, "right")]
    word = substring_hashes(prefix_hashes(data), start, end)
    of = np.searchsorted(start, bounds)
    n = len(word) - words + 1
    shingles = np.zeros(max(n, 0), np.uint64)
    for i in range(words):
        shingles = mix(shingles + word[i:i + max(n, 0)])
    for a, b in zip(of[:-1], of[1:]):
        if b - a >= words:
            yield np.unique(shingles[a:b - words + 1])
        elif b > a:
            one = np.zeros(1, np.uint64)
            for x in word[a:b]:
                one = mix(one + x)
            yield mix(one ^ np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), 2048):
        np.minimum(low, (((x[at:at + 2048] ^ _SEEDS[0]) * (_SEEDS[1] | 1))).min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimated_similarity(above: np.ndarray, below: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of sizes ``n`` and ``m``.

    ``above`` and ``below`` count the registers in which the first sketch is
    larger and smaller.  The likelihood is compared on a grid of similarities.
    """
    u, v = n / (n + m), m / (n + m)
    best, chosen = np.full(len(m), -np.inf), np.zeros(len(m))
    with np.errstate(divide="ignore", invalid="ignore"):
        for share in np.linspace(0, 1, 101):
            j = share * np.minimum(u / v, v / u)
            more = -np.log1p(-np.clip(u - v * j, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
            less = -np.log1p(-np.clip(v - u * j, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
            same = np.maximum(1 - more - less, 1e-12)
            fit = (above * np.log(np.maximum(more, 1e-12)) + below * np.log(np.maximum(less, 1e-12))
                   + (REGISTERS - above - below) * np.log(same))
            better = fit > best
            best, chosen = np.where(better, fit, best), np.where(better, j, chosen)
    return chosen


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """A byte of the smallest of the sorted hashes in each of ``BINS`` equal ranges; 0 where there is none."""
    out = np.zeros(BINS, np.uint8)
    bins, first = np.unique((shingles >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32), return_index=True)
    out[bins.astype(np.int64)] = shingles[first] % np.uint64(255) + np.uint64(1)
    return out


def _least_agreement(similarity: float, samples, union=np.inf):
    """The share of ``samples`` that agree in two sets of at least this similarity, less four standard deviations.

    Samples drawn without repeats from a small ``union`` vary less.
    """
    left = 1 if np.isscalar(union) else np.clip((union - samples) / np.maximum(union - 1, 1), 0, 1)
    return similarity - 4 * (similarity * (1 - similarity) / samples * left) ** 0.5 - 1 / samples


def _signatures(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def sign(batches):
        for batch in batches:
            for at, n in slices(batch.column(1)):
                sizes, marks, sketches = [], [], []
                for s in shingle_sets(batch.column(1).slice(at, n), words):
                    sizes.append(len(s))
                    # Two independent sums name the set.
                    marks.append(np.array([mix(s).sum(), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum()],
                                          np.uint64).tobytes() if len(s) else None)
                    sketches.append(registers(s).tobytes() if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(sizes, pa.int64()), pa.array(marks, pa.binary()),
                     pa.array(sketches, pa.binary())], ["id", "n", "mark", "sketch"])

    return docs.select(F.col(key).cast("long"), text).mapInArrow(
        sign, "id long, n long, mark binary, sketch binary")


def _of_sets(docs: DataFrame, ids: DataFrame, make, name: str, key: str, text: str, words: int) -> DataFrame:
    """(id, name) of the documents in ``ids``: the bytes of the array that ``make`` gives for the shingle set."""
    def sets(batches):
        for batch in batches:
            for at, n in slices(batch.column(1)):
                own = [make(s).tobytes() for s in shingle_sets(batch.column(1).slice(at, n), words)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(own, pa.binary())],
                                                 ["id", name])

    return (docs.select(F.col(key).cast("long").alias("id"), text).join(ids, "id")
            .mapInArrow(sets, f"id long, {name} binary"))


def _confirmed(docs: DataFrame, pairs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` similar."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    full = stored(_of_sets(docs, ids, lambda s: s, "set", key, text, words), "shingle-sets")

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(full.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
            .join(full.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(similar, "a long, b long"))


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs of different components within a bucket, compared block against block.

    ``members``: bucket, band, size, id, component, n, sketch, fine.  A pair comes
    once, from the first band that its documents share.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = (members.withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.struct(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))))
    bar = percent / 100
    least = _least_agreement(bar, REGISTERS)

    def compare(table: pa.Table) -> pa.Table:
        ids, component, sizes, own = (np.asarray(table[c]) for c in ("id", "component", "n", "own"))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
        fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(len(ids), BINS)
        i, j, band = (table[c][0].as_py() for c in ("i", "j", "band"))
        a, b, above, below = ([np.empty(0, np.int64)] for _ in range(4))
        for x in range(len(ids)):
            with_x = np.flatnonzero((component > component[x]) & ((own != own[x]) | (i == j)))
            if len(with_x):
                # Registers agree about as often as the sets do; half is far below any bar.
                same = sketches[x] == sketches[with_x]
                first = same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
                with_x = with_x[first & (2 * same.sum(axis=1) >= REGISTERS)]
                filled = np.maximum(((fine[x] | fine[with_x]) > 0).sum(axis=1), 1)
                agree = ((fine[x] == fine[with_x]) & (fine[x] > 0)).sum(axis=1) / filled
                union = (sizes[x] + sizes[with_x]) / (1 + bar)
                with_x = with_x[agree >= _least_agreement(bar, filled, union)]
                a.append(np.full(len(with_x), x))
                b.append(with_x)
                above.append((sketches[x] > sketches[with_x]).sum(axis=1))
                below.append((sketches[x] < sketches[with_x]).sum(axis=1))
        a, b, above, below = map(np.concatenate, (a, b, above, below))
        return pa.table([ids[a], ids[b], above, below, sizes[a], sizes[b]], names=["a", "b", "above", "below", "n", "m"])

    def likely(batches):
        for batch in batches:
            if len(batch):
                above, below, n, m = (np.asarray(x) for x in batch.columns[2:])
                close = estimated_similarity(above, below, n, m) >= least
                yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(close))

    pairs = (dealt.select("bucket", "band", "cell.i", "cell.j", "own", "id", "component", "n", "sketch", "fine")
             .groupBy("bucket", "i", "j")
             .applyInArrow(compare, "a long, b long, above long, below long, n long, m long")
             .mapInArrow(likely, "a long, b long"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their shingle sets.

    ``key`` holds distinct integers.  Returns (key, n_shingles, component_id,
    kept): the smallest key reachable over links, and whether it is this one.
    Texts without words are null-safe: they have no shingles, are linked with
    nothing and are kept.  An empty table gives an empty result.
    """
    signed = stored(_signatures(docs, key, text, words), "sketches")
    classes = stored(signed.where("n > 0").groupBy("mark", "n").agg(F.min("id").alias("lead")), "classes")
    first = signed.join(classes.select(F.col("lead").alias("id")), "id")
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", 2 * ROWS * i + 1, 2 * ROWS)) for i in range(BANDS)])
    keys = first.select("id", F.posexplode(bands).alias("band", "bucket"))
    hubs = keys.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = stored(keys.join(hubs, "bucket"), "buckets")

    pairs = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_confirmed(docs, pairs, key, text, words, percent), "confirmed")
    groups = stored(connected_components(links), "components")

    placed = (members.where("size > 2").join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("bucket"))
    apart = stored(placed.join(mixed, "bucket"), "apart")
    fine = _of_sets(docs, apart.select("id").distinct(), fine_sketch, "fine", key, text, words)
    rest = stored(_across(apart.join(signed.select("id", "n", "sketch").join(fine, "id"), "id"), percent)
                  .join(pairs, ["a", "b"], "left_anti"), "pairs-across")
    if not rest.isEmpty():
        more = _confirmed(docs, rest, key, text, words, percent)
        groups = stored(connected_components(links.union(more)), "components")

    of_class = (classes.join(groups, F.col("lead") == F.col("id"), "left")
                .select("mark", "n", F.coalesce("component", "lead").alias("component")))
    out = signed.join(of_class, ["mark", "n"], "left").withColumn("component", F.coalesce("component", "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                      F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
