"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Texts become templates: numbers, names in the middle of a sentence and units
after a number turn into typed placeholders.  Windows of a template are
hash-joined between documents and benchmark items.  Other values may fill the
placeholders, but an item's value must become the same one throughout.  Where it
doesn't, its most frequent replacement counts, and windows with another one are
left out: a copy that changed a repeated value in one place is still a copy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.chunks import slices
from curata.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

#: Units that are placeholders when they follow a number.
UNITS = ("cm dollars euros feet ft g gallons grams hours hr hrs inches kg kilograms kilometers km kmh l lb lbs "
         "liters m meters miles min minutes ml mm mph ounces oz percent pounds s seconds years yards").split()
#: The window filter has this many slots; it never grows with the benchmark.
FILTER_SLOTS = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CLASS = np.zeros(256, np.uint8)  # 0: between words, 1: letter, 2: digit
_CLASS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASS[48:58] = 2
_STOPS = np.zeros(256, bool)
_STOPS[list(b'.!?:;"\n')] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))


def _unit_hashes() -> np.ndarray:
    data, bounds = text_bytes(pa.array(UNITS))
    return substring_hashes(prefix_hashes(data), bounds[:-1], bounds[1:])


def templates(column: pa.Array, words: int):
    """Template windows of a text column.

    Returns row and hash of each window, the placeholder value of
    every word of the column (0 for an ordinary word), and where in those each
    window begins.  Windows with fewer than two ordinary words say nothing and are left out.  A
    text of fewer words than a window has one window, filled with blanks.
    """
    data, bounds = text_bytes(column)
    kind = _CLASS[data]
    inner = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1
    kind[inner[(kind[inner - 1] == 2) & (kind[inner + 1] == 2)]] = 2  # 1,234.5 is one number
    edge = np.ones(len(data), bool)
    edge[1:] = kind[1:] != kind[:-1]
    edge[bounds[:-1][bounds[:-1] < len(data)]] = True
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(data))[:len(start)]
    word = kind[start] > 0
    start, end = start[word], end[word]
    value = substring_hashes(prefix_hashes(_LOWER[data]), start, end)

    row = np.searchsorted(bounds, start, "right") - 1
    later = np.zeros(len(start), bool)
    later[1:] = row[1:] == row[:-1]
    number = kind[start] == 2
    unit = np.zeros(len(start), bool)
    unit[1:] = number[:-1] & later[1:] & np.isin(value[1:], _unit_hashes())
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
    second = data[np.minimum(start + 1, len(data) - 1)] if len(data) else start
    name = later & (data[start] >= 65) & (data[start] <= 90) & (second >= 97) & (end > start + 1)
    name[1:] &= stops[start[1:]] == stops[end[:-1]]
    code = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], value)
    slot = np.where(number | unit | name, value, np.uint64(0))

    # Short texts get blanks, so that every text with a word has a window.
    counts = np.bincount(row, minlength=len(column))
    blanks = np.where((counts > 0) & (counts < words), words - counts, 0)
    where = np.repeat(np.cumsum(counts), blanks)
    code, slot, row = (np.insert(x, where, y) for x, y in (
        (code, np.uint64(1)), (slot, np.uint64(0)), (row, np.repeat(np.arange(len(column)), blanks))))
    n = max(len(code) - words + 1, 0)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.uint64), slot, np.empty(0, np.int64)
    windows = np.zeros(n, np.uint64)
    for i in range(words):
        windows = mix(windows + code[i:i + n])
    ordinary = np.concatenate([[0], np.cumsum(slot == 0)])
    good = np.flatnonzero((row[:n] == row[words - 1:]) & (ordinary[words:] - ordinary[:n] >= 2))
    return row[good], windows[good], slot, good


def _windows(texts: DataFrame, key: str, text: str, words: int, known: np.ndarray | None = None) -> DataFrame:
    mask = np.uint64(FILTER_SLOTS - 1)

    def find(batches):
        for batch in batches:
            for at, n in slices(batch.column(1), 2 << 20):
                row, window, slot, good = templates(batch.column(1).slice(at, n), words)
                if not len(row):
                    continue
                if known is not None:
                    hit = known[window & mask] & known[(window >> np.uint64(20)) & mask]
                    row, window, good = row[hit], window[hit], good[hit]
                values = slot[good[:, None] + np.arange(words)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window.view(np.int64)), batch.column(0).slice(at, n).take(pa.array(row)),
                     pa.ListArray.from_arrays(
                         pa.array(np.arange(len(row) + 1, dtype=np.int32) * words), pa.array(values.ravel()))],
                    ["window", "id", "slots"])

    return texts.select(F.col(key).cast("long"), text).mapInArrow(
        find, "window long, id long, slots array<long>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80,
                      key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold at least ``percent`` of a benchmark item's template windows.

    Windows whose values don't fit the rest of the copy are not counted on either
    side, but at least half of the item's windows must match and fit.
    Returns (key, item_key, matched_windows, item_windows, same_values): the
    last says whether the values are the item's own or were replaced.  Null or
    empty texts and items match nothing.
    """
    items = stored(_windows(benchmark, item_key, item_text, words), "benchmark-windows")
    slots = [F.col("window").bitwiseAND(FILTER_SLOTS - 1),
             F.shiftrightunsigned("window", 20).bitwiseAND(FILTER_SLOTS - 1)]
    known = np.zeros(FILTER_SLOTS, bool)  # at most FILTER_SLOTS numbers come back
    known[[r[0] for r in items.select(F.explode(F.array(*slots))).distinct().collect()]] = True

    sizes = items.groupBy("id").agg(F.count_distinct("window").alias("item_windows")).withColumnRenamed("id", "item")
    items = items.select("window", F.col("id").alias("item"), F.col("slots").alias("item_slots"))
    hits = stored(_windows(docs, key, text, words, known).join(items, "window"), "template-matches")

    # What each value of an item became in each document, most often.
    values = (hits.select("id", "item", F.inline(F.arrays_zip("item_slots", "slots"))).where("item_slots != 0")
              .groupBy("id", "item", "item_slots", "slots").count()
              .groupBy("id", "item", "item_slots").agg(F.max(F.struct("count", "slots")).alias("usual"))
              .groupBy("id", "item").agg(F.map_from_entries(F.collect_list(F.struct("item_slots", "usual.slots"))).alias("usual")))
    keeps = F.forall(F.arrays_zip("item_slots", "slots"),
                     lambda x: (x["item_slots"] == 0) | (F.col("usual")[x["item_slots"]] == x["slots"]))
    found = (hits.join(values, ["id", "item"], "left")
             .groupBy("id", "item", "window").agg(F.bool_or(keeps).alias("keeps"),
                                                  F.bool_or(F.col("slots") == F.col("item_slots")).alias("same"))
             .groupBy("id", "item").agg(F.count_if("keeps").alias("matched_windows"), F.count_if(~F.col("keeps")).alias("odd"),
                                        F.bool_and("same").alias("same_values")))
    return (found.join(sizes, "item")
            .where((100 * F.col("matched_windows") >= percent * (F.col("item_windows") - F.col("odd")))
                   & (2 * F.col("matched_windows") >= F.col("item_windows")))
            .select(F.col("id").alias(key), F.col("item").alias(item_key), "matched_windows", "item_windows",
                    "same_values"))
