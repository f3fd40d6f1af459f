"""Toxicity by compression distance.

Two zstandard dictionaries are made from labelled text: one of ordinary words,
one that also holds the toxic text.  Every word of a document is a window that
is compressed with each; text that only the toxic dictionary knows comes out
shorter there.  Windows are written as hashes of their character 4-grams, so that
single shared letters save nothing.  The largest difference in a document is
turned into a probability that was calibrated on labelled documents which took no
part in making the dictionaries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.chunks import slices
from curata.llm.hashing import text_bytes

GRAM = 4
LARGEST = 40
_GAPS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint8)
#: Both dictionaries begin with this, and each window ends with it, so that no window is left uncompressed.
_COMMON = np.arange(64, dtype=np.uint8)
_PARAMETERS = {"strategy": zstandard.STRATEGY_DFAST, "window_log": 18, "hash_log": 17, "chain_log": 17,
               "search_log": 1, "min_match": 5, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}
_KNOWN: dict[int, dict] = {}


def distinct_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct lower-case words of a column, the word at each place, and where each text starts."""
    data, bounds = text_bytes(pc.utf8_lower(column))
    spaced = pa.Array.from_buffers(pa.large_binary(), len(column),
                                   [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_GAPS[data])])
    lists = pc.split_pattern(spaced.cast(pa.large_string()), " ")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), np.asarray(lists.offsets)[:-1]


def _coded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-gram hashes of `` word `` for each word, and how many each has."""
    data = np.frombuffer(b" " + b" ".join(words) + b"    ", np.uint8).astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    grams = (grams ^ grams >> 15) * np.uint32(2246822519)
    grams = (grams ^ grams >> 13) * np.uint32(3266489917)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    start, counts = np.cumsum(sizes + 1) - sizes - 1, np.maximum(sizes - 1, 0)
    at = np.repeat(start - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return grams[at], counts


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    probabilities: np.ndarray = field(default_factory=lambda: np.zeros(LARGEST + 1))

    def _compressors(self):
        make = lambda data: zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            compression_params=zstandard.ZstdCompressionParameters(**_PARAMETERS))
        return make(self.ordinary), make(self.ordinary + self.toxic)

    def distances(self, words: list[bytes]) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each word."""
        store = _KNOWN.setdefault(hash((self.ordinary, self.toxic)), {})
        if len(store) > 1_500_000:
            store.clear()
        new = [w for w in words if w not in store]
        if new:
            grams, counts = _coded(new)
            sizes = 4 * counts + len(_COMMON)
            ends = np.cumsum(sizes)
            data = np.empty(int(ends[-1]), np.uint8)
            tail = (ends - len(_COMMON))[:, None] + np.arange(len(_COMMON))
            data[tail] = _COMMON
            inside = np.ones(len(data), bool)
            inside[tail] = False
            data[inside] = grams.view(np.uint8)
            segments = np.stack([ends - sizes, sizes], axis=1).astype(np.uint64)
            windows = zstandard.BufferWithSegments(data.tobytes(), segments.tobytes())
            plain, toxic = (np.fromiter((len(x) for x in c.multi_compress_to_buffer(windows)), np.int64, len(new))
                            for c in self._compressors())
            store.update(zip(new, (plain - toxic).tolist()))
        return np.fromiter((store[w] for w in words), np.int64, len(words))

    def largest(self, column: pa.Array) -> np.ndarray:
        """The largest distance of any word in each text."""
        words, at, starts = distinct_words(column)
        found = np.clip(self.distances(words.cast(pa.large_binary()).to_pylist()), 0, LARGEST)
        return np.maximum.reduceat(found[at], starts) if len(column) else np.empty(0, np.int64)


def _dictionaries(toxic: list[set], ordinary: list[set]) -> ToxicityModel:
    """Dictionaries from the word sets of labelled documents.

    Most of a toxic document is ordinary text.  Its toxic part is made of words
    whose character 5-grams turn up in toxic documents almost only.
    """
    grams = lambda words: {w[i:i + 5] for w in (b" " + w for w in words) for i in range(len(w) - 4)}
    tainted, clean = Counter(g for d in toxic for g in grams(d)), Counter(g for d in ordinary for g in grams(d))
    share = len(toxic) / max(len(ordinary), 1)
    telling = {g for g, n in tainted.items() if n >= 3 and clean[g] * share < n / 20}
    words = Counter(w for d in toxic for w in d)
    chosen = [w for w, _ in words.most_common()
              if len(w) > 3 and 2 * sum((b" " + w)[i:i + 5] in telling for i in range(len(w) - 3)) >= len(w) - 3]
    common = [w for w, _ in Counter(w for d in ordinary for w in d).most_common(6000)]
    data = lambda words, n: _coded(words[:n][::-1])[0].tobytes() if words else b""
    return ToxicityModel(_COMMON.tobytes() + data(common, 6000), data(chosen, 2000))


def _thinned(labels: DataFrame, counts: dict, per_class: int) -> DataFrame:
    """The rows with the smallest hashes of ``key``, about three times ``per_class`` of each label."""
    share = {k: 3 * per_class / n for k, n in counts.items() if n > 3 * per_class}
    for k, part in share.items():
        labels = labels.where((F.col("label") != k) | (F.xxhash64("key") < int((part - 0.5) * 2 ** 64)))
    return labels


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "toxic", per_class: int = 2000) -> ToxicityModel:
    """Fit on at most ``per_class`` toxic and as many ordinary documents, chosen by a hash of the key.

    Rows without a label, and labels without a document, are not learned from.
    """
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("key"), "key"))
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("label in (0, 1)")
    full = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    # Thin out by hash first, so that only a few times the bound is ranked.
    sample = (_thinned(known, full, per_class).withColumn("rank", rank).where(F.col("rank") <= per_class).drop("rank"))

    def words_of(batches):
        for batch in batches:
            for at, n in slices(batch.column(2)):
                words, places, starts = distinct_words(batch.column(2).slice(at, n))
                words = np.array(words.cast(pa.large_binary()).to_pylist(), object)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), batch.column(1).slice(at, n),
                     pa.array([b" ".join(words[np.unique(x)]) for x in np.split(places, starts[1:])], pa.binary())],
                    ["key", "label", "words"])

    # At most per_class rows of each label are broadcast, so documents stay where they are.
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
            .select("key", F.col("label").cast("int"), "text")
            .mapInArrow(words_of, f"key {docs.schema[key].dataType.simpleString()}, label int, words binary").collect())
    rows = list({r["words"]: (r["label"], set(bytes(r["words"]).split())) for r in sorted(rows, key=lambda r: r["key"])}.values())
    pick = lambda rows, y: [words for label, words in rows if label == y]

    # Each half is measured with the dictionaries of the other half.
    counts = np.ones((2, LARGEST + 1)) * np.array([[0.5], [0.02]])
    for half in (0, 1):
        model = _dictionaries(pick(rows, 1)[half::2], pick(rows, 0)[half::2])
        for y in (0, 1):
            for words in pick(rows, y)[1 - half::2]:
                counts[y, min(max([0, *model.distances(list(words))]), LARGEST)] += 1
    # The sample holds the classes in other shares than the labels do.
    weights = np.array([full.get(y, 0) / max(len(pick(rows, y)), 1) for y in (0, 1)])
    model = _dictionaries(pick(rows, 1), pick(rows, 0))
    model.probabilities = _rising(counts * weights[:, None])
    return model


def _rising(counts: np.ndarray) -> np.ndarray:
    """The share of the second row in each column, pooled so that it never falls."""
    pools: list[list] = []
    for plain, toxic in counts.T:
        pools.append([plain, toxic, 1])
        while len(pools) > 1 and pools[-2][1] * sum(pools[-1][:2]) >= pools[-1][1] * sum(pools[-2][:2]):
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(n, t / (p + t) if p + t else 0.0) for p, t, n in pools])


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: (key, score).  Null texts count as empty."""
    def score(batches):
        for batch in batches:
            for at, n in slices(batch.column(1), 2 << 20):
                found = model.probabilities[model.largest(batch.column(1).slice(at, n))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(found)], [key, "score"])

    return docs.select(key, text).mapInArrow(score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
