"""Language identification by the nearest of several centroids per language.

A text is a vector of its letter n-grams: log counts times inverse document
frequency, scaled to length one.  Each language has a few centroids, found by
clustering a bounded sample of its labelled texts.  The centroid with the
largest cosine names the language; a text far from all of them is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from curata.llm.chunks import slices
from curata.llm.hashing import text_bytes

SIZE = 1 << 13
UNKNOWN = "und"
#: Texts that are vectors at the same time: each takes SIZE numbers, however short it is.
ROWS = 512
_LETTERS = np.full(256, 32, np.uint8)  # anything but letters is a gap
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed byte trigrams of the lower-case letters, one row per text."""
    data, bounds = text_bytes(pc.utf8_lower(column))
    data = _LETTERS[data].astype(np.uint32)
    out = np.zeros((len(column), SIZE), np.float32)
    if len(data) < 3:
        return out
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    hashed = (grams * np.uint32(2654435761)) >> np.uint32(32 - 13)
    blank = (data[1:-1] == 32) & ((data[:-2] == 32) | (data[2:] == 32))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b - a > 2:
            out[i] = np.bincount(hashed[a:b - 2][~blank[a:b - 2]], minlength=SIZE)
    return out


def _scaled(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray  # the cosine below which a centroid's nearest text is rejected

    def nearest(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: index of the nearest centroid, the cosine with it, and whether it is near enough.

        Cosines of short texts are smaller by nature, so less is asked of them.
        """
        counts = ngram_counts(column)
        cosine = _scaled(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        return best, score, score >= self.floors[best] * np.sqrt(np.minimum(1, counts.sum(axis=1) / 300))


def _clusters(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; each further start is the vector farthest from the ones before."""
    chosen = [int((vectors @ _scaled(vectors.sum(axis=0))).argmax())]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        owner = (vectors @ centroids.T).argmax(axis=1)
        centroids = _scaled(np.stack([vectors[owner == k].sum(axis=0) if (owner == k).any() else c
                                      for k, c in enumerate(centroids)]))
    return centroids


def train_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                         per_language: int = 400, centroids: int = 4) -> LanguageModel:
    """Fit centroids on at most ``per_language`` labelled texts of each language.

    Rows without text, letters or language are not learned from.  The sample is
    chosen by a hash of ``key``, so it doesn't depend on the order of the rows.
    """
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    # Thin out by hash first, so that only a few times the bound is ranked.
    share = F.coalesce(*[F.when(F.col(language) == k, F.lit(min(1.0, 3 * per_language / n)))
                         for k, n in counts.items()]) if counts else F.lit(1.0)
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    rank = F.row_number().over(Window.partitionBy("language").orderBy("place", "text"))
    sample = (labelled.select(F.col(language).alias("language"), F.col(text).alias("text"), place.alias("place"),
                              share.alias("share"))
              .where("place < share").withColumn("rank", rank).where(F.col("rank") <= per_language)
              .select("language", "text"))

    def sparse(batches):
        for batch in batches:
            for at, n in slices(batch.column(1), 1 << 20, ROWS):
                rows = ngram_counts(batch.column(1).slice(at, n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n),
                     pa.array([np.flatnonzero(r).astype(np.int16).tobytes() for r in rows], pa.binary()),
                     pa.array([r[r > 0].tobytes() for r in rows], pa.binary())], ["language", "gram", "count"])

    rows = sample.mapInArrow(sparse, "language string, gram binary, count binary").collect()
    vectors = np.zeros((len(rows), SIZE), np.float32)
    for vector, row in zip(vectors, rows):
        vector[np.frombuffer(row["gram"], np.int16)] = np.frombuffer(row["count"], np.float32)
    idf = np.log((1 + len(rows)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = _scaled(np.log1p(vectors) * idf)
    names = np.array([r["language"] for r in rows], object)
    found, languages, floors = [np.zeros((0, SIZE), np.float32)], [], []
    for name in sorted(set(names)):
        own = vectors[names == name]
        middle = _clusters(own, centroids)
        nearest = (own @ middle.T).max(axis=1)
        found.append(middle)
        languages += [name] * len(middle)
        floors += [float(np.quantile(nearest, 0.001)) / 2] * len(middle)
    return LanguageModel(idf, np.concatenate(found), languages, np.array(floors))


def identify(text: Column, model: LanguageModel) -> Column:
    """(language, score, accepted) of a text column.

    The score is the cosine with the nearest centroid.  Null texts and texts
    without a letter are ``und`` with score 0 and not accepted.
    """
    kind = StructType([StructField("language", StringType()), StructField("score", DoubleType()),
                       StructField("accepted", BooleanType())])

    @F.arrow_udf(kind)
    def nearest(texts: pa.Array) -> pa.Array:
        found = [(np.empty(0, np.int64), np.empty(0), np.empty(0, bool))]
        found += [model.nearest(texts.slice(at, n).fill_null("")) for at, n in slices(texts, 1 << 20, ROWS)]
        best, score, near = (np.concatenate(x) for x in zip(*found))
        known = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False))
        names = np.array([*model.languages, UNKNOWN], object)
        best = np.where(known, best, len(model.languages))
        return pa.StructArray.from_arrays(
            [pa.array(names[best], pa.string()), pa.array(np.where(known, score, 0.0), pa.float64()),
             pa.array(near & known)], ["language", "score", "accepted"])

    return nearest(text) if model.languages else F.struct(
        F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
