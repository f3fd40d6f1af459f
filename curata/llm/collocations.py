"""Phrases whose words belong together, mined with stripes.

A stripe is the counter of the words that follow one prefix.  Each task counts
its own stripes and Spark adds them up entry by entry, so a frequent prefix is
spread over all tasks.  Stripes are made for prefixes of one, two and three
words in turn.  A phrase can only be frequent if the phrase without its last
word and the one without its first word are, so each scan counts little more
than the frequent phrases.

The merged stripes answer everything else: how often a phrase, its beginning and
its rest occur, and how much of a phrase lies within one longer phrase.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.chunks import slices
from curata.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

MOST_WORDS = 4
#: Bits of the filter that each scan gets; its size never changes, and chance hits only add rows.
FILTER_BITS = 26

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_GAP = np.zeros(256, np.uint8)  # 1: between words, 2: between pieces
_GAP[[9, 32]] = 1
_GAP[[*b".,;:!?", *range(10, 14)]] = 2


def _names(column: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(column)
    return substring_hashes(prefix_hashes(data), bounds[:-1], bounds[1:])


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The name of a phrase from those of its prefix and its last word."""
    return mix(prefix * np.uint64(3) + word)


def split_words(languages: pa.Array, texts: pa.Array):
    """The bytes of all texts, where their words begin and end, the words' names, and the piece each is in."""
    data, bounds = text_bytes(texts)
    data = _FOLD[data]
    gap = _GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    word = np.concatenate([[False], gap == 0, [False]])
    start = np.flatnonzero(word[1:-1] & (~word[:-2] | edge[:-1]))
    end = np.flatnonzero(word[1:-1] & (~word[2:] | edge[1:])) + 1
    breaks = np.concatenate([[0], np.cumsum(gap == 2)])
    row = np.searchsorted(bounds, start, "right") - 1
    name = _longer(_names(languages)[row], substring_hashes(prefix_hashes(data), start, end))
    return data, start, end, name, breaks[start] + row, row


def _added_up(tables: list[tuple]) -> tuple:
    """One table of distinct names from several (name, times, further columns)."""
    name, times, *more = (np.concatenate(x) for x in zip(*tables))
    _, first, of = np.unique(name, return_index=True, return_inverse=True)
    return (name[first], np.bincount(of, times, len(first)).astype(np.int64), *(x[first] for x in more))


def _counted(texts: DataFrame, find, columns: str) -> DataFrame:
    """Count what ``find`` lists for some texts, once per batch, and add the batches up.

    ``find`` takes languages and texts and returns (name, times, further columns).
    """
    names = [c.split()[0] for c in columns.split(", ")]

    def count(batches):
        for batch in batches:
            tables = []
            for at, n in slices(batch.column(1), 512 << 10):
                tables.append(find(batch.column(0).slice(at, n), batch.column(1).slice(at, n)))
                if len(tables) == 16:
                    tables = [_added_up(tables)]
            if tables:
                _, times, *found = _added_up(tables)
                yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(times)], [*names, "n"])

    return texts.mapInArrow(count, f"{columns}, n long").groupBy(*names).agg(F.sum("n").alias("n"))


def _word_counts(texts: DataFrame) -> DataFrame:
    def find(languages, texts):
        data, start, end, name, _, row = split_words(languages, texts)
        name, first, times = np.unique(name, return_index=True, return_counts=True)
        raw = data.tobytes()
        words = np.array([raw[a:b].decode() for a, b in zip(start[first], end[first])], object)
        return name, times, name.view(np.int64), np.array(languages.to_pylist(), object)[row[first]], words

    return _counted(texts, find, "phrase long, language string, word string")


def _stripes(texts: DataFrame, size: int, frequent: np.ndarray) -> DataFrame:
    """How often each word follows each prefix of ``size - 1`` words, as (prefix, rest, phrase, n).

    ``rest`` is the phrase without its first word and so names the word that follows.  Phrases are counted if their first and their last ``size - 1`` words are in the filter.
    """
    def passes(names):
        slot = names >> np.uint64(64 - FILTER_BITS)
        return frequent[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0

    def find(languages, texts):
        _, _, _, name, piece, _ = split_words(languages, texts)
        prefix = name
        for k in range(1, size - 1):
            prefix = _longer(prefix[:-1], name[k:])
        known = passes(prefix)
        here = np.flatnonzero(known[:-1] & known[1:] & (piece[:len(prefix) - 1] == piece[size - 1:]))
        phrase, first, times = np.unique(_longer(prefix[here], name[here + size - 1]), return_index=True, return_counts=True)
        here = here[first]
        return phrase, times, *(x.view(np.int64) for x in (prefix[here], prefix[here + 1], phrase))

    return _counted(texts, find, "prefix long, rest long, phrase long")


def _filter(phrases: DataFrame) -> np.ndarray:
    """A bit for every name's highest ``FILTER_BITS`` bits."""
    slot = F.shiftrightunsigned("phrase", 64 - FILTER_BITS) + 1
    rows = phrases.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    out = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for part, bits in rows:
        out[part - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, percent: int = 80,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The ``most`` phrases of two to four words that hold together best, for each language.

    Texts are split at ``.,;:!?`` and line ends, and into words at blanks and
    tabs; A-Z compare in lower case.  A phrase must occur ``least`` times.  Cut
    in two, it scores 2,000,000 times its count over the sum of the counts of both
    parts; its worst cut decides.  Phrases of which at least ``percent`` of the
    occurrences lie within one longer phrase are dropped.  Null texts are empty,
    and texts without a language are of language ``und``.

    Returns (lang, rank, phrase, a, l, r, n, score): the counts of the phrase,
    its two parts and all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(language), F.lit("und")).alias("language"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = stored(_word_counts(texts), "word-counts")
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    words = stored(counts.where(F.col("n") >= least), "frequent-words")

    # Every phrase has the names of its beginnings and of its ends, by length.
    levels = [words.select("phrase", "n", *[F.array("phrase").alias(c) for c in ("words", "starts", "ends")])]
    for size in range(2, MOST_WORDS + 1):
        shorter = levels[-1]
        found = _stripes(texts, size, _filter(shorter)).where(F.col("n") >= least)
        levels.append(stored(
            found.join(shorter.select(F.col("phrase").alias("prefix"), "words", "starts"), "prefix")
            .join(shorter.select(F.col("phrase").alias("rest"), F.element_at("words", -1).alias("last"), "ends"), "rest")
            .select("phrase", "n", F.concat("words", F.array("last")).alias("words"),
                    *[F.concat(c, F.array("phrase")).alias(c) for c in ("starts", "ends")]), f"stripes-{size}"))

    known = reduce(DataFrame.union, [level.select("phrase", "n") for level in levels[:-1]])
    phrases = reduce(DataFrame.union, levels[1:])
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("phrase", "n", "words", "k", F.element_at("starts", F.col("k")).alias("left"),
                    F.element_at("ends", F.size("words") - F.col("k")).alias("right")))
    # A phrase within a longer one is also within one that is longer by a word, and as frequent.
    longest = (phrases.select("n", F.explode(F.array(F.element_at("starts", -2), F.element_at("ends", -2))).alias("phrase"))
               .groupBy("phrase").agg(F.max("n").alias("longer")))

    wide = lambda c: F.col(c).cast("decimal(38,0)")
    scored = (cuts.join(known.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
              .join(known.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
              .withColumn("score", F.call_function("div", (wide("n") * 2_000_000).cast("decimal(38,0)"),
                                                   (wide("l") + wide("r")).cast("decimal(38,0)")))
              .groupBy("phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"),
                                     F.first("n").alias("a"), F.first("words").alias("words")))
    kept = (scored.join(longest, "phrase", "left")
            .where(F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * percent)))
    # Words get their text back one by one; nothing is gathered.
    spelled = (kept.select("phrase", "a", "worst", F.posexplode("words").alias("at", "name"))
               .join(words.select(F.col("phrase").alias("name"), "language", "word"), "name")
               .groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"),
                                      *[F.first(c).alias(c) for c in ("language", "a", "worst")])
               .select("language", "a", "worst", F.concat_ws(" ", "words.word").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(
        F.desc("worst.score"), F.desc("a"), "phrase"))
    return (spelled.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "language")
            .select(F.col("language").alias("lang"), F.col("rank").cast("long"), "phrase", "a",
                    F.col("worst.l").alias("l"), F.col("worst.r").alias("r"), F.col("total").alias("n"),
                    F.col("worst.score").cast("long").alias("score")))
