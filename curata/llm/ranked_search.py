"""The best documents for each of a set of queries, ranked by the words they share.

Documents are searched in shards.  In a shard every query term has a posting
list, cut into blocks of similar documents.  A block keeps the largest weight
that any of its documents gives to each term.  The sum of these over a query's
terms is at least the score of every document in the block, so a block is
skipped only if none of its documents can be among the best.  Terms come in order
of weight, and a query is done in a shard as soon as its remaining terms can't lift
a new document into its list.  All arithmetic is exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curata.llm.chunks import slices
from curata.llm.hashing import prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

#: Numbers in the table of weights of one shard.
SHARD_CELLS = 8 << 20
CLUSTERS, BLOCK = 32, 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_TERM = np.zeros(256, bool)
_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term (letters and digits, A-Z in lower case) and the row it is in."""
    data, bounds = text_bytes(column)
    inside = np.concatenate([[False], _TERM[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return (substring_hashes(prefix_hashes(_FOLD[data]), start, end),
            np.searchsorted(bounds, start, "right") - 1)


def _vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, counts): a document's number of terms, and the query terms in it with their counts."""
    bits = np.uint64(40)
    hit = np.zeros(1 << 24, bool)
    hit[vocabulary >> bits] = True
    packed = np.packbits(hit)

    def count(batches):
        hit = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for at, n in slices(batch.column(1), 4 << 20):
                term, row = terms_of(batch.column(1).slice(at, n))
                maybe = np.flatnonzero(hit[term >> bits])
                place = np.searchsorted(vocabulary, term[maybe])
                known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == term[maybe]
                keys, times = np.unique(row[maybe[known]] * len(vocabulary) + place[known], return_counts=True)
                offsets = np.searchsorted(keys, np.arange(n + 1) * len(vocabulary))
                lists = (pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32()))
                         for x in (keys % max(len(vocabulary), 1), times))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(np.bincount(row, minlength=n)), *lists],
                    ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


class Best:
    """The ``most`` highest-scoring documents found for each query so far; equal scores by smaller id."""

    def __init__(self, queries: int, most: int):
        self.scores = np.zeros((queries, most))
        self.ids = np.full((queries, most), np.iinfo(np.int64).max)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero((scores > 0) & (scores >= self.scores[query, -1]))
        good = good[~np.isin(ids[good], self.ids[query][self.scores[query] > 0])]
        if len(good):
            scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
            order = np.lexsort((ids, -scores))[:self.scores.shape[1]]
            self.scores[query], self.ids[query] = scores[order], ids[order]


class Queries:
    """Queries as lists of term numbers.  Terms are numbered by falling weight."""

    def __init__(self, terms: list[np.ndarray], size: int):
        self.terms, self.size = [np.sort(t) for t in terms], size
        self.flat = np.concatenate([np.empty(0, np.int64), *self.terms])
        self.query = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
        order = np.argsort(self.flat, kind="stable")
        self.of_term = np.split(order, np.searchsorted(self.flat[order], np.arange(1, size)))

    def still_possible(self, largest: np.ndarray) -> np.ndarray:
        """For each term of each query, the most that this and the later terms can give."""
        total = np.concatenate([np.cumsum(largest[self.flat][::-1])[::-1], [0]])
        ends = np.cumsum([len(t) for t in self.terms])
        return total[:-1] - total[ends[self.query]]


def search_shard(weights: np.ndarray, ids: np.ndarray, queries: Queries, best: Best) -> int:
    """Add the best rows of a table of weights (documents by terms) to ``best``; returns how many blocks were read."""
    length = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    direction = (weights / np.where(length > 0, length, 1)).astype(np.float32)
    centres = direction[::max(1, len(ids) // CLUSTERS)]
    cluster = (direction @ centres.T).argmax(axis=1)
    order = np.argsort(cluster, kind="stable")
    weights, ids, cluster = weights[order], ids[order], cluster[order]
    term, row = np.nonzero(weights.T)
    lists = np.searchsorted(term, np.arange(queries.size + 1))
    possible, read = queries.still_possible(weights.max(axis=0)), 0
    for t in np.flatnonzero(np.diff(lists)):
        pairs = queries.of_term[t]
        asking = queries.query[pairs]
        asking = asking[(possible[pairs] >= best.scores[asking, -1])]
        if not len(asking):
            continue
        docs = row[lists[t]:lists[t + 1]]
        place = np.arange(len(docs))
        changes = np.flatnonzero(np.diff(cluster[docs], prepend=-1))
        since = place - np.repeat(changes, np.diff(changes, append=len(docs)))
        begins = np.flatnonzero(since % BLOCK == 0)
        columns = np.unique(np.concatenate([queries.terms[q] for q in asking]))
        summary = np.maximum.reduceat(weights[np.ix_(docs, columns)], begins)
        block = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(docs)))
        for q in asking:
            bound = summary[:, np.searchsorted(columns, queries.terms[q])].sum(axis=1)
            chosen = bound >= best.scores[q, -1]
            read += int(chosen.sum())
            found = docs[chosen[block]]
            if len(found):
                best.add(q, ids[found], weights[np.ix_(found, queries.terms[q])].sum(axis=1))
    return read


def _search(docs: DataFrame, items: list, most: int) -> DataFrame:
    """Search for ``items``: (id, term hashes) of each."""
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(t for _, t in items)]))
    vectors = stored(_vectors(docs, vocabulary), "term-vectors")
    documents, total = vectors.agg(F.expr("count_if(n > 0)"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    by_weight = np.argsort(-weight, kind="stable")
    number = np.argsort(by_weight)
    terms = [number[np.searchsorted(vocabulary, t)] for _, t in items]

    def search(batches):
        queries, best = Queries(terms, len(vocabulary)), Best(len(items), most)
        rows = max(SHARD_CELLS // max(len(vocabulary), 1), 1)
        for batch in batches:
            for at in range(0, len(batch), rows):
                ids, n, lists, counts = (c for c in batch.slice(at, rows).columns)
                doc = np.repeat(np.arange(len(ids)), np.diff(np.asarray(lists.offsets)))
                term, tf = np.asarray(lists.flatten()), np.asarray(counts.flatten()).astype(np.int64)
                m = 10 + 90 * np.asarray(n) * documents // max(total, 1)
                table = np.zeros((len(ids), len(vocabulary)))
                table[doc, number[term]] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
                search_shard(table, np.asarray(ids), queries, best)
        query, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best.ids[query, place]),
                                          pa.array(best.scores[query, place].astype(np.int64))], ["query", "id", "score"])

    found = vectors.where(F.size("terms") > 0).mapInArrow(search, "query long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", items_at_once: int = 1000) -> DataFrame:
    """The ``most`` highest-scoring documents of each item: (item_key, rank, key, score).

    Terms are runs of letters, digits and non-ASCII characters.  A document
    scores for each distinct term that it shares with the item: more for rare
    terms, for repeats, and in short documents.  Documents that share none are not
    ranked.  Rows of ``items`` with equal keys are one item.  Null texts have no
    terms.  Each pass over the documents searches for ``items_at_once`` items.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = items.schema[item_key].dataType
    items = items.select(F.col(item_key).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text"))
    parts = items.select("item").distinct().count() // items_at_once + 1
    out = None
    for part in range(parts):
        texts: dict = {}
        for item, own in items.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).collect():
            texts[item] = texts.get(item, "") + "\n" + own
        chosen = [(item, np.unique(terms_of(pa.array([own]))[0])) for item, own in texts.items()]
        names = docs.sparkSession.createDataFrame(
            [(i, item) for i, (item, _) in enumerate(chosen)],
            f"query long, `{item_key}` {kind.simpleString()}")
        found = (_search(docs, chosen, most).join(names, "query")
                 .select(item_key, "rank", F.col("id").alias(key), "score"))
        out = found if out is None else out.union(found)
    return out
