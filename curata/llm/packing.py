"""Packing documents into training sequences of a fixed length, in document order.

The token stream of consecutive documents is cut into windows.  Cuts at the
end of a document are free, cuts at the end of a sentence cost a little and
cuts inside one cost more; padding costs one per token.  The cheapest set of
cuts is found by dynamic programming: the cost up to a cut depends on the
smallest (cost + position) among earlier cuts within one sequence length, a
sliding minimum that a monotone queue keeps in constant time per cut.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curata.llm.chunks import encoder, slices

SENTENCE_COST, INSIDE_COST = 4.0, 24.0


def choose_cuts(positions: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """Cheapest cuts of the stream [0, positions[-1]) into windows of at most ``length``.

    ``positions`` ascend, end with the end of the stream and are never more
    than ``length`` apart; ``costs`` is what a cut at each costs.  Returns the
    indexes of the chosen positions.
    """
    before = [0] * len(positions)
    queue = deque([(0.0, 0, -1)])  # (cost + position, position, index), both rising
    for i, (at, cost) in enumerate(zip(positions.tolist(), costs.tolist())):
        while queue[0][1] < at - length:
            queue.popleft()
        least, _, before[i] = queue[0]
        reach = least + length + cost  # the padding is length - (at - start)
        while queue and queue[-1][0] >= reach:
            queue.pop()
        queue.append((reach, at, i))
    cuts, i = [], len(positions) - 1
    while i >= 0:
        cuts.append(i)
        i = before[i]
    return np.array(cuts[::-1])


def cut_candidates(bounds: np.ndarray, sentences: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts and their costs: document ends, sentence ends, and every ``step`` tokens."""
    inside = np.arange(step, bounds[-1], step)
    at = np.concatenate([bounds[1:], sentences, inside])
    cost = np.repeat([0.0, SENTENCE_COST, INSIDE_COST], [len(bounds) - 1, len(sentences), len(inside)])
    order = np.lexsort((cost, at))
    at, cost = at[order], cost[order]
    first = np.diff(at, prepend=0) > 0
    return at[first], cost[first]


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents, in key order, into sequences of at most ``length`` ids.

    Returns one row per piece of a document: ``key``, ``start`` (ids of the
    document before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (in the sequence, without gaps) and ``ids`` (packed
    little-endian 32-bit integers).  A null or empty text is one piece with the
    end id.  Rows with equal keys are packed one after another.  Each batch of
    documents ends a sequence, so memory doesn't grow with a task's share.
    """
    def pack(batches):
        words, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, n in slices(batch.column(1), 2 << 20):
                ids, bounds, sentences = words.encode(batch.column(1).slice(at, n), end_id)
                positions, costs = cut_candidates(bounds, sentences, min(32, length))
                ends = positions[choose_cuts(positions, costs, length)]
                edges = np.union1d(bounds, ends)
                first, last = edges[:-1], edges[1:]
                doc = np.searchsorted(bounds, first, "right") - 1
                window = np.searchsorted(ends, first, "right")
                opened = np.concatenate([[0], ends[:-1]])[window]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n).take(pa.array(doc)), pa.array(first - bounds[doc]),
                     pa.array(last - first), pa.array(np.diff(bounds)[doc]), pa.array(sequence + window),
                     pa.array(first - opened),
                     pa.Array.from_buffers(pa.binary(), len(first), [
                         None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                    [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
                sequence += len(ends)

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
            .mapInArrow(pack, f"`{key}` {kind}, start long, length long, doc_tokens long, "
                              "sequence_id long, offset long, ids binary"))
