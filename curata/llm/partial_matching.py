"""Code length of texts under a language model that predicts each byte by partial matching.

The model is a trie of byte contexts of up to ``ORDER`` bytes.  A byte is
predicted from the longest context in which it was seen.  Each context it was
not seen in adds an escape, whose share is half a count per distinct byte seen
there; bytes that a longer context has ruled out are left out of the shorter
ones.  Shorter contexts count in how many longer ones a byte followed.

The trie is a table that grows with the corpus and is never in one place.
Texts are kept in blocks of some megabytes.  Each block lists its distinct
context-and-byte strings and its distinct words once, and the values found for
them come back to the block, which adds them up per document.  What is shuffled
are packed arrays of such keys, not one row for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curata.llm.chunks import give_back_memory, slices
from curata.llm.hashing import mix, prefix_hashes, substring_hashes, text_bytes
from curata.llm.storage import stored

ORDER = 5
#: Contexts of fewer bytes than this are so few (256 ** LOW at most) that every task holds them all.
LOW = 3
#: Keys of words have the highest bit set, those of byte strings don't.
_WORD = np.uint64(1 << 63)
_END, _SPACE = 10, 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = _SPACE


def spelled(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts as the model reads them, in one byte array, and where each begins and ends.

    A text is ``ORDER`` line feeds, its words in lower case with a space after
    each, and a line feed.  The first byte to be predicted follows the line feeds.
    """
    data, bounds = text_bytes(column)
    n = len(column)
    row = np.repeat(np.arange(n), np.diff(bounds))
    out = np.full(len(data) + n * (ORDER + 2), _END, np.uint8)
    out[np.arange(len(data)) + row * (ORDER + 2) + ORDER] = _FOLD[data]
    out[bounds[1:] + np.arange(1, n + 1) * (ORDER + 2) - 2] = _SPACE
    keep = out != _SPACE
    keep[1:] |= keep[:-1] & (out[:-1] != _END)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[bounds + np.arange(n + 1) * (ORDER + 2)]


def text_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all predicted bytes with their contexts, and of all words, each with the text they are in."""
    keys = np.zeros(max(len(data) - ORDER, 0), np.uint64)
    for i in range(ORDER + 1):
        keys = keys << np.uint64(8) | data[i:i + len(keys)]
    predicted = np.ones(len(data), bool)
    predicted[(bounds[:-1, None] + np.arange(ORDER)).ravel()] = False
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    stops = np.flatnonzero((data == _SPACE) | (data == _END))
    after = stops[predicted[stops]]
    before = stops[np.searchsorted(stops, after) - 1]
    words = substring_hashes(prefix_hashes(data), before + 1, after) | _WORD
    words[data[after] == _END] = _WORD  # the end of a text is a token of its own
    return keys[predicted[ORDER:]], text[predicted], words, text[after]


def tally(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, first = keys[order], np.empty(0, np.int64)
    if len(keys):
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.add.reduceat(counts[order], first)
    return keys[first], counts


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))


class Places:
    """Where each of many keys stands among ``known`` distinct ones, which include them all.

    A table by hash answers for keys that are alone in their slot; the others are searched for.
    """

    def __init__(self, known: np.ndarray):
        self.known, self.bits = known, max(int(len(known)).bit_length() + 3, 8)
        slot = self._slot(known)
        self.table = np.full(1 << self.bits, -1, np.int32)
        self.table[slot] = np.arange(len(known))
        self.table[slot[self.table[slot] != np.arange(len(known))]] = -1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        place = self.table[self._slot(keys)]
        shared = np.flatnonzero(place < 0)
        place[shared] = np.searchsorted(self.known, keys[shared])
        return place


def _blocks(docs: DataFrame, most: int) -> DataFrame:
    """One row per block of about ``most`` bytes: its texts, their keys, and how often texts to learn from have each."""
    def gather(batches):
        block = TaskContext.get().partitionId() << 32
        ids, learn, sizes, texts, keys, counts, held = [], [], [], [], [], [], 0

        def row():
            found, n = tally(np.concatenate(keys), np.concatenate(counts))
            one = lambda x: pa.array([x], pa.binary())
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([[x.tolist() for x in part]], pa.list_(pa.list_(kind))) for part, kind in (
                    (ids, pa.int64()), (learn, pa.bool_()), (sizes, pa.int64()))),
                 pa.array([texts], pa.list_(pa.binary())), one(found.tobytes()), one(n.astype(np.int64).tobytes())],
                ["block", "ids", "learn", "sizes", "texts", "keys", "counts"])

        for batch in batches:
            for at, n in slices(batch.column(1), 512 << 10):
                data, bounds = spelled(batch.column(1).slice(at, n))
                use = np.asarray(batch.column(2).slice(at, n))
                own, text, words, of = text_keys(data, bounds)
                for x, from_learned in ((own, use[text]), (words, use[of])):
                    for part, known in ((x[from_learned], 1), (x[~from_learned], 0)):
                        distinct, times = _distinct(part)
                        keys.append(distinct)
                        counts.append(times * known)
                ids.append(np.asarray(batch.column(0).slice(at, n)))
                learn.append(use)
                sizes.append(np.diff(bounds))
                texts.append(zstandard.compress(data.tobytes(), 3))
                held += len(data)
                if len(keys) > 32:
                    merged = tally(np.concatenate(keys), np.concatenate(counts))
                    keys, counts = [merged[0]], [merged[1]]
                if held >= most:
                    yield row()
                    ids, learn, sizes, texts, keys, counts, held = [], [], [], [], [], [], 0
                    block += 1
        if ids:
            yield row()

    return docs.mapInArrow(gather, "block long, ids array<array<long>>, learn array<array<boolean>>, "
                                   "sizes array<array<long>>, texts array<binary>, keys binary, counts binary")


def _dealt(blocks: DataFrame, column: str | None, buckets: int) -> DataFrame:
    """The keys of every block, dealt over buckets by hash, with the values of ``column`` if one is named."""
    def deal(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.frombuffer(row["keys"], np.uint64)
                of = mix(keys) % np.uint64(buckets)
                order = np.argsort(of, kind="stable")
                ends = np.cumsum(np.bincount(of.astype(np.int64), minlength=buckets))[:-1]
                parts = [np.split(x[order], ends) for x in (
                    keys, *([np.frombuffer(row[column], np.int64)] if column else []))]
                full = [i for i, x in enumerate(parts[0]) if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), pa.array([row["block"]] * len(full), pa.int64()),
                     *(pa.array([x[i].tobytes() for i in full], pa.binary()) for x in parts)],
                    ["bucket", "block", "keys", "counts"][:2 + len(parts)])

    return blocks.select("block", "keys", *([column] if column else [])).mapInArrow(
        deal, "bucket int, block long, keys binary" + (", counts binary" if column else ""))


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _merge(table: pa.Table) -> pa.Table:
    keys, counts = tally(_joined(table["keys"], np.uint64), _joined(table["counts"], np.int64))
    give_back_memory()
    return pa.table([np.full(len(keys), table["bucket"][0].as_py(), np.int32), keys.view(np.int64), counts],
                    names=["bucket", "key", "n"])


class Trie:
    """Counts of all contexts that end in the same ``LOW`` bytes, or of several such families.

    ``keys`` are strings of ``ORDER`` context bytes and the byte that followed,
    ``counts`` how often.  ``low`` holds the strings of ``LOW`` bytes of the
    whole corpus, with the number of different bytes before each.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, low: tuple[np.ndarray, np.ndarray]):
        self.levels, self.nodes = [None] * (ORDER + 1), [None] * (ORDER + 1)
        for k in range(ORDER, -1, -1):
            if k == LOW - 1:
                keys, counts = low
            self.levels[k] = keys, counts.astype(np.float64)
            keys, counts = _distinct(keys & self._mask(k))
        for k, (keys, counts) in enumerate(self.levels):
            context, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            shorter = self._find(self.levels[k - 1], keys & self._mask(k)) if k else np.ones(len(keys))
            self.nodes[k] = context, np.stack([np.bincount(of, x, len(context)) for x in (
                counts, np.ones(len(keys)), shorter)], axis=1)

    @staticmethod
    def _mask(size: int) -> np.uint64:
        return np.uint64((1 << 8 * size) - 1)

    @staticmethod
    def _find(table, keys: np.ndarray) -> np.ndarray:
        known, values = table
        if not len(known):
            return np.zeros((len(keys), *values.shape[1:]))
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        same = known[at] == keys
        return np.where(same if values.ndim == 1 else same[:, None], values[at], 0)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each key after the bytes before it."""
        out, found = np.zeros(len(keys)), np.zeros(len(keys), bool)
        # What longer contexts rule out: their distinct bytes, and the counts of these here.
        ruled_out, their_counts = np.zeros(len(keys)), np.zeros(len(keys))
        for k in range(ORDER, -1, -1):
            own = keys & self._mask(k + 1)
            seen = self._find(self.levels[k], own)
            total, distinct, shorter = self._find(self.nodes[k], own >> np.uint64(8)).T
            left, new = total - their_counts, distinct - ruled_out
            open_ = ~found & (new > 0)
            hit = open_ & (seen > 0)
            share = np.where(hit, seen - 0.5, new / 2) / np.where(open_, left, 1)
            out[open_] += np.log10(share[open_])
            found |= hit
            ruled_out, their_counts = distinct, shorter
        return np.where(found, out, out - np.log10(np.maximum(256 - ruled_out, 1)))


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text",
                block_bytes: int = 24 << 20) -> DataFrame:
    """The log10 probability of every whole text under a model of the texts for which ``learn`` holds.

    A text is its words (separated by ASCII white space, A-Z in lower case) and
    an end; a null text is an empty one, which has the end alone.  ``key``
    holds integers; rows with equal keys are scored one by one.  Returns
    (key, learned, n_tokens, n_known, train_tokens, base_score, score):
    ``n_known`` tokens occur in the learned texts, which have ``train_tokens``;
    ``base_score`` is that of a model that counts single words and adds one.
    """
    blocks = stored(_blocks(docs.select(F.col(key).cast("long"), text, F.coalesce(learn, F.lit(False))), block_bytes),
                    "text-blocks")
    entries = blocks.agg(F.sum(F.length("keys"))).first()[0] or 0
    buckets = entries // (8 << 20) + 1
    merged = stored(_dealt(blocks, "counts", buckets).groupBy("bucket").applyInArrow(_merge, "bucket int, key long, n long"), "key-counts")

    n, v, strings = merged.agg(F.sum(F.when(F.col("key") < 0, F.col("n"))), F.expr("count_if(key < 0 and n > 0)"),
                               F.expr("count_if(key >= 0)")).first()
    tokens, words = n or 0, v or 0
    last = lambda size: F.col("key").bitwiseAND((1 << 8 * size) - 1).alias("key")
    table = (merged.where("key >= 0 and n > 0").select(last(LOW + 1)).distinct().select(last(LOW))
             .groupBy("key").count().orderBy("key").toArrow())  # at most 256 ** LOW rows
    low = np.asarray(table["key"]).astype(np.uint64), np.asarray(table["count"])

    def predict(table: pa.Table) -> pa.Table:
        keys, counts = np.asarray(table["key"]).astype(np.uint64), np.asarray(table["n"])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        found = Trie(keys[counts > 0], counts[counts > 0], low).log10(keys)
        give_back_memory()
        return pa.table([np.asarray(table["bucket"])[order], keys.view(np.int64), found], names=["bucket", "key", "value"])

    # One family has at most 256 ** (ORDER - LOW + 1) strings, however large the corpus is.
    family = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND((1 << 8 * LOW) - 1)), F.lit(strings // 200_000 + 1))
    values = (merged.where("key >= 0").groupBy(family.alias("family")).applyInArrow(predict, "bucket int, key long, value double")
              .union(merged.where("key < 0").select("bucket", "key", F.col("n").cast("double"))))

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys = np.asarray(known["key"]).view(np.uint64)
        order = np.argsort(keys)
        keys, found = keys[order], np.asarray(known["value"])[order].astype(np.float32)
        exact = np.asarray(known["value"])[order]
        rows = [np.searchsorted(keys, np.frombuffer(x, np.uint64)) for x in asked["keys"].to_pylist()]
        word = [keys[x] >= _WORD for x in rows]
        give_back_memory()
        return pa.table(
            [asked["block"], asked["bucket"], pa.array([found[x[~w]].tobytes() for x, w in zip(rows, word)], pa.binary()),
             pa.array([exact[x[w]].astype(np.int64).tobytes() for x, w in zip(rows, word)], pa.binary())],
            names=["block", "bucket", "logs", "counts"])

    answers = (_dealt(blocks, None, buckets).groupBy("bucket")
               .cogroup(values.groupBy("bucket"))
               .applyInArrow(answer, "block long, bucket int, logs binary, counts binary"))

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, answers = block.to_pylist()[0], answers.sort_by("bucket")
        keys = np.frombuffer(row["keys"], np.uint64)
        split = np.searchsorted(keys, _WORD)  # words are the larger keys
        of = mix(keys) % np.uint64(buckets)
        logs, counts = np.empty(split), np.empty(len(keys) - split)
        logs[np.argsort(of[:split], kind="stable")] = _joined(answers["logs"], np.float32)
        counts[np.argsort(of[split:], kind="stable")] = _joined(answers["counts"], np.int64)
        base = np.log10((counts + 1) / (tokens + words + 1))
        of_string, of_word = Places(keys[:split]), Places(keys[split:])
        columns = []
        for ids, learned, sizes, text in zip(row["ids"], row["learn"], row["sizes"], row["texts"]):
            data, bounds = np.frombuffer(zstandard.decompress(text), np.uint8), np.concatenate([[0], np.cumsum(sizes)])
            own, text, word, of = text_keys(data, bounds)
            total = lambda where, x: np.bincount(where, x, len(ids))
            place = of_word(word)
            columns.append([np.array(ids), np.array(learned), total(of, None), total(of, counts[place] > 0).astype(np.int64),
                            np.full(len(ids), tokens), total(of, base[place]), total(text, logs[of_string(own)])])
        give_back_memory()
        return pa.table([np.concatenate(x) for x in zip(*columns)],
                        names=[key, "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # As many tasks as blocks: compressed text is small, but takes time.
    return (blocks.select("block", "ids", "learn", "sizes", "texts", "keys")
            .repartition(max(blocks.count(), 1), "block").groupBy("block")
            .cogroup(answers.groupBy("block"))
            .applyInArrow(add_up, f"`{key}` long, learned boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double"))
