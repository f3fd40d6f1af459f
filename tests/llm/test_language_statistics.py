"""Text probabilities, ranked search and phrases against plain Python over small made-up rows."""

import heapq
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from curata.llm import collocations, partial_matching, ranked_search

DRAW = random.Random(9)
WORDS = ["".join(DRAW.choice("abcde") for _ in range(DRAW.randint(1, 5))) for _ in range(60)]
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, id string, n int, word string"


def prose(n):
    return "".join(DRAW.choice(WORDS) + DRAW.choice("    ,.\n") for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    repeated = prose(60)
    rows = [(i, prose(DRAW.randint(1, 200)), DRAW.choice(["en", "fr", None, "und"])) for i in range(40)]
    return rows + [(40, None, "en"), (41, "", None), (42, " \t\n", "en"), (43, "Ünï CODÉ\x00x 12-ab", "fr"),
                   (44, repeated, "en"), (45, repeated, "en"), (46, prose(5000), "en"), (47, "a a a a a a a", "fr")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


class PlainModel:
    """Prediction by partial matching with dictionaries, one context at a time."""

    def __init__(self, texts, order):
        self.order, full = order, defaultdict(Counter)
        for data in texts:
            for i in range(order, len(data)):
                full[data[i - order:i]][data[i]] += 1
        self.contexts = {order: full}
        for size in range(order, 0, -1):
            shorter = self.contexts[size - 1] = defaultdict(Counter)
            for context, seen in self.contexts[size].items():
                shorter[context[1:]].update(seen.keys())

    def probabilities(self, context):
        """The probability of every byte after a context."""
        out, left, ruled_out = {}, 1.0, set()
        for size in range(self.order, -1, -1):
            seen = {b: n for b, n in self.contexts[size].get(context[len(context) - size:], {}).items()
                    if b not in ruled_out}
            if seen:
                total = sum(seen.values())
                out |= {b: left * (n - 0.5) / total for b, n in seen.items()}
                left *= len(seen) / 2 / total
                ruled_out |= set(seen)
        return out | {b: left / (256 - len(ruled_out)) for b in set(range(256)) - ruled_out}


def test_text_probabilities_equal_a_plain_model(docs, texts):
    words = {i: re.findall(rb"[^\x20\x09-\x0D]+", (t or "").translate(LOWER).encode()) for i, t, _ in texts}
    order = partial_matching.ORDER
    spelled = {i: b"\n" * order + b"".join(w + b" " for w in own) + b"\n" for i, own in words.items()}
    learned = [i for i in words if i % 3]
    model = PlainModel([spelled[i] for i in learned], order)
    tokens = Counter(w for i in learned for w in [*words[i], None])
    n, v = sum(tokens.values()), len(tokens)
    from pyspark.sql import functions as F

    # Small blocks, so that texts of one task fall into several.
    got = {r.doc_id: r for r in partial_matching.score_texts(docs, F.col("doc_id") % 3 != 0, block_bytes=2000).collect()}
    assert got.keys() == words.keys()
    for i, own in words.items():
        own, data, r = [*own, None], spelled[i], got[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (
            i % 3 > 0, len(own), sum(w in tokens for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own))
        if len(data) < 2000:
            score = sum(math.log10(model.probabilities(data[at - order:at])[data[at]]) for at in range(order, len(data)))
            assert r.score == pytest.approx(score, rel=1e-5)


def test_model_probabilities_add_up_to_one():
    model = PlainModel([b"\n" * 5 + prose(200).encode()], 5)
    for context in (b"\n\n\n\n\n", b"abcab", b"zzzzz", b"zz ab"):
        assert sum(model.probabilities(context).values()) == pytest.approx(1)


def test_text_probabilities_without_training_or_rows(docs, empty):
    from pyspark.sql import functions as F

    assert partial_matching.score_texts(empty, F.lit(True)).count() == 0
    for r in partial_matching.score_texts(docs.where("doc_id < 5"), F.lit(None).cast("boolean")).collect():
        assert (r.n_known, r.train_tokens, r.base_score) == (0, 0, 0.0)
        assert r.score < 0


def plain_ranking(texts, items, most):
    terms = lambda s: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (s or "").translate(LOWER))
    docs = {i: Counter(terms(t)) for i, t, _ in texts}
    n, total = sum(1 for c in docs.values() if c), sum(sum(c.values()) for c in docs.values())
    holding = Counter(t for c in docs.values() for t in c)
    for item, text in items.items():
        scores = Counter()
        for i, c in docs.items():
            m = 10 + 90 * sum(c.values()) * n // total
            scores[i] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                            * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
        best = heapq.nsmallest(most, ((-s, i) for i, s in scores.items() if s))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(best, 1))


def test_ranked_search_equals_scoring_everything(spark, docs, texts, empty):
    items = {1: prose(20), 2: texts[44][1], 3: "Ünï", 4: "", 5: None, 6: "nowhere", 7: " ".join(WORDS)}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    want = sorted(plain_ranking(texts, items, 6))
    for at_once in (1000, 3):
        got = ranked_search.rank_documents(docs, table, most=6, items_at_once=at_once).collect()
        assert sorted(map(tuple, got)) == want
    assert ranked_search.rank_documents(empty, table).count() == 0
    assert ranked_search.rank_documents(docs, table.limit(0)).count() == 0


def test_blocks_are_skipped_and_nothing_is_lost():
    draw = np.random.default_rng(3)
    weights = np.where(draw.random((4000, 50)) < 0.1, draw.integers(1, 1000, (4000, 50)), 0).astype(float)
    weights[:, :5] *= 50
    terms = [draw.choice(50, 8, replace=False) for _ in range(20)]
    queries, best = ranked_search.Queries(terms, 50), ranked_search.Best(20, 10)
    blocks = 4 * 20 * 8 * ranked_search.CLUSTERS  # each term has a block in each cluster of each shard
    read = sum(ranked_search.search_shard(weights[at:at + 1000], np.arange(at, at + 1000), queries, best)
               for at in range(0, 4000, 1000))
    assert read < blocks / 4
    for q, own in enumerate(terms):
        scores = weights[:, own].sum(axis=1)
        assert best.ids[q].tolist() == sorted(range(4000), key=lambda i: (-scores[i], i))[:10]


def plain_phrases(texts, least, most, percent):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        phrases = {p: n for p, n in c.items() if n >= least and len(p) > 1}
        within = Counter()
        for longer, n in phrases.items():
            for part in {longer[i:j] for i in range(len(longer)) for j in range(i + 1, len(longer) + 1)} - {longer}:
                within[part] = max(within[part], n)
        rows = []
        for p, n in phrases.items():
            if 100 * within[p] < percent * n:
                score, k = min((2_000_000 * n // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -n, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        for rank, (s, n, p, l, r) in enumerate(sorted(rows)[:most], 1):
            yield lang, rank, p.decode(), -n, l, r, total[lang], -s


def test_phrases_equal_counting_everything(docs, texts, empty):
    got = sorted(map(tuple, collocations.collocations(docs, least=3, most=50).collect()))
    want = sorted(plain_phrases(texts, 3, 50, 80))
    assert got == want and any(len(r[2].split()) == 4 for r in want)
    assert collocations.collocations(empty).count() == 0
