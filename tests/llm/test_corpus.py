"""Corpus operators against plain Python over small made-up rows, odd ones included."""

import base64
import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curata.llm import (chunks, contamination, embedding_links, hashing, language, main_text, near_duplicates,
                        packing, repeated_spans, token_files, toxicity, warc)
from curata.llm.components import connected_components

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("abcdefghij") for _ in range(DRAW.randint(2, 7))) for _ in range(400)]
SCHEMA = "doc_id long, text string, id string, length int"


def prose(n):
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = prose(3000)
    base = prose(120)
    near = base.split()
    near[60] = "changed"
    return {1: None, 2: "", 3: "one", 4: base, 5: base, 6: " ".join(near), 7: long, 8: prose(50) + base[:450] + prose(50),
            9: "a  b \n\n c\t", 10: "é" * 300, 11: prose(80), 12: "Ünï cödé. Zwei!",
            13: "x <|endoftext|> d<|endoftext|><|endoftext|>  e  <|endoftext|>f"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(k, v, "x", 1) for k, v in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded(name, text, end):
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(tokenizer(name))
    return np.array(t.encode(text or "", add_special_tokens=False).ids + [end], "<u4")


def test_token_files_round_trip(spark, docs, texts, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer("byte_bpe_50k.json"), 2)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    start = 0
    for key, text in texts.items():
        ids = encoded("byte_bpe_50k.json", text, 2)
        assert (got[key].start, got[key].tokens) == (start, ids.tolist())
        start += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "e"), tokenizer("byte_bpe_50k.json"), 2)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0


def test_encoder_remembers_words_of_large_vocabularies(monkeypatch):
    words = chunks.WordEncoder(tokenizer("word_bpe_49k.json"))
    texts = [pa.array([" ".join(f"w{i}" for i in range(*part))]) for part in ((0, 160_000), (160_000, 200_000))]
    ids = [words.encode(text, 1)[0] for text in texts]
    monkeypatch.setattr(words, "_learn", None)
    assert all((words.encode(text, 1)[0] == want).all() for text, want in zip(texts, ids))


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    odd = ["a.b, c.", "3.14,5", "e.g., x", "İ. İ,", "e\u0301. e\u0301,", "it's. 'll,", ".,a", "a,.b  c,\n d.", "(a). \"b\",", "a ."]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        words = chunks.WordEncoder(tokenizer(name))
        ids, bounds, _ = words.encode(pa.array(odd), 1)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [encoded(name, t, 1).tolist() for t in odd]
        words.encode(pa.array(["so many words, and a stop."]), 1)
        with monkeypatch.context() as known:
            known.setattr(words, "_learn", None)
            got = words.encode(pa.array(["so many, words and. a, stop"]), 1)[0]
        assert got.tolist() == encoded(name, "so many, words and. a, stop", 1).tolist()


def test_packing_covers_every_id_once(docs, texts, empty):
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 1, length=64).collect()
    whole, filled = {}, Counter()
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
        assert len(r.ids) == 4 * r.length
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert whole == {k: encoded("word_bpe_49k.json", t, 1).tobytes() for k, t in texts.items()}
    assert max(filled.values()) <= 64
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json"), 1).count() == 0


def test_special_strings_are_looked_for_in_all_words_at_once():
    class Specials(dict):
        passes = 0

        def __iter__(self):
            Specials.passes += 1
            return super().__iter__()

    words = chunks.WordEncoder(tokenizer("word_bpe_49k.json"))
    words.special = Specials(words.special)
    words.encode(pa.array([" ".join(map(str, range(500)))]), 1)
    assert Specials.passes == 1


def test_hashing_a_few_passages_of_a_long_text_takes_little_memory():
    data = np.random.default_rng(5).integers(0, 256, 3_000_000).astype(np.uint8)
    data[2_500_000:2_500_400] = data[:400]
    prefix = hashing.prefix_hashes(data)
    tracemalloc.start()
    at = np.array([0, 1, 2_500_000])
    marks = hashing.substring_hashes(prefix, at, at + 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert marks[0] == marks[2] != marks[1]
    assert peak < 4 << 20


def test_texts_that_no_row_is_about_are_left_out_before_the_shuffle(spark):
    docs = spark.range(-500, 1500).selectExpr("id * 7 AS id", "'t' AS text")
    rows = docs.where("id % 5 = 0").selectExpr("id", "1 AS n")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")  # as for tables too large to reach every task
    try:
        found = repeated_spans.with_text(docs, rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning(id") < plan.index("BroadcastHashJoin")
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in rows.collect())
        assert repeated_spans.with_text(docs, rows.where("n = 2")).count() == 0
    finally:
        spark.conf.set(setting, before)


def test_cuts_are_the_cheapest():
    for _ in range(30):
        at = np.cumsum([DRAW.randint(1, 9) for _ in range(9)])
        cost = np.array([DRAW.choice([0.0, 4.0, 24.0]) for _ in at])
        best = [0.0]
        for i, p in enumerate(at):
            best.append(min(best[j] + 12 - (p - s) + cost[i] for j, s in enumerate([0, *at[:i]]) if p - s <= 12))
        cuts = packing.choose_cuts(at, cost, 12)
        sizes = np.diff(at[cuts], prepend=0)
        assert sizes.max() <= 12 and sum(12 - sizes) + cost[cuts].sum() == best[-1]


def test_near_duplicates_match_brute_force(docs, texts, empty):
    sets = {}
    for key, text in texts.items():
        words = (text or "").lower().split(" ") if key != 9 else ["a", "b", "c"]
        words = [w for w in words if w]
        sets[key] = {tuple(words[i:i + 4]) for i in range(len(words) - 3)} or ({tuple(words)} if words else set())
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, words=4).collect()}
    assert {k: got[k].n_shingles for k in got} == {k: len(s) for k, s in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == {k: 4 if k in (4, 5, 6) else k for k in texts}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    # Each text differs from the one before it in a few words: a chain whose ends aren't alike.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words, rows = prose(300).split(), []
    for i in range(24):
        words[i * 12] = f"new{i}"
        rows.append((100 - i, " ".join(words)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.component_id for r in got} == {77}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(70, 60), (5, 5), (60, 70)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {60: 60, 70: 60}


@pytest.mark.parametrize("limit", [10_000, 1])
def test_repeated_spans_match_brute_force(docs, texts, limit):
    length = 100
    data = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(t[p:p + length] for t in data.values() for p in range(len(t) - length + 1))
    found, spans = repeated_spans.repeated_spans(docs, length, group_limit=limit)
    spans = {r.id: r.spans for r in spans.collect()}
    for row in found.collect():
        text = data[row.id]
        covered = {i for p in range(len(text) - length + 1) if seen[text[p:p + length]] > 1 for i in range(p, p + length)}
        got = set(range(len(text))) if row.copied else {i for s in spans.get(row.id, []) for i in range(s.start, s.end)}
        assert got == covered, row.id


def test_common_passages_are_compared_once(spark, monkeypatch):
    """Equal excerpts stand for each other, and crowded anchors are halved, not counted window by window."""
    rows, stored = Counter(), repeated_spans.stored

    def counted(df, name, **options):
        out = stored(df, name, **options)
        rows[name] = max(rows[name], out.count())
        return out

    monkeypatch.setattr(repeated_spans, "stored", counted)
    draw, n, length = random.Random(9), 30, 200
    common = "".join(draw.choices("abcdefgh ", k=1500))
    texts = [["".join(draw.choices("abcdefgh ", k=300)) for _ in range(2)] for _ in range(n)]
    docs = spark.createDataFrame([(i, a + common + b) for i, (a, b) in enumerate(texts)], "doc_id long, text string")
    spans = repeated_spans.repeated_spans(docs, length, group_limit=10)[1].collect()
    for row in spans:  # neighbouring letters may agree by chance
        (span,) = row.spans
        assert 290 < span.start <= 300 and 1800 <= span.end < 1810
    assert len(spans) == n and rows["excerpts"] <= 4 * n and 0 < rows["halved-excerpts"] <= 2 * rows["excerpts"]


def test_long_texts_are_hashed_in_pieces(monkeypatch, texts):
    data = np.frombuffer(texts[7].encode(), np.uint8)

    def anchors():
        name, first, last, anchor = repeated_spans.anchored_runs(data, 100)
        return [(n, a) for n, f, l, a in zip(name, first, last, anchor) for _ in range(f, l + 1)]

    whole = anchors()
    monkeypatch.setattr(repeated_spans, "PIECE", 700)
    assert len(whole) == len(data) - 99 and anchors() == whole


def test_cut_text_stays_readable(docs, texts, empty):
    got = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(docs, 101).collect()}
    assert 4 not in got and got[1] is None and got[2] == "" and got[7] == texts[7]
    assert set(got.get(10, "é")) == {"é"}
    assert repeated_spans.without_repeated_spans(empty).count() == 0


def test_questions_with_other_values_are_found(spark):
    # Made-up questions.
    item = "The train left Berlin with 120 people and after 3 stops Anna counted 95 people in the train."
    rows = [(1, "So it goes. " + item + " Well."), (2, item.replace("120", "88").replace("Anna", "Omar").replace("95", "41")),
            (3, "The train left early and nobody counted the people in the other train at all."), (4, None), (5, ""),
            (6, item[:40])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: r.same_values for r in contamination.benchmark_matches(docs, bench).collect()}
    assert got == {1: True, 2: False}
    assert contamination.benchmark_matches(docs.limit(0), bench).count() == 0
    assert contamination.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_copies_may_change_a_repeated_value_in_one_place(spark):
    # Made-up question and copies.
    item = "After 3 stops Anna saw that 3 people had left the train, so Anna took one of the free seats."
    rows = [(1, item), (2, item.replace("3 people", "4 people")), (3, item.replace("so Anna", "so Anan")),
            (4, item.replace("3 stops", "7 stops").replace("3 people", "12 people")),
            (5, "After 3 stops nobody had left the train, and all of the seats were taken by 3 people.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = {r.doc_id: r.same_values for r in contamination.benchmark_matches(docs, bench).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_values_must_be_replaced_consistently(spark):
    # Made-up question; the second text has its form, but its values don't play the same parts.
    item = "Anna has 5 apples and Omar has 5 apples, so together Anna gives Omar 5 apples and Anna keeps the rest."
    rows = [(1, item.replace("Anna", "Mia").replace("5", "8")),
            (2, "Berlin has 7 apples and Paris has 9 apples, so together Rome gives Oslo 2 apples and Bonn keeps the rest.")]
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = contamination.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert [r.doc_id for r in got] == [1]


def test_languages_are_told_apart(spark):
    endings = {"aa": ["ung", "keit", "sch"], "bb": ["tion", "eau", "oir"]}
    make = lambda k: " ".join(DRAW.choice(WORDS)[:3] + DRAW.choice(endings[k]) for _ in range(60))
    rows = [(i, make("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "aa"), (91, "123 !", None), (92, "語" * 400, None)],
                                 "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 40"))
    got = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(docs.text, model).alias("found")).collect()}
    assert all(got[i].language == lang and got[i].accepted for i, _, lang in rows)
    assert got[90].language == got[91].language == "und" and not got[92].accepted
    nothing = language.train_language_model(docs.limit(0))
    assert docs.select(language.identify(docs.text, nothing).language.alias("l")).distinct().first().l == "und"


def test_toxic_words_are_found(spark):
    # Made-up insults stand for toxic text.
    bad = ["grumblewort", "snarkfoul", "vilemuck"]
    rows = [(i, prose(60) + (f" {DRAW.choice(bad)} " + prose(20) if i % 4 == 0 else "")) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(170, None), (999, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.3) == (i % 4 == 0) for i in range(160, 240)) and got[900] < 0.3 and got[901] < 0.3
    assert toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels.limit(0))).count() == 242


def test_few_labels_are_ranked_and_the_same_ones_chosen(spark):
    labels = spark.range(40_000).selectExpr("id as key", "int(id % 10 = 0) as label", "xxhash64(id) as place")
    rows = toxicity._thinned(labels, {0: 36_000, 1: 4_000}, 500).collect()
    everything = labels.collect()
    for label in (0, 1):
        places = sorted(r.place for r in rows if r.label == label)
        assert 1000 < len(places) < 2000
        assert places == sorted(r.place for r in everything if r.label == label)[:len(places)]


def test_archives_read_back(spark, tmp_path):
    pages = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "a\r\n\r\nb" * 50, 6: "x"}
    table = spark.createDataFrame([(k, f"http://a/{k} \n" if k != 6 else None, h, "x") for k, h in pages.items()],
                                  "page_id long, url string, html string, digest string")
    index = warc.write_archives(table, str(tmp_path / "a"), revisit_from=1)
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    for key, html in pages.items():
        data = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (
            len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 3) if key == 1 else ("response", None))
        assert got[key].payload == (None if key == 1 else data)
    one = warc.read_records(warc.read_index(spark, str(tmp_path / "a")).where("page_id = 5")).collect()
    assert [r.payload for r in one] == [pages[5].encode()]
    nothing = warc.write_archives(table.limit(0), str(tmp_path / "none"))
    assert nothing.count() == warc.read_records(nothing).count() == 0


def test_main_text_leaves_the_rest_of_the_page(spark):
    body = "".join(f"<p>{' '.join(prose(12).capitalize() + '.' for _ in range(4))}</p>" for _ in range(4))
    page = (f'<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav><article><h1>Caf&eacute;'
            f'  title.</h1>{body}</article><div class="comments"><p>Nice one, thanks.</p></div><footer>&copy; us</footer>')
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<script>var a</script>")], "page_id long, html string")
    model = main_text.train_main_text_model(pages)
    got = {r.page_id: r.text for r in pages.select("page_id", main_text.main_text(pages.html, model).alias("text")).collect()}
    assert got[1].split("\n") == ["Café title.", *(p[3:] for p in body.split("</p>")[:-1])]
    assert got[2] == got[3] == got[4] == ""


def test_pages_with_a_long_head_are_learned_from(spark, monkeypatch):
    seen, make = set(), main_text.practice_page
    monkeypatch.setattr(main_text, "practice_page", lambda sentences, draw: seen.update(sentences) or make(sentences, draw))
    page = f"<html><head><style>{'p {} ' * 8000}</style></head><body><p>Far down the page.</p></body></html>"
    main_text.train_main_text_model(spark.createDataFrame([(page,)], "html string"), practice=20)
    assert seen == {"Far down the page."}


@pytest.mark.parametrize("block", [1024, 8])
def test_embedding_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    random_ = np.random.default_rng(2)
    centres = random_.normal(size=(12, 32))
    rows = [(i, (centres[i % 12] + random_.normal(size=32) * (0.2 if i % 3 else 0.4)).tolist()) for i in range(150)]
    rows += [(200 + i, rows[0][1]) for i in range(5)]
    odd = [(300, None), (301, [0.0] * 32), (302, [float("nan")] * 32), (303, [None] * 32), (304, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_groups(vectors).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    np.fill_diagonal(close, False)
    ids = np.array([i for i, _ in rows])
    found = np.array([got[i][0] for i in ids])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.98 * close.sum()
    assert all(got[i] == (0, i) for i, _ in odd)
    assert got[204][1] == got[0][1]
    assert embedding_links.embedding_groups(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("count", [2_000, 20_000, 200_000, 2_000_000])
def test_close_embeddings_share_a_filter_in_tables_of_any_size(count):
    draw = np.random.default_rng(8)
    caps = embedding_links.CapFilters(count, 64, 0.9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    one = unit(draw.normal(size=(2000, 64)))
    aside = draw.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    for cosine in (0.9, 0.999):
        other = cosine * one + (1 - cosine ** 2) ** 0.5 * aside
        met = [len(np.intersect1d(a, b)) > 0 for a, b in zip(caps.decode(one), caps.decode(other))]
        assert np.mean(met) >= 0.995


@pytest.mark.parametrize("block", [1024, 8])
def test_embeddings_of_each_length_are_compared(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_links, "BLOCK", block)
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=32).tolist()) for i in range(20)]
    for i, size in enumerate([16] * 10 + [3]):
        vector = draw.normal(size=size)
        rows += [(100 + 10 * i + n, (vector * (n + 1)).tolist()) for n in range(2)]
    rows += [(300, rows[-1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_links.embedding_groups(vectors).collect()}
    assert all(got[i] == (0, i) for i in range(20))
    assert all(got[i] == (1, i // 10 * 10) for i in got if 100 <= i < 200)
    assert got[200] == got[201] == got[300] == (2, 200)
