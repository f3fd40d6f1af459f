"""All stages of the corpus pipeline over made-up documents."""

import os
import random

import corpus_pipeline
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tmp_path):
    draw = random.Random(11)
    endings = {"aa": ["ung", "keit", "sch"], "bb": ["tion", "eau", "oir"]}

    def prose(lang, words=90):
        return " ".join("".join(draw.choice("abcdefghij") for _ in range(4)) + draw.choice(endings[lang])
                        for _ in range(words))

    clean = {i: prose("aa" if i % 2 else "bb") for i in range(40)}
    shared, item = prose("aa", 50), prose("bb", 30)
    near = clean[5].split()
    near[40] = "changed"
    rows = {**clean, 50: clean[4], 51: clean[4], 52: " ".join(near),              # copies and a near copy
            60: f"{prose('aa')} {shared} {prose('aa')}", 61: f"{prose('aa')} {shared} {prose('aa')}",
            70: f"{prose('bb')} {item} {prose('bb')}", 80: "語" * 400}
    docs = spark.createDataFrame([(i, t, None if i == 80 else "aa" if i % 2 else "bb", "web", len(t))
                                  for i, t in rows.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in left.select("doc_id").collect()}
        left = corpus_pipeline.stored(stage(spark, left, str(tmp_path)), "stage")
        assert left.columns == docs.columns
        dropped[name] = before - {r.doc_id for r in left.select("doc_id").collect()}
    assert dropped == {"language": {80}, "near duplicates": {50, 51, 52}, "repeated passages": set(),
                       "benchmark leaks": {70}}
    texts = {r.doc_id: r.text for r in left.collect()}
    assert all(texts[i] == t for i, t in clean.items())
    assert all(shared not in texts[i] and rows[i].startswith(texts[i][:300]) for i in (60, 61))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sizes = {i: len(encoder.encode(t, add_special_tokens=False).ids) + 1 for i, t in texts.items()}
    assert {i: sum(r.length for r in packed if r.doc_id == i) for i in sizes} == sizes
    assert {r.doc_id for r in packed} == set(sizes)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
