"""The corpus pipeline over small made-up documents."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    clean = [body(i) for i in range(30)]
    shared = "this very line is repeated in several of the documents"
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = {i: t for i, t in enumerate(clean)} | {
        100: clean[0], 101: clean[1] + " more", 102: f"{body(102)}\n{shared}", 103: f"{body(103)}\n{shared}",
        104: f"{body(104)} {item} {body(105)}", 105: None, 106: ""}
    toxic = {200 + i: f"{body(200 + i)} grumblux snarvok" for i in range(20)}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in (texts | toxic).items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 0) for i in range(30)] + [(i, 1) for i in list(toxic)[:15]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch).collect(), columns)
        kept = {r.doc_id: r.text for r in docs.collect()}
        assert set(range(30)) <= set(kept), name
        assert [kept[i] for i in range(30)] == clean, name
    assert not set(toxic) & set(kept)
    assert 100 not in kept and 101 not in kept
    assert kept[102].endswith(shared) and shared not in kept[103]
    assert "three four" not in kept[104]

    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == set(kept)
    tokens = WORDS.encode(clean[7], add_special_tokens=False).ids + [1]
    parts = sorted((r for r in packed if r.doc_id == 7), key=lambda r: r.start)
    assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist() == tokens
