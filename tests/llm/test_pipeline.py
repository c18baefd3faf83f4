"""The whole pipeline on a small corpus with one made-up case for each stage."""

import os
import random

import corpus_pipeline


def _prose(seed, words=150):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(words))


def _write(spark, folder, docs, labels, items):
    for name, rows, fields in (
        ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, fields).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_dir):
    insult = "made up vile insult "  # stands for toxic text
    shared, item = _prose(1, 80), _prose(2, 40)
    texts = {i: _prose(100 + i) for i in range(40)} | {i: insult * 10 + _prose(100 + i, 60) for i in range(40, 80)}
    texts |= {200: insult * 10 + _prose(3, 60), 201: _prose(4), 202: _prose(4), 203: f"{_prose(5)} {shared}", 204: f"{shared} {_prose(6)}",
              205: f"{_prose(7)} {item} {_prose(8)}", 206: None, 207: ""}
    docs = [(i, t, "en", "s" if i % 2 else None, len(t or "")) for i, t in texts.items()]
    _write(spark, tmp_dir, docs, [(i, 1, int(i >= 40)) for i in range(80)], [(1, item), (2, None)])

    kept, table = {}, spark.read.parquet(os.path.join(tmp_dir, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, tmp_dir).cache()
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in table.collect()}
    assert set(kept["toxicity"]) == set(range(40)) | set(range(201, 208))
    assert set(kept["near duplicates"]) == set(kept["toxicity"]) - {202}
    assert shared in kept["repeated passages"][203] and kept["repeated passages"][204] == _prose(6)
    assert set(kept["benchmark leaks"]) == set(kept["near duplicates"]) - {205}
    pieces = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept["benchmark leaks"])


def test_empty_corpus(spark, tmp_dir):
    _write(spark, tmp_dir, [], [], [])
    assert corpus_pipeline.run(spark, tmp_dir).isEmpty()
