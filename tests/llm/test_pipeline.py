"""The corpus pipeline against its operators run one by one, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from riskframe.llm import packing


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n)).capitalize() + "."
    clean = [prose(60) for _ in range(150)]
    near = [t + " tail" for t in clean[:5]]
    junk = [" ".join(["BUY NOW %%% | !!!"] * 12) for _ in range(10)]
    texts = [*clean, *clean[:20], *near, *junk, None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "clash") for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))

    docs, sizes = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        docs.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == [c.split()[0] for c in schema.split(", ")]
        sizes.append({r.doc_id for r in docs.collect()})
    good, distinct, unlike, mixed = sizes
    assert set(range(175)) <= good and not good & set(range(175, 185))
    assert distinct & set(range(150)) == set(range(20, 150)) and len(distinct & set(range(150, 170))) == 20
    assert unlike & set(range(170, 175)) == set() and mixed <= unlike

    pieces = corpus_pipeline.run(spark, str(tmp_path))
    tokens = packing.encode(docs.toArrow()["text"].combine_chunks(), packing.default_tokenizer(), 1)[1].sum()
    assert sum(len(np.frombuffer(r.ids, "<u4")) for r in pieces.collect()) == tokens


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
