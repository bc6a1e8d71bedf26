"""Removal of repeated passages against a brute-force count of all strings of 200 bytes."""

from __future__ import annotations

import hashlib
import random
import uuid
from collections import Counter

import pytest

from riskframe.llm import repeats
from riskframe.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, text_key string, start int"


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        symbols = [rng.randint(1, rng.randint(1, 4)) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def made_up_texts() -> list[str | None]:
    """Texts made up for the test: shared passages around the least length, runs, copies and odd ones."""
    rng = random.Random(7)

    def noise(n: int) -> str:
        return "".join(rng.choices("abcdefgh \né", k=n))

    passage, edge = noise(450), "x" + "".join(rng.choices("abc", k=198)) + "y"
    texts = [None, "", "short", "z" * 199, "q" * 200, "r" * 700, noise(3000), noise(900)]
    texts += [texts[-1], passage, passage[:150], noise(50) + edge, edge + noise(60), edge[1:] + noise(300)]
    texts += [noise(rng.randint(0, 200)) + passage[rng.randint(0, 100):rng.randint(250, 450)] + noise(rng.randint(0, 200))
              for _ in range(40)]
    own = noise(260)
    return texts + [own + noise(30) + own, "ab" * 400 + noise(20)]


def brute_force(texts: list[str | None]) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    rows = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - 199):
            if counts[d[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        rows.append((len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("block", [3, repeats.BLOCK])
def test_repeated_passages(spark, block):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.mark_repeats(docs, block).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)


def test_no_search_holds_a_passage_once_per_text(spark, monkeypatch, tmp_path):
    search = repeats.search_blocks

    def counted(batches, size):
        batches = list(batches)
        blocks = Counter(key for b in batches for key in zip(b["anchor"].to_pylist(), b["block"].to_pylist()))
        (tmp_path / uuid.uuid4().hex).write_text(str(max(blocks.values(), default=0)))
        return search(batches, size)

    monkeypatch.setattr(repeats, "search_blocks", counted)
    rng = random.Random(8)
    passage, *ends = ("".join(rng.choices("abcdefgh", k=n)) for n in (1500, *[250] * 401))
    texts = [a + passage + b for a, b in zip(ends[:200], ends[200:])] + [passage[:800] + ends[-1]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.mark_repeats(docs, 20).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
    assert 0 < max(int(f.read_text()) for f in tmp_path.iterdir()) < 60


def test_no_rows_and_null_ids(spark):
    assert repeats.mark_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(None, "k" * 150 + "l" * 150, None, None)] * 2, SCHEMA)
    assert [(r.doc_id, r.n_removed, r.n_spans) for r in repeats.mark_repeats(docs).collect()] == [(None, 300, 1)] * 2


def test_every_removed_byte_comes_from_the_search(spark, monkeypatch):
    monkeypatch.setattr(repeats, "search_blocks", lambda batches, size: (b for b in batches if False))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(made_up_texts())], SCHEMA)
    assert repeats.mark_repeats(docs).where("n_removed > 0").count() == 0


def test_long_copied_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 100)
    rng = random.Random(9)
    copied, other = ("".join(rng.choices("abcdefgh", k=2399)) for _ in range(2))
    texts = [copied, copied, copied, other, copied[300:700] + other[:150]]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in repeats.mark_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts)
