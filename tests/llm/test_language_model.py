"""The language model against a plain one, on texts made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from riskframe.llm import language_model as lm

SCHEMA = "doc_id long, text string, score double, part int"
ODD = [None, "", " \t\n ", "\x0bone\x0ctwo \x1c Éa éa", "ONE one One"]


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdeé", k=3)) for _ in range(60)]
    return ODD + [" ".join(rng.choices(vocabulary, [1 / (k + 1) for k in range(60)], k=rng.randint(1, 60))) for _ in range(150)]


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b"\n"]


class Plain:
    """The same model, from dictionaries."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip([b"\n", *tokens(t)], tokens(t)))
        self.words = Counter(w for t in texts for w in tokens(t))
        self.before = Counter(w for _, w in self.pairs)
        self.followers = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.followers[v].append(n)

    def chance(self, v, w):
        cut = [lm.discounts(lm.kinds(lm.np.array(list(c.values())))) for c in (self.pairs, self.before)]
        types = len(self.pairs)
        rest = sum(cut[1][min(n, 3)] for n in self.before.values()) / types
        share = (self.before[w] - cut[1][min(self.before[w], 3)]) / types + rest / (len(self.words) + 1)
        if v not in self.words:
            return share
        left = sum(cut[0][min(n, 3)] for n in self.followers[v])
        return (self.pairs[v, w] - cut[0][min(self.pairs[v, w], 3)] + left * share) / self.words[v]


@pytest.mark.parametrize("part", [1 << 20, 300])
def test_scores_match_a_plain_model(spark, tmp_path, part):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1.0, 2) for i, t in enumerate(texts)], SCHEMA)
    model = lm.train(docs.where("doc_id % 3 > 0"), f"file://{tmp_path}/model", part)
    assert bool(len(model.frequent["word"])) == (part == 300)
    plain = Plain([t for i, t in enumerate(texts) if i % 3])
    total, words = sum(plain.words.values()), len(plain.words)
    assert (model.tokens, model.words) == (total, words)
    got = {r.doc_id: r for r in lm.score_documents(docs, model).collect()}
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in plain.words for w in own))
        assert got[i].base_score == pytest.approx(sum(math.log10((plain.words[w] + 0.5) / (total + 0.5 * (words + 1))) for w in own))
        assert got[i].score == pytest.approx(sum(math.log10(plain.chance(v, w)) for v, w in zip([b"\n", *own], own)))


def test_chances_after_each_word_add_up_to_one():
    plain = Plain(made_up_texts())
    for v in [*list(plain.words)[:20], b"never seen"]:
        assert sum(plain.chance(v, w) for w in [*plain.words, b"never seen"]) == pytest.approx(1)


def test_held_out_texts_are_likelier_than_by_word_counts(spark, tmp_path):
    rng = random.Random(2)
    names = [f"w{i}" for i in range(40)]
    def text():
        at = [rng.randrange(40)]
        while len(at) < 80:
            at.append((at[-1] * 3 + rng.randrange(3)) % 40)
        return " ".join(names[i] for i in at)
    spark.createDataFrame([(i, text()) for i in range(200)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = [r for r in lm.document_likelihoods(spark, str(tmp_path)).collect() if r.held_out]
    assert 20 < len(rows) < 60 and all(r.score > 0.6 * r.base_score for r in rows)


def test_nothing_to_train_on(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", 1.0, 2)], SCHEMA)
    model = lm.train(docs.where("false"), f"{tmp_path}/model")
    row = lm.score_documents(docs, model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert lm.score_documents(docs.where("false"), model).count() == 0
    with pytest.raises(ValueError, match="mounted"):
        lm.train(docs, "hdfs://store/model")


def test_numbers_survive_packing():
    numbers = lm.np.array([0, 1, 2**40, 2**64 - 1], lm.np.uint64)
    assert lm.unpacked(lm.packed(numbers), 4).tolist() == numbers.tolist()
    assert lm.read_words(pa.array([" a\x0bb "]))[1].tolist() == [3]
