"""Corpus operators against brute force, on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import embedding_dedup, exact_dedup, mixing, near_dedup, packing, quality, secrets, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, row int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def made_up_documents() -> list[tuple]:
    rng = random.Random(3)
    base = words(rng, 120)
    texts = [None, "", "  \n", "One", "one", "ÉÈ one", "éè one", base, base.upper(), base + " tail", words(rng, 5000)]
    texts += [" ".join(w if rng.random() > rate else "changed" for w in base.split()) for rate in (0.01, 0.02, 0.05, 0.2)]
    texts += [words(rng, rng.randint(1, 80)) for _ in range(25)]
    sources = [None, "a", "b", "z", ""]
    return [(i, t, None, sources[i % 5], None, "clash", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs, empty):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in made_up_documents():
        groups.setdefault(folded(text), []).append(i)
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(got) == len(made_up_documents())
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))
    assert exact_dedup.mark_copies(empty).count() == 0


def test_rebalancing_moves_few_slots():
    rng = random.Random(1)
    sizes = {s: rng.randint(50, 150) for s in range(1000)}
    ten = sharding.rebalanced(sharding.even_map(10, 1000), sizes, 10)
    eleven = sharding.rebalanced(ten, sizes, 11)
    loads = Counter()
    for slot, shard in eleven.items():
        loads[shard] += sizes[slot]
    assert max(loads.values()) - min(loads.values()) < 150 and len(loads) == 11
    assert sum(ten[s] != eleven[s] for s in sizes) < 200


def test_shards_number_their_records(docs, spark, tmp_path):
    rows = sharding.shard_documents(docs, 4, str(tmp_path / "map")).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert {r.virtual_slot: r.shard for r in rows}.items() <= sharding.load_map(spark, str(tmp_path / "map"), 2).items()


def test_permutation_hits_every_index_once():
    for n in (1, 2, 3, 17, 1000):
        index = np.arange(n)
        assert sorted(mixing.permuted(index, np.full(n, n), np.full(n, 5))) == list(range(n))


def level_targets(sizes: dict, weights: dict) -> dict:
    """Targets of 150% of all words by weight, none above twice its source, by halving an interval for the common level."""
    low, high = 0.0, 10.0 * sum(sizes.values())
    for _ in range(200):
        level = (low + high) / 2
        target = {s: min(weights[s] * level, 2 * n) for s, n in sizes.items()}
        low, high = (level, high) if sum(target.values()) < 1.5 * sum(sizes.values()) else (low, level)
    return target


def test_mix_meets_targets_in_every_shard(docs, empty):
    repeated = docs.unionByName(docs.where("doc_id in (7, 30)"))  # wholly repeated rows count each
    rows = mixing.shard_words(repeated, block=8, shards=3).collect()
    assert len(rows) == repeated.count()
    sizes, taken, shards = Counter(), Counter(), {n: Counter() for n in range(3)}
    texts = {i: t for i, t, *_ in made_up_documents()}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 2 * r["size"]
        assert r.taken == sum((r.shard_words or {}).values())
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        for shard, n in (r.shard_words or {}).items():
            shards[shard][r.source] += n
    target = level_targets(sizes, dict(zip(["", "a", "b", "z", None], [5, 2, 1, 5, 2], strict=True)))
    for r in rows:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(target[r.source]))
    assert all(abs(taken[s] - target[s]) <= 8 for s in sizes)
    # the shards are of one size, and each draws every source about as often as the whole mix does
    words_of = {n: sum(c.values()) for n, c in shards.items()}
    assert max(words_of.values()) - min(words_of.values()) <= 8 * len(sizes)
    for own in shards.values():
        assert all(abs(own[s] - taken[s] / 3) < 5 * (taken[s] / 3 * 8) ** 0.5 + 8 for s in sizes)
    assert mixing.mix_documents(docs, block=8).columns == docs.columns
    assert mixing.shard_words(empty).count() == 0


def test_draws_decide_where_words_go(docs):
    first, again, other = ({r.doc_id: (r.taken, r.shard_words) for r in mixing.shard_words(docs, block=8, shards=3, seed=seed).collect()}
                           for seed in (1, 1, 2))
    assert first == again != other


@pytest.mark.parametrize("lengths", [[[5000, 3], [1, 1, 700]], [[], [10]], [[2048], [2048], [4096]]])
def test_round_robin_sends_every_token_once(lengths):
    pieces = list(packing.deficit_round_robin(lengths, [0.7, 0.2, 0.1][:len(lengths)], [0.0, -300.0, 5.0][:len(lengths)]))
    sent, used = Counter(), Counter()
    for q, doc, start, n, window, offset in pieces:
        assert start == sent[q, doc] and offset == used[window] and n > 0
        sent[q, doc] += n
        used[window] += n
    assert sent == {(q, d): n for q, own in enumerate(lengths) for d, n in enumerate(own)}
    assert all(used[w] == packing.WINDOW for w in range(max(used)))


def test_pieces_hold_the_ids_of_the_plain_tokenizer(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    odd = ["hello <|endoftext|> world", "a<|endoftext|>b\u00a0c\x0bd", "  it's\n\nÉT\u0301E ", "x" * 5000]
    rows = [(i, t, s) for i, t, _, s, *_ in made_up_documents()] + [(100 + i, t, "b") for i, t in enumerate(odd)]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), path).collect()
    plain, found = Tokenizer.from_file(path), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += ids
    assert found == {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows}
    windows = Counter()
    for p in pieces:
        windows[p.sequence_id] += len(p.ids) // 4
    assert max(windows.values()) <= packing.WINDOW and sum(n < packing.WINDOW for n in windows.values()) == 1


def test_marks_and_capitals_cost_no_further_encoding():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = ["quaywort quaywort, Quaywort?! QUAYWORT.", "\u0130. \u05e9\u05c1, \u0958! don't. \u00c9t\u00e9; a.b. <|ENDOFTEXT|>."]
    ids, counts = packing.encode(pa.array(texts), path, 1)
    wanted = [Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids + [1] for t in texts]
    assert [np.frombuffer(x, "<u2").tolist() for x in ids.to_pylist()] == wanted and counts.tolist() == [len(x) for x in wanted]
    assert [w for w in packing._encoder(path)[2] if "quaywort" in w.lower()] == ["quaywort"]


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for i, text, *_ in made_up_documents():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), component[i]) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 24))
    x[20:40] = x[:20] + rng.normal(scale=0.3, size=(20, 24))
    x[40:44] = x[3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(90, None), (91, []), (92, [0.0] * 24), (93, [float("nan")] * 24), (94, [None] + [1.0] * 23)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert [got[i].n_links for i in range(60)] == links.tolist()
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i, _ in odd)
    assert got[43].component_id == 3


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, float(i), 0.0]) for i in range(5)] + [(10, [1.0, 2.0]), (11, [2.0, 4.0]), (12, [1.0, 2.0]), (13, [-1.0, 2.0]), (14, [1.0] * 9)]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in embedding_dedup.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i] for i in range(10, 15)] == [(2, 10), (2, 10), (2, 10), (0, 13), (0, 14)]
    assert [got[i] for i in range(5)] == [(0, 0), (1, 1), (3, 1), (2, 1), (2, 1)]


def test_vectors_are_copied_as_often_in_a_larger_table():
    copies = [embedding_dedup.tile_count(n, 64) for n in (1000, 100_000, 1_000_000)]
    assert copies == [1, 16, 16]
    assert 40_000_000 * 64 * 8 / embedding_dedup.tile_count(40_000_000, 64) <= embedding_dedup.TILE_BYTES


def test_tiles_find_the_pairs_of_a_full_comparison():
    rng = np.random.default_rng(5)
    x = embedding_dedup.unit_rows((rng.normal(size=(60, 40))[rng.integers(0, 60, 5000)] + 0.3 * rng.normal(size=(5000, 40))).tolist())
    close = x @ x.T >= 0.9
    np.fill_diagonal(close, False)
    copies = rng.integers(1, 4, 5000)
    root = np.arange(5000)
    while (lower := np.minimum(root, np.where(close, root, 5000).min(axis=1))).tolist() != root.tolist():
        root = lower
    partners, found = embedding_dedup.tile_links(x, None, copies, 0.9)
    assert partners.tolist() == (close @ copies).tolist() and found.tolist() == root.tolist()
    across = embedding_dedup.tile_links(x[:3000], x[3000:], copies, 0.9)[0]
    close[:3000, :3000] = close[3000:, 3000:] = False
    assert across.tolist() == (close @ copies).tolist()


def test_quality_rejects_junk_and_keeps_prose(spark):
    rng = random.Random(4)
    prose = [words(rng, 60).capitalize() + "." for _ in range(150)]
    junk = [re.sub(r"(\w+)", r"\1%%%", words(rng, 40)) for _ in range(15)] + [words(rng, 40).upper() for _ in range(15)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*prose, *junk, None])], "doc_id long, text string")
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert set(range(150)) <= kept and not kept & set(range(150, 180))


def test_looped_phrases_are_bad_at_every_length():
    names = list(quality.HEURISTICS)
    for n in (100, 1999, 2000, 2001, 50_000):
        looped = " ".join(["buy", "this", "now"][i % 3] for i in range(n))
        assert quality.vote(*quality.measure(looped.encode()))[names.index("repeated words")] == "b"
    prose = words(random.Random(6), 5000)
    assert quality.vote(*quality.measure(prose.encode()))[names.index("repeated words")] == "g"


def test_word_length_counts_characters():
    at = list(quality.HEURISTICS).index("mean word length")
    votes = {text: quality.vote(*quality.measure((f"{text} " * 8).encode()))[at]
             for text in ("नमस्ते दुनिया", "今天天气很好我们一起去公园散步吧。", "วันนี้อากาศดีมากเราไปเดินเล่นกัน", "plain words", "x" * 40, "é" * 40)}
    assert list(votes.values()) == ["g", "-", "-", "g", "b", "b"]


def test_scorer_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 30).upper() if i % 7 == 0 else words(rng, 30)) for i in range(400)]
    first, second = (quality.train_scorer(spark.createDataFrame(r, "doc_id long, text string"), 100) for r in (rows, rows[::-1]))
    assert np.array_equal(first, second)


def test_lexicon_sees_through_disguise():
    lexicon = ((" idiot ", 4.0), (" clown ", 3.0))
    assert toxicity.density("You 1D10T!", lexicon) == toxicity.density("you іdiоt", lexicon) > 0
    assert toxicity.density("a clown fish", lexicon) == 0 == toxicity.density(None, lexicon)


def test_secrets_match_regular_expressions():
    """Every credential here is random text made up for the test."""
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rng = random.Random(5)
    bits = ["token", "Secret", "api_key", "=", ":", " ", '"', "AKIA", "IA", "0", "f" * 11, "Q7" * 8, "é", "-", "deadbeef" * 3]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in secrets.find_secrets(text) if s[0] in secrets.BASE] == [(secrets.BASE[k], a, b) for a, k, b in sorted(want)]
