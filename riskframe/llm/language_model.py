"""Language-model scores of documents: interpolated modified Kneser-Ney over word pairs.

How likely a word is after the one before it comes from how often the pair was seen, less a discount,
plus what the discounts leave over times the word's own share: the number of different words that
it was seen after. Texts begin after an end token and close with one.

Counting takes two passes over the training texts. Each task counts its own words, then its own
pairs, and deals the sorted numbers to parts of bounded size; a word that is followed by more than a
part holds has parts of its own, so no task gathers all that follows a frequent word. Every part is
written as sorted arrays to a folder that all machines mount, and workers map these files into
memory: they read the pages they need, and no task or driver ever holds the model.

Words are runs of characters other than ASCII white space, with A-Z lower-cased, told apart by 64-bit
hashes. A null or empty text is its end token alone. Repeated rows and ids count as often as they
occur; other columns are not looked at. A text is read whole by one task, however long. Without
training texts every word is equally unlikely; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, read_table, slices
from riskframe.session import new_output_path

#: Bytes of text that a task counts at a time, and bytes of text per part of the model.
CHUNK, PART = 8 << 20, 16 << 20
#: Hash that stands for the end of a text.
END = np.uint64(0)
#: Bits of a pair's key that hold its second word.
SECOND = 40

COUNTS = "part long, size long, keys binary, times binary"


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all ``texts``, each text closed by ``END``, and the tokens in each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = split.flatten().dictionary_encode()
    names, at = words.dictionary.to_numpy(zero_copy_only=False), words.indices.to_numpy()
    is_word = (names != "")[at]
    ends = np.concatenate([[0], np.cumsum(is_word)])[np.cumsum(split.value_lengths().to_numpy())]
    sizes = np.diff(ends, prepend=0) + 1
    tokens = np.full(len(texts) + int(is_word.sum()), END)
    inside = np.ones(len(tokens), bool)
    inside[np.cumsum(sizes) - 1] = False
    tokens[inside] = np.maximum(pd.util.hash_array(names, categorize=False), np.uint64(1))[at[is_word]]
    return tokens, sizes


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed place by place: sorted or small ones shrink to the bytes that differ."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def spans(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part with the places that belong to it, in order."""
    if len(parts):
        order = np.argsort(parts, kind="stable")
        cuts = np.flatnonzero(np.diff(parts[order])) + 1
        for at in np.split(order, cuts):
            yield int(parts[at[0]]), at


def dealt(parts: np.ndarray, keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    """One row per part with its keys and how often each was counted."""
    rows = [(part, len(at), packed(keys[at]), packed(times[at])) for part, at in spans(parts)]
    return pa.RecordBatch.from_pylist([dict(zip(("part", "size", "keys", "times"), row)) for row in rows], _COUNTS)


_COUNTS = pa.schema([("part", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("times", pa.binary())])


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys of a part and their summed counts."""
    sizes = rows["size"].to_pylist()
    keys, times = (np.concatenate([unpacked(d, n) for d, n in zip(rows[c].to_pylist(), sizes)]) for c in ("keys", "times"))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order], first)


def save(folder: str, name: str, numbers: np.ndarray, kind: str = "<u8") -> None:
    """Write a file of the model in one step, so that a repeated task does no harm."""
    path = os.path.join(folder, name)
    draft = f"{path}-{uuid.uuid4().hex}"
    numbers.astype(kind).tofile(draft)
    os.replace(draft, path)


@functools.lru_cache(maxsize=2048)
def mapped(folder: str, name: str, kind: str = "<u8") -> np.ndarray:
    """A file of the model, read page by page as it is used."""
    path = os.path.join(folder, name)
    return np.memmap(path, kind, "r") if os.path.exists(path) and os.path.getsize(path) else np.zeros(0, kind)


def kinds(times: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many there are."""
    return [*np.bincount(np.minimum(times, 5).astype(np.int64), minlength=6)[1:5].tolist(), len(times)]


def discounts(counts: list[int]) -> tuple[float, float, float, float]:
    """What is taken from counts of 0, 1, 2 and more; fixed values where ``counts`` has gaps."""
    if 0 in counts[:4]:
        return 0.0, 0.5, 1.0, 1.5
    once, twice, thrice, four, _ = counts
    y = once / (once + 2 * twice)
    found = 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice
    return 0.0, *(min(max(d, 0.1), k) for k, d in zip((0.9, 1.9, 2.9), found))


@dataclass(frozen=True)
class Model:
    """Where the counts lie, and the few numbers that every lookup needs.

    A word's id is its rank among the hashes. Words with too many followers for one part are
    listed in ``frequent`` with their first part, their number of parts and their followers' ``kinds``.
    """

    folder: str
    parts: int
    tokens: int = 0
    words: int = 0
    frequent: dict[str, np.ndarray] = field(default_factory=dict)
    pair_kinds: tuple[int, ...] = ()
    word_kinds: tuple[int, ...] = ()

    def word_part(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes // np.uint64(-(-(1 << 64) // self.parts) if self.parts > 1 else (1 << 64) - 1)).astype(np.int64).clip(max=self.parts - 1)

    def first_id(self, part: np.ndarray) -> np.ndarray:
        """The first id of a part that is dealt by id."""
        return -(-part * self.words // self.parts)

    def pair_place(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Part and key of pairs of ids."""
        part = first * self.parts // self.words
        low, own = self.first_id(part), self.frequent["word"]
        if len(own):
            at = np.searchsorted(own, first).clip(max=len(own) - 1)
            part = np.where(own[at] == first, self.frequent["part"][at] + second * self.frequent["parts"][at] // self.words, part)
            low = np.where(own[at] == first, first, low)
        return part, ((first - low) << SECOND | second).astype(np.uint64)

    def find_words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1 for words never seen) and counts."""
        ids, times = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        offsets = mapped(self.folder, "offsets")
        for part, at in spans(self.word_part(hashes)):
            keys = mapped(self.folder, f"words-{part}")
            if len(keys):
                place = np.searchsorted(keys, hashes[at]).clip(max=len(keys) - 1)
                hit = keys[place] == hashes[at]
                ids[at] = np.where(hit, place + int(offsets[part]), -1)
                times[at] = np.where(hit, mapped(self.folder, f"times-{part}")[place], 0)
        return ids, times

    def find_pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often pairs of known words were seen."""
        times = np.zeros(len(first), np.int64)
        parts, keys = self.pair_place(first, second)
        for part, at in spans(parts):
            for name, count in ((f"once-{part}", None), (f"pairs-{part}", f"pair-times-{part}")):
                known = mapped(self.folder, name)
                if len(known):
                    place = np.searchsorted(known, keys[at]).clip(max=len(known) - 1)
                    times[at] += np.where(known[place] == keys[at], mapped(self.folder, count)[place].astype(np.int64) if count else 1, 0)
        return times

    def left_over(self, ids: np.ndarray) -> np.ndarray:
        """What the discounts take, in all, from the pairs that begin with known words."""
        taken, cut = np.zeros(len(ids)), np.array(discounts(list(self.pair_kinds)))[1:]
        for part, at in spans(ids * self.parts // self.words):
            followers = mapped(self.folder, f"followers-{part}", "<u4").reshape(-1, 3)
            taken[at] = followers[ids[at] - self.first_id(np.int64(part))] @ cut if len(followers) else 0
        own = self.frequent["word"]
        if len(own):
            at = np.searchsorted(own, ids).clip(max=len(own) - 1)
            taken = np.where(own[at] == ids, (self.frequent["followers"] @ cut)[at], taken)
        return taken

    def word_shares(self, ids: np.ndarray) -> np.ndarray:
        """Probability of words whatever comes before, by the number of words they were seen after."""
        if not self.words:
            return np.ones(len(ids))
        once, twice, _, _, words = self.word_kinds
        pairs, cut = self.pair_kinds[4], np.array(discounts(list(self.word_kinds)))
        rest = (cut[1] * once + cut[2] * twice + cut[3] * (words - once - twice)) / pairs
        before = np.zeros(len(ids), np.int64)
        known = np.flatnonzero(ids >= 0)
        for part, at in spans(ids[known] * self.parts // self.words):
            before[known[at]] = mapped(self.folder, f"before-{part}")[ids[known[at]] - self.first_id(np.int64(part))]
        return (before - cut[np.minimum(before, 3)]) / pairs + rest / (self.words + 1)

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, tokens seen in training, and two log10 probabilities."""
        tokens, sizes = read_words(texts)
        distinct, at = np.unique(tokens, return_inverse=True)
        ids, times = self.find_words(distinct)
        share = self.word_shares(ids)
        base = np.log10((times + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
        pairs, pair_at = np.unique(np.concatenate([at[-1:], at[:-1]]) << 32 | at, return_inverse=True)
        first, second = pairs >> 32, pairs & (1 << 32) - 1
        chance = share[second]
        known = np.flatnonzero(ids[first] >= 0)
        if len(known):
            left, seen = np.zeros(len(ids)), ids >= 0
            left[seen] = self.left_over(ids[seen])
            first, second = first[known], second[known]
            both = ids[second] >= 0
            count = np.zeros(len(known), np.int64)
            count[both] = self.find_pairs(ids[first[both]], ids[second[both]])
            taken = np.array(discounts(list(self.pair_kinds)))[np.minimum(count, 3)]
            chance[known] = (count - taken + left[first] * share[second]) / times[first]
        starts = np.cumsum(sizes) - sizes
        return {"n_tokens": sizes, "n_known": np.add.reduceat((times > 0)[at].astype(np.int64), starts),
                "base_score": np.add.reduceat(base[at], starts), "score": np.add.reduceat(np.log10(chance)[pair_at], starts)}


def count_words(texts: DataFrame, model: Model, most: int) -> Model:
    """Write the sorted words with their counts; ``frequent`` gets those counted over ``most`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK, CHUNK):
            words, times = np.unique(read_words(batch["text"])[0], return_counts=True)
            yield dealt(model.word_part(words), words, times)

    def write(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        words, times = merged(rows)
        save(model.folder, f"words-{part}", words)
        save(model.folder, f"times-{part}", times)
        often = np.flatnonzero(times > most)
        return pa.table({"part": [part], "words": [len(words)], "tokens": [int(times.sum())],
                         "often": pa.array([often.tolist()], pa.list_(pa.int64())), "times": pa.array([times[often].tolist()], pa.list_(pa.int64()))})

    parts = texts.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(
        write, "part long, words long, tokens long, often array<long>, times array<long>").toArrow().sort_by("part")
    sizes = np.zeros(model.parts, np.int64)
    sizes[parts["part"].to_numpy()] = parts["words"].to_numpy()
    offsets = np.cumsum(sizes) - sizes
    save(model.folder, "offsets", offsets)
    own = [(int(offsets[r["part"]]) + i, n) for r in parts.to_pylist() for i, n in zip(r["often"], r["times"])]
    pieces = np.array([-(-n // most) for _, n in own], np.int64)
    frequent = {"word": np.array([i for i, _ in own], np.int64), "parts": pieces, "part": model.parts + np.cumsum(pieces) - pieces}
    return replace(model, tokens=sum(parts["tokens"].to_pylist()), words=int(sizes.sum()), frequent=frequent)


def count_pairs(texts: DataFrame, model: Model) -> Model:
    """Write the sorted pairs with their counts, and for each word how many words it follows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK, CHUNK):
            words, at = np.unique(read_words(batch["text"])[0], return_inverse=True)
            pairs, times = np.unique(np.concatenate([at[-1:], at[:-1]]) << 32 | at, return_counts=True)
            ids = model.find_words(words)[0]
            yield dealt(*model.pair_place(ids[pairs >> 32], ids[pairs & (1 << 32) - 1]), times)

    def write(rows: pa.Table) -> pa.Table:
        part = rows["part"][0].as_py()
        pairs, times = merged(rows)
        save(model.folder, f"once-{part}", pairs[times == 1])
        save(model.folder, f"pairs-{part}", pairs[times > 1])
        save(model.folder, f"pair-times-{part}", times[times > 1])
        word = None
        if part < model.parts:
            first = (pairs >> np.uint64(SECOND)).astype(np.int64)
            width = model.first_id(part + 1) - model.first_id(part)
            followers = np.bincount(3 * first + np.minimum(times, 3).astype(np.int64) - 1, minlength=3 * width)
            save(model.folder, f"followers-{part}", followers, "<u4")
        else:
            word = int(model.frequent["word"][np.searchsorted(model.frequent["part"], part, "right") - 1])
        second, before = np.unique(pairs & np.uint64((1 << SECOND) - 1), return_counts=True)
        out = pa.Table.from_batches([dealt(second.astype(np.int64) * model.parts // model.words, second, before)])
        stats = pa.table({"word": pa.array([word], pa.int64()), "kinds": pa.array([kinds(times)], pa.list_(pa.int64()))})
        return pa.concat_tables([out, stats], promote_options="default")

    def write_before(rows: pa.Table) -> pa.Table:
        _, before = merged(rows)
        save(model.folder, f"before-{rows['part'][0].as_py()}", before)
        return pa.table({"kinds": pa.array([kinds(before)], pa.list_(pa.int64()))})

    sums = lambda rows: rows.agg(*(F.sum(F.get("kinds", F.lit(i))) for i in range(5)))
    counted = checkpointed(texts.mapInArrow(count, COUNTS).groupBy("part").applyInArrow(write, f"{COUNTS}, word long, kinds array<long>"))
    before = counted.where("keys is not null").select("part", "size", "keys", "times").groupBy("part").applyInArrow(write_before, "kinds array<long>")
    word_kinds = tuple(sums(before).first())
    stats = counted.where("kinds is not null")
    of_word = {r[0]: (r[1], r[2], r[5] - r[1] - r[2]) for r in sums(stats.where("word is not null").groupBy("word")).collect()}
    followers = np.array([of_word.get(i, (0, 0, 0)) for i in model.frequent["word"].tolist()]).reshape(-1, 3)
    return replace(model, pair_kinds=tuple(sums(stats).first()), word_kinds=word_kinds, frequent=model.frequent | {"followers": followers})


def train(docs: DataFrame, folder: str, part: int = PART) -> Model:
    """Count the texts of ``docs`` into ``folder``, a new folder that every machine mounts."""
    if "://" in folder.removeprefix("file://"):
        raise ValueError(f"the model is mapped into memory and needs a mounted folder, not {folder}")
    folder = "/" + folder.removeprefix("file:").lstrip("/")
    os.makedirs(folder)
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # a token has two bytes or more, white space included, so a part never holds more than this
    model = count_words(texts, Model(folder, size // part + 1), part // 4)
    return count_pairs(texts, model) if model.words else model


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, CHUNK, CHUNK):
            yield pa.record_batch({"doc_id": batch["doc_id"], **model.score(batch["text"])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = train(docs.where(~held_out), new_output_path(spark, "language-model"))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
