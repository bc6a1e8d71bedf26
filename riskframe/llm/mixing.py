"""Mixing sources to target weights by blocks.

The words of each source form one long stream, cut into blocks of a fixed length.
The mix is a row of slots, dealt to output shards; each shard draws how many of its
slots go to each source from a multinomial over what the sources still have to
give, so that every source ends exactly at its share. The slots of a source run
through its blocks in a pseudorandom order of their indexes, starting a new
order after each full pass, and are joined to the blocks by index.

Size is counted in words (runs of characters other than ASCII white space); a null or
blank text has none and gives nothing to the mix, and an empty table gives an empty mix. Texts of any
length are cut into blocks alike; other columns are not looked at. A null source is a source of its
own, ordered last. The draw depends only on the data and the seed, so reruns agree.
The driver sees one row per source; sources are names of data sets, not a key that
grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.tables import checkpointed, local_table, read_table

WEIGHTS = (5.0, 2.0, 1.0)
#: Slots of one task's stretch of the mix.
STRETCH = 1 << 16


@F.pandas_udf(T.LongType())
def word_count(texts: pd.Series) -> pd.Series:
    """Words between ASCII white space; bytes.split() separates at exactly those characters."""
    return pd.Series([len(t.encode().split()) if t else 0 for t in texts], dtype="int64")


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Words each source should give: ``share`` of all words by repeating weights, at most ``most`` times its own.

    What a source cannot give is shared again among the others by weight.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit >= most * sizes[i]}
        for i in full or open_:
            target[i] = most * sizes[i] if full else weight[i] * unit
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def shard_draws(slots: list[int], shards: int, seed: int) -> list[tuple[int, int, int, int]]:
    """``(shard, source, first slot of the source, number)``: a multinomial per shard over what is left."""
    rng, left, drawn = np.random.default_rng(seed), np.array(slots, dtype=np.int64), []
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        counts = np.zeros_like(left)
        while room:
            counts += rng.multinomial(room, (left - counts) / (left - counts).sum())
            counts = np.minimum(counts, left)
            room = int(left.sum()) // (shards - shard) - int(counts.sum())
        drawn += [(shard, s, slots[s] - int(left[s]), int(n)) for s, n in enumerate(counts) if n]
        left -= counts
    return drawn


def permuted(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of ``range(n)`` for each key.

    A four-round Feistel network on the smallest even number of bits that holds ``n``,
    repeated for values that fall outside the range.
    """
    half = ((np.ceil(np.log2(np.maximum(n, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    x, key, todo = index.astype(np.uint64), key.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        left, right = x[todo] >> half[todo], x[todo] & mask[todo]
        for turn in range(1, 5):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        x[todo] = (left << half[todo]) | right
        todo = x >= n.astype(np.uint64)
    return x.astype(np.int64)


@F.pandas_udf(T.LongType())
def _block_of(slot: pd.Series, blocks: pd.Series, key: pd.Series) -> pd.Series:
    full_pass, index = np.divmod(slot.to_numpy(), blocks.to_numpy())
    return pd.Series(permuted(index, blocks.to_numpy(), key.to_numpy() + 1_000_003 * full_pass))


def _positions(rows: DataFrame) -> DataFrame:
    """``rows`` plus ``start``: words of the same source before each row.

    Each source is cut into buckets by row hash, so no task holds a whole source.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source_no", "bucket").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("bucket", "offset")
    )


def plan_mix(rows: DataFrame, block: int = 128, shards: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of ``rows`` (``row`` unique, ``source``, ``size``).

    Returns the sources (``source, source_no, source_size, target``) and the taken parts
    (``row, part_start, part_words, shards``): words of a row that lie in one block, and the output
    shards that drew the block, one entry for each use.
    """
    spark = rows.sparkSession
    sums = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    sums.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sums]
    targets = source_targets(sizes)
    sources = local_table(spark, "source string, source_no int, source_size long, target double",
                          [(r["source"], i, sizes[i], targets[i]) for i, r in enumerate(sums)])
    blocks = [-(-size // block) for size in sizes]
    slots = [round(t * n / size) if size else 0 for t, n, size in zip(targets, blocks, sizes, strict=True)]
    draws = [(*d, blocks[d[1]]) for d in shard_draws(slots, shards, seed)]
    drawn = local_table(spark, "shard int, source_no int, first long, n long, blocks long", draws)
    taken = (
        drawn.select("shard", "source_no", "blocks", F.col("first").alias("from"), (F.col("first") + F.col("n")).alias("to"))
        .select("*", F.explode(F.expr(f"sequence(from, to - 1, {STRETCH}L)")).alias("at"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source_no", "at")
        .select("shard", "source_no", "blocks", F.explode(F.expr(f"sequence(at, least(at + {STRETCH}, to) - 1)")).alias("slot"))
        # never null: else the join's null filter would run the function a second time, in a worker of its own
        .select("shard", "source_no", F.coalesce(_block_of("slot", "blocks", F.lit(seed) + F.col("source_no")), F.lit(-1)).alias("block"))
        .groupBy("source_no", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    )
    numbered = rows.where("size > 0").join(F.broadcast(sources.select("source", "source_no")),
                                          rows["source"].eqNullSafe(sources["source"])).drop("source")
    end = F.col("start") + F.col("size")
    low, high = F.col("block") * block, (F.col("block") + 1) * block
    parts = (
        _positions(numbered)
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
        .join(taken.hint("merge"), ["source_no", "block"])
        .select("row", (F.greatest(low, "start") - F.col("start")).alias("part_start"),
                (F.least(high, end) - F.greatest(low, "start")).alias("part_words"), "shards")
    )
    return sources, parts


@F.pandas_udf(T.ArrayType(T.StringType()))
def _taken_texts(texts: pd.Series, parts: pd.Series) -> pd.Series:
    """Per use of the document, its taken words with the white space between them."""
    return pd.Series([taken_texts(t, [(p["part_start"], p["part_words"], p["times"]) for p in own])
                      for t, own in zip(texts, parts, strict=True)])


def taken_texts(text: str, parts: list[tuple[int, int, int]]) -> list[str]:
    words = len(text.encode().split())
    ends: list[int] = []
    copies = []
    for use in range(1, max(times for *_, times in parts) + 1):
        own = sorted((start, n) for start, n, times in parts if times >= use)
        if sum(n for _, n in own) == words:
            copies.append(text)
            continue
        ends = ends or list(_word_ends(text))
        copies.append("".join(text[ends[start - 1] if start else 0:ends[start + n - 1]] for start, n in own).strip())
    return copies


def _word_ends(text: str) -> Iterator[int]:
    """Where each word ends, in characters."""
    at = 0
    for word in text.encode().split():
        word = word.decode()
        at = text.index(word, at) + len(word)
        yield at


def mix_documents(docs: DataFrame, **options: int) -> DataFrame:
    """The mixed corpus as documents, in the columns of ``docs``.

    A document used twice gives two rows with the same ``doc_id``; one of which only some blocks
    are used keeps those words. ``n_chars``, where there is one, is counted anew. Rows equal in
    ``doc_id``, ``source`` and text count once in the plan and are all treated alike.
    """
    key = F.xxhash64("doc_id", "source", "text")
    rows = checkpointed(docs.select(key.alias("row"), "source", word_count("text").alias("size")).distinct())
    _, parts = plan_mix(rows, **options)
    plan = parts.groupBy("row").agg(F.collect_list(F.struct("part_start", "part_words", F.size("shards").alias("times"))).alias("parts"))
    text = F.col("mixed")
    changed: dict[str, Column] = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "int"))}
    columns = [changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns]
    return (
        docs.select(F.struct("*").alias("doc"), key.alias("row"))
        .join(plan.hint("merge"), "row")
        .select("doc", F.explode(_taken_texts(F.col("doc.text"), "parts")).alias("mixed"))
        .select(*columns)
    )


def shard_words(docs: DataFrame, **options: int) -> DataFrame:
    """What the mix takes of each document, and into which output shards.

    Returns ``doc_id, size, source_size, target, taken, source, shard_words``: ``shard_words`` maps each
    shard that drew words of the document to their number, and ``taken`` is their sum. Of wholly repeated
    rows each counts, and is drawn, by itself.
    """
    same = Window.partitionBy("same").orderBy("same")
    rows = checkpointed(
        docs.select(F.xxhash64("doc_id", "source", "text").alias("same"), "doc_id", "source", word_count("text").alias("size"))
        .select(F.xxhash64("same", F.row_number().over(same)).alias("row"), "doc_id", "source", "size"))
    sources, parts = plan_mix(rows.select("row", "source", "size"), **options)
    taken = (
        parts.select("row", "part_words", F.explode("shards").alias("shard"))
        .groupBy("row", "shard").agg(F.sum("part_words").alias("words"))
        .groupBy("row").agg(F.sum("words").alias("taken"), F.map_from_entries(F.sort_array(F.collect_list(F.struct("shard", "words")))).alias("shard_words"))
    )
    sources = sources.withColumnRenamed("source", "name")
    return (
        rows.join(taken.hint("merge"), "row", "left")
        .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "shard_words")
    )


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target, and where they go."""
    return shard_words(read_table(spark, data_dir, "documents"))
