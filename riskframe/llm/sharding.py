"""Sharding a corpus through fixed virtual slots.

Every record hashes into one of ``SLOTS`` virtual slots, for good. Which shard holds
a slot is said by a small versioned map. To rebalance, the bytes of each slot are
summed and the map is edited: slots move from the fullest shard to the emptiest
until no move helps. Only records of moved slots change place, and an older
version of the map still tells where they were.

A record's size is its text's UTF-8 bytes plus ``OVERHEAD``; a null text has none.
Records without a ``doc_id`` share the slot of their text. An empty table gives an
empty result and a map in which the slots are dealt out in turn.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, local_table, read_table
from riskframe.session import new_output_path

SLOTS = 8192
OVERHEAD = 16


def even_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first version of a map: slots dealt out to the shards in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalanced(current: dict[int, int], slot_bytes: dict[int, int], shards: int) -> dict[int, int]:
    """``current`` edited for ``shards`` shards so that their bytes are near equal, moving few slots."""
    shard_of = {slot: shard if shard < shards else slot % shards for slot, shard in current.items()}
    held = defaultdict(set)
    load = [0] * shards
    for slot, size in slot_bytes.items():
        held[shard_of[slot]].add(slot)
        load[shard_of[slot]] += size
    moved = True
    while moved:
        moved = False
        to = min(range(shards), key=load.__getitem__)
        for source in sorted(range(shards), key=load.__getitem__, reverse=True):
            gap = load[source] - load[to]
            fitting = [slot for slot in held[source] if 0 < slot_bytes[slot] < gap]
            if fitting:
                slot = min(fitting, key=lambda s: (abs(2 * slot_bytes[s] - gap), s))
                held[source].remove(slot)
                held[to].add(slot)
                load[source] -= slot_bytes[slot]
                load[to] += slot_bytes[slot]
                shard_of[slot] = to
                moved = True
                break
    return shard_of


def save_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> None:
    """Store one version of the map under ``path``; earlier versions stay."""
    rows = [(slot, shard) for slot, shard in sorted(shard_of.items())]
    local_table(spark, "virtual_slot int, shard int", rows).coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r.virtual_slot: r.shard for r in spark.read.parquet(f"{path}/version={version}").collect()}


def shard_documents(docs: DataFrame, shards: int, map_path: str) -> DataFrame:
    """Place every document: ``doc_id, size, text_crc32, virtual_slot, shard, slot, map_version``.

    ``slot`` numbers a shard's records from 0. Version 1 of the map under ``map_path``
    deals the slots out in turn, version 2 balances their bytes and is the one applied.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text_crc32", "size")).otherwise(F.xxhash64("doc_id"))
    records = checkpointed(records.withColumn("virtual_slot", F.pmod(key, F.lit(SLOTS)).cast("int")))
    # at most SLOTS rows come to the driver, whatever the corpus holds
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    first = even_map(shards)
    shard_of = rebalanced(first, {r.virtual_slot: r.bytes for r in totals}, shards)
    save_map(spark, map_path, 1, first)
    save_map(spark, map_path, 2, shard_of)
    before, places = defaultdict(int), []
    for r in sorted(totals, key=lambda r: r.virtual_slot):
        shard = shard_of[r.virtual_slot]
        places.append((r.virtual_slot, shard, before[shard]))
        before[shard] += r.n
    placed = local_table(spark, "virtual_slot int, shard int, first long", places)
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("n", F.row_number().over(order))
        .join(F.broadcast(placed), "virtual_slot")
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                (F.col("first") + F.col("n") - 1).alias("slot"), F.lit(2).alias("map_version"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"), 40, new_output_path(spark, "slot-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
