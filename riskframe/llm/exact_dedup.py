"""Exact de-duplication of documents by two-pass Bloom filtering.

The first pass hashes every text into a slot of a wide bitmap and keeps the
slots hit more than once: a Bloom filter of the possibly repeated texts. The
second pass tests every row against it. Rows whose slot is clear are certainly
unique and pass straight through; only the others are shuffled and grouped by
their full SHA-256.

Texts are equal when they are identical after lower-casing A-Z; a null text
counts as empty. Of equal texts the row with the largest ``doc_id`` stays (a null
id is the smallest; of rows that also share the id, one stays). All other columns
are carried along untouched, whatever their names. An empty table gives an empty
result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, read_table

#: The filter has 16 slots a row between these bounds; at most 1 GiB is broadcast.
LEAST_SLOTS, MOST_SLOTS = 1 << 20, 1 << 33


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text in UTF-8 with A-Z lower-cased."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.sha2(lowered, 256)


def _slot(digest: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(slots)) + 1


def repeat_filter(digests: DataFrame, slots: int) -> DataFrame:
    """Bitmaps of the slots that more than one row of ``digests`` (column ``digest``) falls into."""
    hits = digests.groupBy(_slot(F.col("digest"), slots).alias("slot")).count().where("count > 1")
    return hits.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def flag_repeats(rows: DataFrame, slots: int, repeats: DataFrame) -> DataFrame:
    """``rows`` (with column ``digest``) plus ``maybe_repeated``; no row is shuffled."""
    slot = _slot(F.col("digest"), slots)
    position = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(F.col("bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (
        rows.withColumn("bucket", F.bitmap_bucket_number(slot))
        .join(F.broadcast(repeats), "bucket", "left")
        .withColumn("maybe_repeated",
                    F.coalesce(F.getbit(byte.cast("long"), (position % 8).cast("int")) == 1, F.lit(False)))
        .drop("bucket", "bits")
    )


def filter_slots(rows: int) -> int:
    """Slots of the filter for a table of so many rows: a power of two, 16 a row, within the bounds."""
    return min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (16 * max(rows, 1) - 1).bit_length()))


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    rows = checkpointed(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                                    F.monotonically_increasing_id().alias("row")))
    slots = filter_slots(rows.count())
    flagged = flag_repeats(rows, slots, checkpointed(repeat_filter(rows, slots)))
    unique = flagged.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    # one row per group is written first, so that the join below sees two plain
    # shuffles and adaptive execution can split a group that holds most rows
    maybe = flagged.where("maybe_repeated")
    groups = checkpointed(maybe.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")))
    grouped = maybe.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    return unique.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without repeated texts, with all their columns."""
    digests = checkpointed(docs.select(text_digest(F.col("text")).alias("digest")))
    slots = filter_slots(digests.count())
    rows = docs.select(F.struct("*").alias("doc"), text_digest(F.col("text")).alias("digest"))
    flagged = flag_repeats(rows, slots, checkpointed(repeat_filter(digests, slots)))
    order = F.struct(F.col("doc.doc_id"), F.xxhash64("doc"))
    kept = flagged.where("maybe_repeated").groupBy("digest").agg(F.max_by("doc", order).alias("doc"))
    return flagged.where(~F.col("maybe_repeated")).select("doc.*").unionByName(kept.select("doc.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, and which copy of each text stays."""
    return mark_copies(read_table(spark, data_dir, "documents"))
