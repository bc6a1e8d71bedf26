"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Of ``HASHES`` minima per set only the
low bits are kept, packed into a short signature; groups of whole minima form band keys.
Documents that share a band key are candidates. Their similarity is estimated by counting
equal bit fields, corrected for fields that agree by chance; links that may reach
the threshold are confirmed on the full sets.

Equal sets are one node with many documents, so copies cost nothing further. Candidates
connected by shared keys form clusters; a cluster is cut into blocks, every pair of blocks
is one unit of work, and a unit returns only links that join something new. No link
between different sets is lost, whatever a cluster's size, and no task holds a whole one.

Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
fewer words than a shingle is one shingle; a null, empty or blank text has none and is
linked with nothing. ``doc_id`` identifies a document; rows that repeat it with other text may join
the wrong component. Texts are read whole, however long. Other columns are not looked at, and an
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.components import Forest, connected_components
from riskframe.llm.tables import checkpointed, read_table, slices

HASHES, BAND, BITS = 128, 4, 4
#: The estimate's error stays below this, but for one link in a hundred thousand.
MARGIN = 0.17
BLOCK = 1024
#: Members of small clusters that are compared in one unit, on average.
TOGETHER = 256

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FIELDS = np.uint64(0x1111111111111111)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, as 64-bit hashes."""
    split = [(t or "").encode().lower().split() for t in texts]
    flat = np.array([w for own in split for w in own] + [b""], dtype=object)
    hashes, at, sets = pd.util.hash_array(flat, categorize=False), 0, []
    for own in split:
        h, at = hashes[at:at + len(own)], at + len(own)
        n = min(words, len(h))
        s = np.full(len(h) - n + 1 if n else 0, np.uint64(n))
        for i in range(n):
            s = _mixed(s * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - n + 1 + i])
        sets.append(np.unique(s))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    least = np.full(HASHES, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, _mixed(shingles[at:at + 2048, None] * _FACTORS).min(axis=0))
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of each minimum, packed into 64-bit words."""
    fields = (least & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(fields << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)


def estimated(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to others from the bit fields that differ."""
    x = one ^ others
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    equal = 1 - np.bitwise_count(x & _FIELDS).sum(axis=1) / HASHES
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(HASHES // BAND, dtype=np.uint64)
        for part in slices(batches):
            sets = shingle_sets(part["text"].to_pylist(), words)
            keys, bands = [], []
            for s in sets:
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                band = salt
                for column in (minima(s).reshape(-1, BAND).T if len(s) else ()):
                    band = _mixed(band * np.uint64(0x9E3779B97F4A7C15) + column)
                bands.append(band.view(np.int64) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "key", "bands"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(part["text"].to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["cluster"], pa.array(sets, pa.binary())],
                                             ["node", "cluster", "shingles"])
    return run


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least so many per cent of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(a, b)
    shared = int((a[np.minimum(at, len(a) - 1)] == b).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def block_links(nodes: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect ``nodes`` as all links at or above the threshold would."""
    forest, found = Forest(len(nodes)), []
    signatures = np.array([signature(minima(s)) for s in sets])
    for i in range(len(nodes) - 1):
        close = estimated(signatures[i], signatures[i + 1:]) >= percent / 100 - MARGIN
        for j in np.flatnonzero(close & (forest.label[i + 1:] != forest.label[i])) + i + 1:
            if forest.label[i] != forest.label[j] and similar(sets[i], sets[j], percent):
                forest.join(i, j)
                found.append((nodes[i], nodes[j]))
    return found


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked directly or through others share a component."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = checkpointed(texts.mapInArrow(_sketches(shingle_words), "doc_id long, n_shingles long, key binary, bands array<long>"))
    nodes = sketches.where("key is not null and doc_id is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    nodes = checkpointed(nodes)
    members = nodes.select("node", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(hubs, "band").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = checkpointed(connected_components(shared.distinct()).select("node", F.col("component").alias("cluster")))

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    units = clusters.count() // TOGETHER + 1
    sets = texts.join(clusters.withColumnRenamed("node", "doc_id"), "doc_id").mapInArrow(
        _sets(shingle_words), "node long, cluster long, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    placed = (
        sets.join(blocks, "cluster").withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("node", "shingles", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "blocks")
        # small clusters travel together, pairs of blocks of a large one apart
        .withColumn("unit", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(units)))
                    .otherwise(F.xxhash64("cluster", "i", "j")))
    )

    def link(table: pa.Table) -> pa.Table:
        groups = defaultdict(dict)
        for node, shingles, *group in zip(*(table[c].to_pylist() for c in ("node", "shingles", "cluster", "i", "j")), strict=True):
            groups[tuple(group)][node] = np.frombuffer(shingles, np.uint64)
        links = [pair for g in groups.values() for pair in block_links(list(g), list(g.values()), percent)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = placed.groupBy("unit").applyInArrow(link, "a long, b long")
    linked = connected_components(links)
    named = checkpointed(nodes.select("key", "node").join(linked, "node", "left").select("key", F.coalesce("component", "node").alias("component")))
    return sketches.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest ``doc_id``."""
    dropped = near_duplicates(docs, **options).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under links of at least 80 per cent shared four-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
