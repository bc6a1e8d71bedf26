"""Removal of long passages that occur more than once, by suffix arrays.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts anywhere else, in
another text or in the same one. Texts are judged as given, in UTF-8; matches never cross texts.

1. Every window of ``LENGTH`` bytes is assigned to an anchor: the piece of ``PIECE`` bytes in it
   with the smallest hash. Equal windows have equal anchors, at the same place. Neighbouring
   windows with one anchor form a context; only contexts whose anchor occurs again go on.
2. Places with equal contexts are counted by anchor and hash of the context. Two of them are
   searched, however many texts share the context, and what is found holds for all of them.
3. Contexts are cut into units counted from the anchor, and a suffix array over the units finds
   the places that share all whole units of a window; the few bytes left over at its ends are
   then compared.
4. Texts that equal another one as a whole are searched in long stretches, each against itself.
5. An anchor with very many contexts is dealt to several blocks. Its windows are then also
   counted across blocks, by fingerprint, so no task holds all of them and none is missed.

A null text counts as empty, and texts shorter than a window stay as
they are. ``doc_id`` may be null or repeated; other columns are not looked at. An empty table gives
an empty result. Very long texts are hashed a stretch at a time, with nothing lost between stretches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.suffix_array import suffix_array
from riskframe.llm.tables import checkpointed, read_table, slices

LENGTH, PIECE = 200, 73
#: Pieces in a window: a power of two, so that minima of windows come from doubling.
PIECES = LENGTH - PIECE + 1
#: Bytes of a unit, whole units that any window holds, and the bytes of a window beyond them.
UNIT = 24
UNITS = (LENGTH - UNIT + 1) // UNIT
REST = LENGTH - UNIT * UNITS
#: Units that hold every window starting in the first of them.
SPAN = -(-(LENGTH + UNIT - 1) // UNIT)
#: Contexts of one anchor in a block, and contexts that one suffix array takes (a block more at most).
BLOCK = 8192
#: Bytes of a text that are hashed at a time, and windows of a copied text that are searched together.
STRETCH, PART = 1 << 20, 1 << 14

_RNG = np.random.default_rng(5)
_BYTE_VALUES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(STRETCH + LENGTH, _BASE, dtype=np.uint64))
_INVERSES = np.multiply.accumulate(np.full(STRETCH + LENGTH, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
#: Low bits of a hash that hold a place within a stretch.
_PLACE_BITS = np.uint64((1 << (STRETCH + LENGTH).bit_length()) - 1)

PLACE = "anchor long, content long, start long, windows int, lead int, text_key binary"
CONTEXT = "anchor long, block int, blocks int, content long, windows int, lead int, context binary"
FOUND = "anchor long, content long, first int, last int, print binary"
CUT = "text_key binary, kept binary, n_removed long, n_spans long"


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def anchors(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Contexts of ``text``: anchor hash, first window, number of windows, bytes before the anchor."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, STRETCH):
        part = data[at:at + STRETCH + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[:len(part)], out=sums[1:])
        least = (sums[PIECE:] - sums[:-PIECE]) * _INVERSES[:len(part) - PIECE + 1]
        least = (least ^ (least >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        # the place in the low bits decides between equal hashes, and comes out with the minimum
        lowest, step = (least & ~_PLACE_BITS) | np.arange(len(least), dtype=np.uint64), 1
        while step < PIECES:
            lowest = np.minimum(lowest[step:], lowest[:-step])
            step *= 2
        first = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        where = (lowest[first] & _PLACE_BITS).view(np.int64)
        yield least[where].view(np.int64), first + at, np.diff(first, append=len(lowest)), where - first


def find_places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of every text, with a hash in place of their bytes."""
    for batch in slices(batches):
        parts: list[tuple[np.ndarray, ...]] = []
        content: list[int] = []
        for row, text in enumerate(batch["text"]):
            data = text.as_py().encode()
            for hashes, start, windows, lead in anchors(data):
                stops = (start + windows + LENGTH - 1).tolist()
                content += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(start.tolist(), stops)]
                parts.append((hashes, start, windows, lead, np.full(len(start), row)))
                if len(content) > 50000:
                    yield _places(batch["text_key"], parts, content)
                    parts, content = [], []
        if parts:
            yield _places(batch["text_key"], parts, content)


def _places(keys: pa.Array, parts: list[tuple[np.ndarray, ...]], content: list[int]) -> pa.RecordBatch:
    hashes, start, windows, lead, row = (np.concatenate(column) for column in zip(*parts))
    return pa.record_batch({
        "anchor": hashes, "content": np.array(content, np.uint64).view(np.int64), "start": start,
        "windows": windows.astype(np.int32), "lead": lead.astype(np.int32), "text_key": keys.take(pa.array(row))})


def cut_contexts(batches: Iterable[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed contexts."""
    schema = pa.schema([("anchor", pa.int64()), ("block", pa.int32()), ("blocks", pa.int32()), ("content", pa.int64()),
                        ("windows", pa.int32()), ("lead", pa.int32()), ("context", pa.binary())])
    for batch in slices(batches, 50):
        for row in range(batch.num_rows):
            text = batch["text"][row].as_py().encode()
            places = batch["places"][row].as_py()
            for at in range(0, len(places), 5000):
                rows = []
                for place in places[at:at + 5000]:
                    context = text[place["start"]:place["start"] + place["windows"] + LENGTH - 1]
                    blocks = -(-place["n"] // block)
                    rows += [{**place, "block": xxhash.xxh32_intdigest(context) % blocks, "blocks": blocks,
                              "context": context}] * place["times"]
                yield pa.RecordBatch.from_pylist(rows, schema)


def repeated_windows(contexts: list[bytes], leads: list[int]) -> np.ndarray:
    """For every byte of the joined ``contexts``: whether a window that starts there occurs again in them."""
    flat = np.frombuffer(b"".join(contexts), np.uint8)
    again = np.zeros(len(flat), bool)
    units: list[bytes] = []
    at: list[int] = []
    base = 0
    for context, lead in zip(contexts, leads):
        for i in range(lead % UNIT, len(context) - UNIT + 1, UNIT):
            units.append(context[i:i + UNIT])
            at.append(base + i)
        units.append(b"")
        at.append(-1)
        base += len(context)

    # A unit that occurs once ends any match, as the end of a context does.
    counts = Counter(units)
    names: dict[bytes, int] = {}
    symbols, origin, run = [1], [-1], 0
    for i, unit in enumerate(units):
        if unit and counts[unit] > 1:
            run += 1
            continue
        if run >= UNITS:
            symbols += [names.setdefault(u, len(names) + 2) for u in units[i - run:i]] + [1]
            origin += at[i - run:i] + [-1]
        run = 0
    if not names:
        return again
    order = np.array(suffix_array([*symbols, 0]))
    symbol = np.array([*symbols, *[0] * SPAN])
    whole = np.logical_and.reduce([symbol[order + i] > 1 for i in range(UNITS)])
    order = order[whole]
    same = np.logical_and.reduce([symbol[order[1:] + i] == symbol[order[:-1] + i] for i in range(UNITS)])
    label = np.cumsum(np.concatenate([[True], ~same])) if len(order) else order
    shared = np.bincount(label, minlength=1)[label] > 1
    begin, label = np.array(origin)[order[shared]], label[shared]

    # Neighbours in the order that share enough units share every window that starts in the first of them.
    long = same & np.logical_and.reduce(
        [(symbol[order[1:] + i] == symbol[order[:-1] + i]) & (symbol[order[1:] + i] > 1) for i in range(UNITS, SPAN)])
    sure = np.array(origin)[np.union1d(order[1:][long], order[:-1][long])]
    again[(sure[:, None] + np.arange(UNIT)).ravel()] = True

    ends = np.cumsum([len(c) for c in contexts])
    owner = np.searchsorted(ends, begin, "right")
    starts = ends - [len(c) for c in contexts]
    # Groups whose windows are all known by now need no look at single bytes.
    known = np.concatenate([[0], np.cumsum(again)])
    low, high = np.maximum(begin - UNIT + 1, starts[owner]), np.minimum(begin, ends[owner] - LENGTH)
    unsure = np.bincount(label, known[np.maximum(high + 1, low)] - known[low] < high + 1 - low) > 0
    begin, owner, label = (x[unsure[label]] for x in (begin, owner, label))
    for before in range(UNIT):
        fits = (begin - before >= starts[owner]) & (begin - before + LENGTH <= ends[owner])
        here = begin[fits]
        rest = np.concatenate([np.arange(-before, 0), np.arange(UNIT * UNITS, LENGTH - before)])
        columns = np.ascontiguousarray(flat[here[:, None] + rest]).view(np.uint64)
        keys = np.column_stack([label[fits].astype(np.uint64), columns])
        rank = np.lexsort(keys.T)
        equal = (keys[rank[1:]] == keys[rank[:-1]]).all(axis=1)
        again[here[rank[1:][equal]] - before] = True
        again[here[rank[:-1][equal]] - before] = True
    return again


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def _search(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    again = repeated_windows([row["context"] for row in rows], [row["lead"] for row in rows])
    found, base, seen = [], 0, set()
    for row in rows:
        key, windows, context = (row["anchor"], row["content"]), row["windows"], row["context"]
        flags = again[base:base + windows]
        base += len(context)
        if key in seen:
            continue
        seen.add(key)
        found += [(*key, first, last, None) for first, last in _runs(flags)]
        if row["blocks"] > 1:
            found += [(None if flags[i] else key[0], key[1], i, i + 1, xxhash.xxh3_128_digest(context[i:i + LENGTH]))
                      for i in range(windows)]
        if len(found) > 20000:
            yield _found(found)
            found = []
    yield _found(found)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "content", "first", "last", "print"])


def search_blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of contexts that arrive sorted by anchor and block, whole blocks at a time."""
    rows: list[dict] = []
    last, held = None, 0
    for batch in slices(batches, 2000):
        for row in batch.to_pylist():
            block = row["anchor"], row["block"]
            if held >= size and block != last:
                yield from _search(rows)
                rows, held = [], 0
            rows.append(row)
            held += 1 + len(row["context"]) // (2 * LENGTH)  # a long context counts as several
            last = block
    yield from _search(rows)


def cut_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans."""
    for batch in slices(batches, 50):
        rows = []
        for row in batch.to_pylist():
            text = row["text"].encode()
            spans = sorted((s["start"], s["stop"]) for s in row["spans"])
            kept, end, removed, count = [], 0, 0, 0
            for start, stop in spans:
                if start > end or not count:
                    kept.append(text[end:start])
                    count += 1
                removed += max(0, stop - max(start, end))
                end = max(end, stop)
            rows.append((row["text_key"], b"".join([*kept, text[end:]]), removed, count))
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                              names=["text_key", "kept", "n_removed", "n_spans"])


def copied_parts(long: DataFrame) -> DataFrame:
    """Stretches of the texts that occur more than once as a whole, as places to be searched twice."""
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - LENGTH, F.lit(PART).cast("long")))
    own = F.xxhash64("text_key", "start")
    return (
        long.groupBy("text_key").agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text").cast("long")).alias("size"))
        .where("n > 1").select("text_key", "size", start.alias("start"))
        .select(own.alias("anchor"), own.alias("content"), "start",
                F.least(F.lit(PART), F.col("size") - LENGTH + 1 - F.col("start")).cast("int").alias("windows"),
                F.lit(0).alias("lead"), "text_key", F.lit(1).cast("long").alias("n"), F.lit(2).alias("times"))
    )


def repeated_spans(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Byte ranges to remove, ``text_key, start, stop``; ranges of one text may overlap."""
    long = docs.where(F.octet_length("text") >= LENGTH).select(text_key(F.col("text")).alias("text_key"), "text")
    places = checkpointed(long.mapInArrow(find_places, PLACE))
    place = F.xxhash64("text_key", "start")
    common = checkpointed(
        places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
        .where("low < high").select("anchor", "n"))
    met = checkpointed(places.join(common, "anchor").withColumn("times", F.lit(1)).unionByName(copied_parts(long)))
    # two places of each content are searched for all that have it
    chosen = met.groupBy("anchor", "content").agg(F.min(place).alias("low"), F.max(place).alias("high")).select(
        "anchor", F.explode(F.array_distinct(F.array("low", "high"))).alias("place"))
    listed = (
        met.withColumn("place", place).join(chosen, ["anchor", "place"], "left_semi").groupBy("text_key")
        .agg(F.collect_set(F.struct("anchor", "content", "n", "times", "start", "windows", "lead")).alias("places"))
    )
    contexts = (
        _distinct_texts(long).join(listed, "text_key").select("text", "places")
        .mapInArrow(partial(cut_contexts, block=block), CONTEXT)
    )
    found = checkpointed(
        contexts.repartition("anchor", "block").sortWithinPartitions("anchor", "block")
        .mapInArrow(partial(search_blocks, size=block), FOUND))
    # a block reports a window of its own once, so a list here is no longer than the number of blocks
    own = F.when(F.col("anchor").isNotNull(), F.struct("anchor", "content", "first", "last"))
    across = (
        found.where("print is not null").groupBy("print")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list(own).alias("own"))
        .where("n > 1").select(F.inline("own"))
    )
    return (
        found.where("print is null").drop("print").unionByName(across).join(met, ["anchor", "content"])
        .select("text_key", (F.col("start") + F.col("first")).alias("start"),
                (F.col("start") + F.col("last") + LENGTH - 1).alias("stop"))
    )


def _distinct_texts(long: DataFrame) -> DataFrame:
    return long.groupBy("text_key").agg(F.first("text").alias("text"))


def cut_repeats(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """The distinct texts that lose something: ``text_key, kept, n_removed, n_spans``.

    ``kept`` holds the remaining bytes; a cut may fall inside a character.
    """
    long = docs.where(F.octet_length("text") >= LENGTH).select(text_key(F.col("text")).alias("text_key"), "text")
    spans = repeated_spans(docs, block).groupBy("text_key").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return _distinct_texts(long).join(spans, "text_key").select("text_key", "text", "spans").mapInArrow(cut_spans, CUT)


def mark_repeats(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cuts = checkpointed(cut_repeats(docs, block).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.sha2(text, 256).alias("sha256"))
    nothing = F.lit(0).cast("long")
    return rows.join(cuts, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", nothing).alias("n_removed"), F.coalesce("n_spans", nothing).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere in stretches of 200 bytes, and what remains."""
    return mark_repeats(read_table(spark, data_dir, "documents"))
