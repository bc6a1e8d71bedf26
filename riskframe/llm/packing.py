"""Packing documents into fixed windows of tokens, with the mixture held in every window.

Documents wait in one queue per source. Deficit round-robin serves the queues: each
round adds a source's share of a window to its deficit, and the source sends tokens as
its deficit allows, cutting documents freely. What a source got too little or too
much of is carried to the next window. Buckets of documents are packed in parallel;
each starts with the deficits that the buckets before it leave behind, which follow
from token counts alone.

A document is its token ids and an end id; a null text is just the end id. The tokenizer decides
on everything else, special tokens written out in a text included. Windows are full except the
last of each bucket, one in about two thousand. Very long texts are encoded whole and cut like
others. Repeated rows and ids are packed as often as they occur, other columns are not looked at,
and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import checkpointed, read_table, slices

WINDOW = 2048
#: A source sends at least so many tokens at once, unless its document or the window ends.
LEAST_PIECE = 256
#: Tokens packed by one task; bounds its memory.
BUCKET_TOKENS = 1 << 22
#: Words whose ids a Python worker remembers.
REMEMBERED = 600_000
#: A word of Latin letters and the marks that follow it. Without İ, whose small form ends in an accent that would belong to the marks.
MARKED = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſ]+)(?P<marks>[.,;:!?]*)$"
#: Texts encoded together, unless their bytes fill a slice sooner.
SLICE_ROWS, SLICE_BYTES = 5000, 8 << 20


@functools.lru_cache(maxsize=2)
def _encoder(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return tokenizer, np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"), {}, _ignores(tokenizer)


def _ignores(tokenizer) -> tuple[bool, bool]:
    """Whether marks after a word are split from it, and whether capital letters count as small ones."""
    before, normal = tokenizer.pre_tokenizer, tokenizer.normalizer
    apart = before is not None and all(len(before.pre_tokenize_str(f"{letter}{mark}")) == 2 for letter in "aé" for mark in ".,;:!?")
    return apart, normal is not None and normal.normalize_str("AZ") == "az"


def _stems(words: pa.Array, apart: bool, caseless: bool) -> tuple[pa.Array, pa.Array]:
    """What to encode of each word, and the marks to encode after it; words with other signs stay as they are."""
    if not apart:
        return words, pa.array([""] * len(words))
    found = pc.extract_regex(words, MARKED)
    letters, marks = pc.struct_field(found, "letters"), pc.struct_field(found, "marks")
    return pc.coalesce(pc.ascii_lower(letters) if caseless else letters, words), pc.fill_null(marks, "")


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[pa.Array, np.ndarray]:
    """Token ids of each text and ``end_id`` as packed integers, and their number.

    For tokenizers that drop white space, so that words have the same ids in any context: each
    distinct word is encoded once, without the marks after it where the tokenizer splits them off, and most
    are remembered; texts are then put together by number.
    """
    tokenizer, kind, known, ignored = _encoder(path)
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    stems, marks = (x.dictionary_encode() for x in _stems(words.dictionary, *ignored))
    names = stems.dictionary.to_pylist() + marks.dictionary.to_pylist()
    own = [*map(known.get, names)]
    new = [i for i, ids in enumerate(own) if ids is None]
    for i, e in zip(new, tokenizer.encode_batch_fast([names[i] for i in new], add_special_tokens=False), strict=True):
        own[i] = np.array(e.ids, kind).tobytes()
    if len(known) < REMEMBERED:
        known |= {names[i]: own[i] for i in new if len(names[i]) <= 64}
    own.append(np.array([end_id], kind).tobytes())

    flat, sizes = np.frombuffer(b"".join(own), kind), np.array([*map(len, own)]) // kind.itemsize
    ends = 2 * np.cumsum(split.value_lengths().to_numpy())
    parts = np.stack([stems.indices.to_numpy(), marks.indices.to_numpy() + len(stems.dictionary)], axis=1)
    order = np.insert(parts[words.indices.to_numpy()].ravel(), ends, len(names))  # an end after the words of each text
    lengths = sizes[order]
    place = np.arange(lengths.sum()) + np.repeat((np.cumsum(sizes) - sizes)[order] - (np.cumsum(lengths) - lengths), lengths)
    stops = np.cumsum(lengths)[ends + np.arange(len(ends))]
    offsets = np.concatenate([[0], stops * kind.itemsize]).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(flat[place])])
    return packed, np.diff(stops, prepend=0)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """``doc_id, queue, ids, n``: packed ids and their number; ``queue`` tells sources apart, null included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_ROWS, SLICE_BYTES):
            ids, counts = encode(part["text"], tokenizer_path, end_id)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["queue"], ids, pa.array(counts, pa.int64())],
                                             ["doc_id", "queue", "ids", "n"])

    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), queue.alias("queue"), "text").mapInArrow(
        run, "doc_id long, queue string, ids binary, n long")


def deficit_round_robin(queues: list[list[int]], shares: list[float], deficits: list[float], window: int = WINDOW,
                        least: int = LEAST_PIECE) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Pieces ``(queue, document, start, length, window, offset)`` of documents given by their lengths."""
    at, start, deficits = [0] * len(queues), [0] * len(queues), list(deficits)
    current, used = 0, 0
    waiting = [q for q, lengths in enumerate(queues) if lengths]
    while waiting:
        total = sum(shares[q] for q in waiting)
        for q in waiting:
            deficits[q] += window * shares[q] / total
            while at[q] < len(queues[q]):
                rest = queues[q][at[q]] - start[q]
                if deficits[q] < min(least, rest):
                    break
                sent = min(rest, int(deficits[q]), window - used)
                yield q, at[q], start[q], sent, current, used
                deficits[q] -= sent
                used += sent
                start[q] += sent
                if start[q] == queues[q][at[q]]:
                    at[q], start[q] = at[q] + 1, 0
                if used == window:
                    current, used = current + 1, 0
        waiting = [q for q in waiting if at[q] < len(queues[q])]


def _plan(tokens: DataFrame) -> DataFrame:
    """``bucket, queue, share, carried, first_window`` from the token counts of buckets and queues."""
    counts = tokens.groupBy("bucket", "queue").agg(F.sum("n").alias("n"))
    earlier = lambda *by: Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # a row per bucket, millions of tokens each: small enough for one task
    buckets = counts.groupBy("bucket").agg(F.sum("n").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(earlier()), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum(F.ceil(F.col("n") / WINDOW)).over(earlier()), F.lit(0)).alias("first_window"),
        F.sum("n").over(Window.partitionBy()).alias("all_tokens"))
    return (
        counts.withColumn("before", F.coalesce(F.sum("n").over(earlier("queue")), F.lit(0)))
        .withColumn("queue_tokens", F.sum("n").over(Window.partitionBy("queue")))
        .join(buckets, "bucket")
        .withColumn("share", F.col("queue_tokens") / F.col("all_tokens"))
        .select("bucket", "queue", "share", (F.col("share") * F.col("tokens_before") - F.col("before")).alias("carried"),
                "first_window")
    )


PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def _pack_bucket(rows: pa.Table) -> pa.Table:
    """Pack the documents of a bucket; the rows without ids are its plan."""
    plan, docs = rows.filter(rows["ids"].is_null()), rows.filter(rows["ids"].is_valid())
    columns: list[list] = [[] for _ in range(6)]
    if docs.num_rows:
        places = {q: i for i, q in enumerate(plan["queue"].to_pylist())}
        first_window = plan["first_window"][0].as_py()
        ids, lengths, doc_ids = docs["ids"], docs["n"].to_pylist(), docs["doc_id"].to_pylist()
        queues: list[list[int]] = [[] for _ in places]
        for row, q in enumerate(docs["queue"].to_pylist()):
            queues[places[q]].append(row)
        kind = np.dtype("<u2" if len(ids[0].as_py()) == 2 * lengths[0] else "<u4")
        held: dict[int, tuple[int, np.ndarray]] = {}
        for q, k, start, n, window, offset in deficit_round_robin(
                [[lengths[row] for row in rows] for rows in queues], plan["share"].to_pylist(), plan["carried"].to_pylist()):
            row = queues[q][k]
            if held.get(q, (None,))[0] != row:
                held[q] = row, np.frombuffer(ids[row].as_py(), kind).astype("<u4")
            piece = held[q][1][start:start + n].tobytes()
            for column, value in zip(columns, (doc_ids[row], start, piece, lengths[row], first_window + window, offset), strict=True):
                column.append(value)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Pieces of documents in windows: ``doc_id, start, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers, ``start`` its
    place in the document and ``offset`` its place in the window ``sequence_id``.
    """
    tokens = checkpointed(tokenised(docs, tokenizer_path, end_id))
    total = tokens.agg(F.sum("n")).first()[0] or 0
    buckets = -(-total // BUCKET_TOKENS) or 1
    tokens = tokens.withColumn("bucket", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(buckets)))
    return tokens.unionByName(_plan(tokens), allowMissingColumns=True).groupBy("bucket").applyInArrow(_pack_bucket, PIECES)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
