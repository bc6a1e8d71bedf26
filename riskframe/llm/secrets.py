"""Secret scan with one combined automaton.

All rules are compiled into one minimal deterministic automaton that reads each text's
bytes once. Where it reports the end of a match, two small automata of that rule find
where the match begins and how far it goes; text without secrets costs only the
one pass. Matches of a rule are leftmost, longest and do not overlap; one that is too
short to be a secret is passed over, and what it covers is not searched again for that rule.

A null text counts as empty and has no matches. Positions are counted in characters.
Repeated rows and ids are kept, other columns are not looked at, texts are read whole
however long, and an empty table gives an empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.automaton import longest, match_automaton, search_automaton
from riskframe.llm.tables import read_table, slices


class Rule(NamedTuple):
    kind: str
    #: What is searched for; a match must be extendable only by repeating its last class.
    pattern: str
    #: What a match must be in full to count.
    secret: str


def any_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_ASSIGNED = (f"({'|'.join(map(any_case, ('password', 'passwd', 'secret', 'token')))}|{any_case('api')}_?{any_case('key')})"
             "[\"']? *[:=] *[\"']?[A-Za-z0-9+/_.=-]")
RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}"),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}", "[0-9a-f]{24,}"),
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{30,}"),
)
BASE = ("assign", "access", "hex")


@functools.lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]):
    own = [(match_automaton(r.pattern, backwards=True), match_automaton(r.pattern), match_automaton(r.secret)) for r in rules]
    return search_automaton([r.pattern for r in rules]), own


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by start, then in the order of the rules; ends are exclusive."""
    row, own = _compiled(rules)
    data = (text or "").encode()
    searched, found = [0] * len(rules), []
    for at, byte in enumerate(data):
        row = row[byte]
        if row[256]:
            for i in row[256]:
                if at < searched[i]:
                    continue
                back, ahead, secret = own[i]
                start = longest(back, data, at, searched[i] - 1, -1)
                if start is None:
                    continue
                start += 1
                end = searched[i] = longest(ahead, data, start, len(data))
                if longest(secret, data, start, end) == end:
                    found.append((start, i, end))
    chars, last = {0: 0}, 0
    for place in sorted({place for start, _, end in found for place in (start, end)}):
        chars[place] = chars[last] + len(data[last:place].decode())
        last = place
    return [(rules[i].kind, chars[start], chars[end]) for start, i, end in sorted(found)]


def scan_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for every row of ``docs``."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t, rules)]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per base rule, a digest of the base spans, and all spans."""
    found = scan_documents(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(joined(of(*BASE)), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
