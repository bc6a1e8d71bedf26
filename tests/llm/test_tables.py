"""Helpers that hand rows to and from Python."""

from __future__ import annotations

import pyarrow as pa

from riskframe.llm.tables import local_table, slices


def test_slices_keep_every_row_in_order_within_their_bounds():
    texts = ["a", None, "", "b" * 5000, *["c" * 400] * 9, "d" * 3000, "e"]
    batches = [pa.record_batch({"text": pa.array(part, pa.string())}) for part in (texts, [], texts[::-1])]
    parts = list(slices(batches, rows=4, size=1000))
    assert [t for p in parts for t in p["text"].to_pylist()] == texts + texts[::-1]
    assert all(p.num_rows == 1 or (p.num_rows <= 4 and p.nbytes <= 1000) for p in parts)


def test_local_table_with_nulls_and_without_rows(spark):
    schema = "name string, n int, size long"
    rows = [("a", 1, 2), (None, 3, 1 << 40)]
    table = local_table(spark, schema, rows)
    assert [tuple(r) for r in table.collect()] == rows
    assert table.dtypes == local_table(spark, schema, []).dtypes == [("name", "string"), ("n", "int"), ("size", "bigint")]
    assert local_table(spark, schema, []).count() == 0
