"""Source-side jobs without a fixed SQL statement, checked against plain Python."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from rollcall.jobs.batch import commit_gate_handler
from rollcall.sources.messages import filter_map, inferred_fields, message_scan


def test_inferred_fields_count_documents_per_field(spark):
    # Made-up texts: objects with overlapping fields, some alike but for case, and one cut-off document.
    docs = [{"a": 1, "b": "x"}, {"a": 2, "c": [1, 2]}, {"b": None, "d": {"e": True}}, {"text": "x", "Text": 1, "b`c": 2}]
    raw = [json.dumps(d) for d in docs] + ['{"a": 3, "b": "y"']
    texts = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = {r.field: (r.data_type, r.n_messages) for r in inferred_fields(texts).collect()}
    assert got == {"a": ("BIGINT", 2), "b": ("STRING", 1), "c": ("ARRAY<BIGINT>", 1), "d": ("OBJECT<e: BOOLEAN>", 1),
                   "text": ("STRING", 1), "Text": ("BIGINT", 1), "b`c": ("BIGINT", 1)}


def test_message_scan_and_filter_map(spark):
    # Made-up frames: a gated text, an ungated one, a null text and an exact copy.
    rows = [(1, None, "github new commit attachments"), (2, None, "hello"), (3, None, None),
            (1, None, "github new commit attachments")]
    frames = spark.createDataFrame(rows, "msg_id bigint, ts timestamp, raw string")
    scanned = message_scan(frames)
    assert scanned.count() == 3
    kept = filter_map(scanned, commit_gate_handler)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, rows[0][2]), (1, rows[0][2])]
    upper = filter_map(scanned, lambda raw: F.when(raw.startswith("h"), F.upper(raw)))
    assert [tuple(r) for r in upper.collect()] == [(2, "HELLO")]
