"""Decoding of notification payloads: texts, malformed flag and reason."""

from __future__ import annotations

import contextlib
import io

import pytest

from rollcall.operators.extract import decoded_rows

GATE = '"text": "1 new commit", "username": "github"'

CASES = [
    ('{%s, "attachments":[{"text":"a"},{"text":"b"}]}', ["a", "b"], None),
    ('{%s, "attachments":[]}', [], None),
    ('{%s, "attachments":[{"text":"a"},{"x":1}]}', ["a", None], None),
    ('{%s, "attachments":[{"text":5},"s",{"text":null},{"text":{"q":1}}]}',
     [None, None, None, None], None),
    ('{%s, "message":{"attachments":[{"text":"a"}]}}', None, None),
    ('{%s, "attachments":null}', None, None),
    ('{%s, "attachments":{"text":"a"}}', None, "attachments_not_array"),
    ('{%s, "attachments":"x"}', None, "attachments_not_array"),
    ('{%s, "attachments":[{"text":"a"}', None, "syntax"),
    ('[{%s, "attachments":[{"text":"a"}]}]', None, "not_object"),
    ('{%s, "attachments":[{"text":"a"}]} trailing', None, "syntax"),
    ('{%s, "attachments":[{"text":"a"}]}{"attachments":[]}', None, "syntax"),
    ('{%s, "attachments":[{"text":"a"}]} junk }', None, "syntax"),
    ('{%s, "attachments":[{"text":"a"}]}, {"x":1}', None, "syntax"),
    ('{%s, "attachments":[{"text":"a"}]}] [{}', None, "syntax"),
    ('{%s, "x":1, "x":2, "attachments":[{"text":"a"}]}', ["a"], None),
    ('  {%s, "attachments":[{"text":"a\\r\\nb"}]}\n', ["a\r\nb"], None),
]


@pytest.mark.parametrize("template,texts,reason", CASES)
def test_decode(spark, template, texts, reason):
    raw = template % GATE
    frames = spark.createDataFrame([(1, raw)], "msg_id bigint, raw string")
    row = decoded_rows(frames).first()
    assert row.gated
    assert row.reason == reason
    assert row.malformed == (reason is not None)
    assert row.texts == texts


def test_ungated_rows_are_not_decoded(spark):
    frames = spark.createDataFrame([(1, '{"attachments": []}'), (2, None)],
                                   "msg_id bigint, raw string")
    rows = decoded_rows(frames).orderBy("msg_id").collect()
    assert [(r.gated, r.malformed, r.texts) for r in rows] == [(False, None, None),
                                                                (False, None, None)]


def _plan(spark) -> str:
    frames = spark.createDataFrame([(1, "x")], "msg_id bigint, raw string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        decoded_rows(frames).explain("simple")
    return out.getvalue()


def test_decoding_parses_once(spark):
    assert _plan(spark).count("parseJson") == 1


def test_only_attachments_are_taken_out_of_a_payload(spark):
    """Neither the whole payload nor a second copy of its attachments becomes a value of its own."""
    plan = _plan(spark)
    assert "$, ArrayType(VariantType" not in plan
    assert "$[0].attachments, VariantType, true, Some(UTC)) AS" not in plan


