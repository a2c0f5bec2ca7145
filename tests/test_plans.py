"""Plan checks: the hot path stays in the JVM, scans read only what they need,
and the feed is scanned once per report."""

from __future__ import annotations

import contextlib
import io
import os

from rollcall.jobs import batch
from rollcall.operators.extract import attachment_authors
from rollcall.sources.tables import read_chat_frames


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_extraction_has_no_python_and_prunes_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(attachment_authors(read_chat_frames(spark, root)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema")]
    assert read_schema and all("channel" not in l for l in read_schema)
    # Frames are grouped by msg_id once; no other shuffle precedes the explode.
    assert _plan(attachment_authors(read_chat_frames(spark, root)), "simple").count("Exchange") == 1


def test_report_scans_the_feed_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = batch.daily_non_committers(spark, root)
    plan = _plan(df, "simple")
    # The activity table is materialized; the report itself reads no frames.
    assert "chat_frames" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_cartesian_products(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for job in (batch.daily_non_committers, batch.absence_streaks, batch.daily_report_with_silent,
                batch.window_classification, batch.alias_snapshot_changes):
        plan = _plan(job(spark, root), "simple")
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job


def test_frame_pick_pre_aggregates_before_its_shuffle(spark, data_dir):
    """Copies of a frame are folded map-side, so a hot msg_id never meets in one task."""
    root = os.path.join(data_dir, "sf0.001")
    frames = read_chat_frames(spark, root)
    plan = _plan(attachment_authors(frames), "simple")
    lines = plan.splitlines()
    exchange = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(msg_id" in l)
    assert any("partial_min_by" in l for l in lines[exchange + 1:])


def test_arrival_times_are_shuffled_once_per_frame(spark, data_dir):
    """They decide which row came first and are not carried along a second time."""
    plan = _plan(attachment_authors(read_chat_frames(spark, os.path.join(data_dir, "sf0.001"))), "simple")
    assert "received_at" not in plan.split("partial_min_by(")[1].split("struct(_at")[0]
