"""Writers: the roster appends once, the frame table merges re-runs."""

from __future__ import annotations

import datetime as dt
import os

from rollcall.operators.frames import landed_frames
from rollcall.operators.identity import seed_names
from rollcall.sinks import frames as frame_sink

D = dt.datetime


def test_frame_table_merge(spark, scratch):
    path = os.path.join(scratch, "frames")
    schema = "msg_id bigint, ts timestamp, received_at timestamp, channel string, raw string"
    rows = [(1, D(2024, 1, 1), D(2024, 1, 1, 0, 1), "C", "x"),
            (1, D(2024, 1, 1), D(2024, 1, 1, 2), "C", "x"),
            (2, None, D(2024, 1, 2), None, None)]
    first = spark.createDataFrame(rows, schema)
    frame_sink.merge_frames(spark, landed_frames(first), path)
    frame_sink.merge_frames(spark, landed_frames(first), path)
    more = spark.createDataFrame(rows + [(3, D(2024, 1, 3), D(2024, 1, 3), "C", "y"),
                                         (1, D(2024, 1, 1), D(2024, 1, 1, 5), "C", "x")], schema)
    frame_sink.merge_frames(spark, landed_frames(more), path)
    got = {r.msg_id: (r.received_at, r.n_copies)
           for r in frame_sink.read_frame_table(spark, path).collect()}
    assert got == {1: (D(2024, 1, 1, 0, 1), 3), 2: (D(2024, 1, 2), 1), 3: (D(2024, 1, 3), 1)}


def test_frame_leaves_a_day_that_it_alone_held(spark, scratch):
    path = os.path.join(scratch, "frames")
    schema = "msg_id bigint, ts timestamp, received_at timestamp, channel string, raw string"
    write = lambda rows, **how: frame_sink.merge_frames(spark, landed_frames(spark.createDataFrame(rows, schema)), path, **how)
    write([(1, D(2024, 1, 1, 5), D(2024, 1, 1, 6), "C", "late copy")])
    write([(1, D(2024, 1, 2, 5), D(2024, 1, 1, 5, 30), "C", "first copy")], only_new=True)
    assert [(r.msg_id, r.raw, str(r.day), r.n_copies) for r in frame_sink.read_frame_table(spark, path).collect()] == [
        (1, "first copy", "2024-01-02", 2)]


def test_frame_table_merge_moves_a_frame_between_days(spark, scratch):
    path = os.path.join(scratch, "frames")
    schema = "msg_id bigint, ts timestamp, received_at timestamp, channel string, raw string"
    first = [(1, D(2024, 1, 1, 5), D(2024, 1, 1, 6), "C", "late copy"),
             (4, D(2024, 1, 1, 7), D(2024, 1, 1, 7), "C", "other")]
    frame_sink.merge_frames(spark, landed_frames(spark.createDataFrame(first, schema)), path)
    # A made-up earlier arrival of frame 1 whose timestamp falls on another day.
    earlier = [(1, D(2024, 1, 2, 5), D(2024, 1, 1, 5, 30), "C", "first copy")]
    frame_sink.merge_frames(spark, landed_frames(spark.createDataFrame(first + earlier, schema)),
                            path)
    got = sorted((r.msg_id, r.raw, str(r.day)) for r in
                 frame_sink.read_frame_table(spark, path).collect())
    assert got == [(1, "first copy", "2024-01-02"), (4, "other", "2024-01-01")]
