"""The alias and roster files as people write them, and the report that reads them."""

from __future__ import annotations

import datetime as dt
import os
import re

from rollcall.jobs.batch import report_from_text_files
from rollcall.operators.identity import current_aliases
from rollcall.sources.text_files import read_alias_file

D = dt.datetime


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_lines_end_at_lf_cr_lf_and_a_lone_cr(spark, scratch):
    text = "a -> b\r\n\n# note\rc->d\x0b\x85 e\r\r\nlast -> é"
    lines = read_alias_file(spark, _write(scratch, "Mappings", text))
    got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    assert got == list(enumerate(re.split("\r\n|\n|\r", text), 1))


def test_lines_keep_their_order_across_splits(spark, scratch):
    text = "".join(f"who -> name {i}\n" + "\n" * (i % 7) for i in range(4000))
    path = _write(scratch, "Mappings", text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = read_alias_file(spark, path)
        assert lines.select("line_no").distinct().count() == text.count("\n")
        assert [r.line for r in lines.orderBy("line_no").collect()] == text.split("\n")[:-1]
        assert [tuple(r) for r in current_aliases(lines).collect()] == [("who", "name 3999")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
