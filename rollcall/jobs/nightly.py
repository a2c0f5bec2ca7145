"""The nightly report over stored history, one run per day of arrival."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.time import utc_date
from rollcall.jobs.runtime import job
from rollcall.operators.identity import current_aliases, seed_names
from rollcall.plans.nightly import Ledger, land, publish, standing, take_in
from rollcall.session import run_dir
from rollcall.sources import tables


def _runs(ledger: Ledger) -> tuple[dt.date | None, dt.date | None]:
    """The dates of the latest run and of the one before."""
    runs = [r.run for r in ledger.read("active").select("run").distinct().orderBy(F.desc("run")).limit(2).collect()]
    return (*runs, None, None)[:2]


@job
def nightly_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every night up to the last arrival that the ledger at ``out`` has not seen yet.

    Returns every absence ever reported, with the dates on which it was listed and
    withdrawn.  Called once a night on a lasting folder this is one run; a new
    folder (the default) catches up on the whole history, one run per date, and
    writes the report texts after the last one.  The latest run is always repeated,
    as it may have broken off or seen a part of its day only.
    """
    inputs = tables.read_inputs(spark, root)
    ledger = Ledger(spark, out or run_dir(spark, "nightly_report"))
    day = utc_date("received_at")
    first, last = inputs.frames.agg(F.min(day), F.max(day)).first()
    latest, before = _runs(ledger)
    first = latest or first
    aliases, seed = current_aliases(inputs.alias_lines).checkpoint(), seed_names(inputs.roster_lines).checkpoint()
    if last and first <= last:
        land(ledger, inputs.frames, aliases, first, last)
        for i in range((last - first).days + 1):
            run = first + dt.timedelta(days=i)
            take_in(ledger, seed, before, run)
            before = run
    publish(ledger, seed)
    return standing(ledger.read("changes"))
