"""Batch jobs over stored history."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import keyword_gate, line_authors_all
from rollcall.functions.time import DAY, MONDAY_OFFSET, WEEK, utc_instant, window_range, window_start
from rollcall.operators import activity as act
from rollcall.operators import attendance
from rollcall.operators import evidence, extract, forecast, frames, history, identity, persons, quality
from rollcall.operators import approx as apx
from rollcall.plans import report as rep
from rollcall.jobs.runtime import job
from rollcall.session import run_dir
from rollcall.sinks import alias_log
from rollcall.sinks import frames as frame_sink
from rollcall.sinks import report as report_sink
from rollcall.sinks import roster as roster_sink
from rollcall.sources import messages, tables
from rollcall.sources.text_files import read_alias_file, read_roster_file


# ---------------------------------------------------------------- sources

@job
def message_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with a text, read with the fixed schema."""
    return messages.message_scan(tables.read_chat_frames(spark, root))


def commit_gate_handler(raw):
    """The monitor's own handler: keep a text when it passes the keyword gate."""
    return F.when(keyword_gate(raw), raw)


@job
def message_filter_map(spark: SparkSession, root: str) -> DataFrame:
    """Rows for which the commit-gate handler returns a value: ``msg_id, value``."""
    scanned = messages.message_scan(tables.read_chat_frames(spark, root))
    return messages.filter_map(scanned, commit_gate_handler)


@job
def json_inferred_scan(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of the commit notifications, with the types their values have."""
    return messages.inferred_fields(frames.commit_messages(tables.read_chat_frames(spark, root)))


@job
def roster_scan(spark: SparkSession, root: str) -> DataFrame:
    return identity.seed_names(tables.read_roster_lines(spark, root))


@job
def alias_scan(spark: SparkSession, root: str) -> DataFrame:
    current = identity.current_copy(tables.read_alias_lines(spark, root))
    return identity.alias_scan(current).select("line_no", "alias", "canonical", "valid")


# ---------------------------------------------------------------- extraction

@job
def commit_messages(spark: SparkSession, root: str) -> DataFrame:
    return frames.commit_messages(tables.read_chat_frames(spark, root))


@job
def json_decode(spark: SparkSession, root: str) -> DataFrame:
    return extract.json_decode(tables.read_chat_frames(spark, root))


@job
def attachment_authors(spark: SparkSession, root: str) -> DataFrame:
    return extract.attachment_authors(tables.read_chat_frames(spark, root))


@job
def malformed_commit_frames(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the frames that could not be decoded and read the table back."""
    bad = extract.malformed_frames(tables.read_chat_frames(spark, root))
    path = os.path.join(run_dir(spark, "quarantine"), "malformed_frames")
    frame_sink.append_table(bad, path)
    return spark.read.schema("msg_id BIGINT, ts TIMESTAMP, reason STRING, raw STRING").parquet(path)


@job
def extraction_drop_counts(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.functions.time import utc_date
    per_frame = extract.line_kind_counts(tables.read_chat_frames(spark, root))
    per_day = (per_frame.where(F.col("ts").isNotNull()).groupBy(utc_date("ts").alias("day"))
               .agg(*[F.sum(c).cast("bigint").alias(c)
                      for c in ("n_lines", "n_merge", "n_no_hyphen", "n_empty_author")]))
    attributed = (F.col("n_lines") - F.col("n_merge") - F.col("n_no_hyphen")
                  - F.col("n_empty_author"))
    return per_day.where(F.col("n_lines") > 0).withColumn("n_attributed", attributed)


# ---------------------------------------------------------------- aliases

def _aliases(spark: SparkSession, root: str) -> DataFrame:
    return identity.current_aliases(tables.read_alias_lines(spark, root))


@job
def alias_last_wins(spark: SparkSession, root: str) -> DataFrame:
    return _aliases(spark, root)


@job
def alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    authors = (attachment_authors(spark, root).where(F.col("author").isNotNull())
               .select("author").distinct())
    return identity.resolve(authors, _aliases(spark, root)).select("author", "name")


@job
def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    current = identity.current_copy(tables.read_alias_lines(spark, root))
    return identity.alias_conflicts(identity.alias_scan(current))


@job
def alias_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return identity.snapshot_changes(tables.read_alias_lines(spark, root))


@job
def alias_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The alias file's history as intervals, kept as a log of changes at ``out``.

    Copies that the log does not hold yet are taken in one after the other, each
    compared with the log alone.
    """
    lines = tables.read_alias_lines(spark, root)
    log = alias_log.AliasLog(spark, os.path.join(out or run_dir(spark, "alias_history"), "alias_changes"))
    for taken_at in log.missing(lines):
        log.take_in(lines, taken_at)
    return identity.intervals_of(log.changes())


@job
def alias_chains(spark: SparkSession, root: str) -> DataFrame:
    return identity.alias_chains(_aliases(spark, root))


@job
def unused_aliases(spark: SparkSession, root: str) -> DataFrame:
    authors = attachment_authors(spark, root).where(F.col("author").isNotNull())
    return _aliases(spark, root).join(
        authors.select(F.col("author").alias("alias")).distinct(), "alias", "left_anti")


@job
def name_spellings(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.functions.time import utc_date
    s = attachment_authors(spark, root).where(
        F.col("author").isNotNull() & F.col("ts").isNotNull())
    per_author = s.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_sightings"),
        F.countDistinct(utc_date("ts")).alias("n_windows"))
    resolved = identity.resolve(per_author, _aliases(spark, root))
    return resolved.where(F.col("name").isNotNull()).select(
        "name", "author", F.col("n_sightings").cast("bigint"), F.col("n_windows").cast("bigint"))


@job
def roster_line_issues(spark: SparkSession, root: str) -> DataFrame:
    return identity.roster_line_issues(tables.read_roster_lines(spark, root))


@job
def roster_alias_shadows(spark: SparkSession, root: str) -> DataFrame:
    seed = roster_scan(spark, root)
    aliases = _aliases(spark, root)
    return (seed.join(aliases, seed["name"] == aliases["alias"])
            .where(F.col("canonical") != F.col("name")).select(seed["name"], "canonical"))


# ---------------------------------------------------------------- activity

def _activity(spark: SparkSession, root: str, **kw) -> rep.Activity:
    return rep.build_activity(tables.read_inputs(spark, root), **kw)


@job
def daily_committers(spark: SparkSession, root: str) -> DataFrame:
    return act.daily_committers(_activity(spark, root).names)


@job
def cumulative_roster(spark: SparkSession, root: str) -> DataFrame:
    return act.cumulative_roster(_activity(spark, root).folks)


@job
def new_committers(spark: SparkSession, root: str) -> DataFrame:
    return act.newcomers(_activity(spark, root).folks)


@job
def daily_non_committers(spark: SparkSession, root: str) -> DataFrame:
    return rep.absences(_activity(spark, root))


@job
def roster_as_of(spark: SparkSession, root: str, as_of: str = "2024-04-01") -> DataFrame:
    roster = act.cumulative_roster(_activity(spark, root).folks)
    cut = utc_instant(as_of)
    return roster.where(F.col("first_window").isNull() | (F.col("first_window") < cut))


@job
def stale_roster_names(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    return a.folks.where(F.col("seeded") & (F.size("active") == 0)).select("name")


@job
def daily_activity_counts(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    return act.activity_counts(a.names, a.folks, a.seed, a.windows)


@job
def window_classification(spark: SparkSession, root: str) -> DataFrame:
    from rollcall.functions.time import window_start
    rows = tables.read_chat_frames(spark, root)
    d = extract.decoded_rows(rows)
    first = extract.first_commit_arrivals(d, [extract.attachment_author_entries(F.col("texts")).alias("s")])
    first = first.where(F.col("ts").isNotNull()).select(
        window_start("ts").alias("window_start"),
        F.size(F.array_distinct(F.transform(F.coalesce("s", F.array()), lambda x: x["att_pos"])))
        .alias("n_att"))
    per_day = first.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_frames"), F.sum("n_att").alias("n_attachments"))
    bounds = per_day.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    days = bounds.select(F.explode(window_range("lo", "hi", DAY)).alias("window_start"))
    a = _activity(spark, root)
    named = act.daily_committers(a.names).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_names"))
    out = days.join(per_day, "window_start", "left").join(named, "window_start", "left")
    n_att = F.coalesce(F.col("n_attachments"), F.lit(0))
    status = (F.when(n_att == 0, "silent")
              .when(F.coalesce(F.col("n_names"), F.lit(0)) == 0, "no_authors")
              .otherwise("normal"))
    return out.select("window_start", status.alias("status"),
                      F.coalesce("n_frames", F.lit(0)).cast("bigint").alias("n_frames"),
                      n_att.cast("bigint").alias("n_attachments"))


@job
def name_variant_groups(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    names = a.folks.where(F.size("active") > 0).select(
        identity.fold_name("name").alias("fold_key"), "name",
        F.size("active").cast("bigint").alias("active_windows"))
    shared = names.groupBy("fold_key").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2")
    return names.join(shared, "fold_key", "left_semi")


@job
def author_line_counts(spark: SparkSession, root: str) -> DataFrame:
    per_frame = extract.line_author_counts(tables.read_chat_frames(spark, root))
    resolved = identity.resolve(per_frame, _aliases(spark, root))
    per_frame_name = (resolved.where(F.col("name").isNotNull())
                      .groupBy("name", "msg_id").agg(F.sum("n").alias("n")))
    return per_frame_name.groupBy("name").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.count(F.lit(1)).cast("bigint").alias("n_frames"))


# ---------------------------------------------------------------- histories

@job
def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    return history.absence_streaks(a.folks, a.windows)


@job
def gone_quiet(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    a = _activity(spark, root)
    return history.gone_quiet(a.folks, a.windows, n)


@job
def returning_committers(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    a = _activity(spark, root)
    return history.returning(a.folks, a.windows, n)


@job
def person_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    return history.activity_summary(a.folks, a.windows)


@job
def absentee_last_seen(spark: SparkSession, root: str) -> DataFrame:
    a = _activity(spark, root)
    return history.last_seen(a.folks, a.windows)


# ---------------------------------------------------------------- reports

@job
def daily_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The daily report; also writes its texts and appends newcomers to the roster.

    ``out`` is the folder that keeps reports and roster from run to run; by
    default each run writes a folder of its own.
    """
    return publish(spark, _activity(spark, root), out or run_dir(spark, "daily_report"))


def publish(spark: SparkSession, a: rep.Activity, out: str, start: str | None = None,
            end: str | None = None) -> DataFrame:
    """Write report texts (optionally for windows in ``[start, end)`` only), append
    newcomers of those windows to the roster table under ``out``, and return the
    report rows.  The per-person table is materialized once; every output
    reads it.
    """
    folks = a.folks.checkpoint(eager=True)
    a = rep.Activity(a.names, a.seed, folks, a.windows, a.duration, a.offset)
    absent = rep.absences(a)
    windows = act.window_rows(a.names, a.windows)
    new = act.newcomers(folks)
    if start is not None:
        lo, hi = utc_instant(start), utc_instant(end)
        in_range = (F.col("window_start") >= lo) & (F.col("window_start") < hi)
        absent, windows = absent.where(in_range), windows.where(in_range)
        new = new.where((F.col("first_window") >= lo) & (F.col("first_window") < hi))
    report = rep.render(a, absent, windows)
    report_sink.write_reports(report_sink.report_lines(absent, windows, a.duration),
                              os.path.join(out, "reports"))
    roster_path = os.path.join(out, "roster")
    roster_sink.ensure_roster(spark, a.seed, roster_path)
    roster_sink.append_roster(spark, new, roster_path)
    roster_sink.write_roster_text(spark, roster_path, os.path.join(out, "roster_text"))
    return report


@job
def report_from_text_files(spark: SparkSession, root: str, alias_file: str, roster_file: str,
                           out: str | None = None) -> DataFrame:
    """The daily report steered by an alias file and a roster file: ``window_start, name``.

    Only the frames come from ``root``.  Invalid alias lines are skipped, and without
    a roster file the roster starts empty.  Texts and roster are written as by
    :func:`daily_report`.
    """
    a = rep.build_activity(tables.Inputs(tables.read_chat_frames(spark, root), read_alias_file(spark, alias_file),
                                         read_roster_file(spark, roster_file)))
    publish(spark, a, out or run_dir(spark, "report_from_text_files"))
    return rep.absences(a)


@job
def report_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the report texts, one output per label, and read them back."""
    a = _activity(spark, root)
    out = run_dir(spark, "report_sink")
    path = os.path.join(out, "reports")
    lines = report_sink.report_lines(rep.absences(a), act.window_rows(a.names, a.windows))
    report_sink.write_reports(lines, path)
    return report_sink.read_reports(spark, path)


@job
def roster_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Seed the roster table, append the newcomers, write the text form, read the table back."""
    a = _activity(spark, root)
    path = os.path.join(run_dir(spark, "roster_sink"), "roster")
    roster_sink.ensure_roster(spark, a.seed, path)
    new = act.newcomers(a.folks)
    roster_sink.append_roster(spark, new, path)
    roster_sink.write_roster_text(spark, path, path + "_text")
    return spark.read.schema(roster_sink.ROSTER_SCHEMA).parquet(path)


@job
def report_backfill_range(spark: SparkSession, root: str, start: str = "2024-04-01",
                          end: str = "2024-04-15", out: str | None = None) -> DataFrame:
    """The reports of the days from ``start`` up to ``end``, written again below ``out``.

    Other days' reports in that folder stay as they are.
    """
    return publish(spark, _activity(spark, root), out or run_dir(spark, "backfill"), start, end)


@job
def daily_report_with_silent(spark: SparkSession, root: str) -> DataFrame:
    return rep.report_with_silent(_activity(spark, root))


@job
def arrival_time_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_report(_activity(spark, root, time_col="received_at"))


@job
def report_with_alias_history(spark: SparkSession, root: str) -> DataFrame:
    return rep.daily_report(_activity(spark, root, alias_history=True))


@job
def report_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    inputs = tables.read_inputs(spark, root)
    event = rep.absences(rep.build_activity(inputs), listed=True)
    arrival = rep.absences(rep.build_activity(inputs, time_col="received_at"), listed=True)
    return rep.reconciliation(event, arrival)


@job
def weekly_absence_report(spark: SparkSession, root: str) -> DataFrame:
    return rep.absences(_activity(spark, root, duration=WEEK, offset=MONDAY_OFFSET))


# ---------------------------------------------------------------- feed quality

@job
def frame_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the frames into the partitioned frame table and read it back."""
    rows = tables.read_chat_frames(spark, root)
    path = os.path.join(run_dir(spark, "frame_ingest"), "frames")
    frame_sink.merge_frames(spark, frames.landed_frames(rows), path)
    return frame_sink.read_frame_table(spark, path).drop("day")


@job
def frame_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    return quality.frame_quality_daily(tables.read_chat_frames(spark, root))


@job
def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(tables.read_chat_frames(spark, root))


def _commit_arrivals(spark: SparkSession, root: str) -> DataFrame:
    rows = tables.read_chat_frames(spark, root)
    d = extract.decoded_rows(rows)
    return extract.first_commit_arrivals(d, [F.col("received_at").alias("first_received_at")]) \
        .select("msg_id", "ts", F.col("first_received_at").alias("received_at"))


@job
def late_commit_frames(spark: SparkSession, root: str, delay_seconds: int = 3600) -> DataFrame:
    return quality.late_frames(_commit_arrivals(spark, root), delay_seconds)


# ---------------------------------------------------------------- estimates

@job
def approx_daily_active_count(spark: SparkSession, root: str) -> DataFrame:
    return apx.approx_active_count(_activity(spark, root).names)


@job
def approx_top_committers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return apx.top_names(author_line_counts(spark, root), k)


@job
def approx_arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    c = _commit_arrivals(spark, root).where(F.col("ts").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000)
    return apx.lag_quantiles(c.select(lag.alias("lag_seconds")))




# ---------------------------------------------------------------- per repository and channel

@job
def repo_daily_committers(spark: SparkSession, root: str) -> DataFrame:
    """Resolved committers per repository and UTC day, from the push headlines."""
    s = extract.repository_sightings(tables.read_chat_frames(spark, root))
    pairs = (s.where(F.col("ts").isNotNull() & F.col("author").isNotNull())
             .select(window_start("ts").alias("window_start"), "repo", "author").distinct())
    resolved = identity.resolve(pairs, _aliases(spark, root))
    return (resolved.where(F.col("name").isNotNull())
            .select("window_start", "repo", "name").distinct())


@job
def committer_repo_spread(spark: SparkSession, root: str) -> DataFrame:
    """The repositories each committer pushed to and when last, to send reports to their owners."""
    s = extract.repository_sightings(tables.read_chat_frames(spark, root))
    last = (s.where("repo is not null and author is not null")
            .groupBy("repo", "author").agg(F.max("ts").alias("last_ts")))
    return (identity.resolve(last, _aliases(spark, root)).where("name is not null")
            .groupBy("name", F.col("repo").alias("repository")).agg(F.max("last_ts").alias("last_ts")))


@job
def team_absence_report(spark: SparkSession, root: str) -> DataFrame:
    """Who was absent each day from the repositories of each team, among those active there before."""
    s = extract.repository_sightings(tables.read_chat_frames(spark, root))
    authors = (s.where("ts is not null and repo is not null")
               .select(window_start("ts").alias("window_start"), "repo", "author").distinct())
    teams = tables.read_repo_teams(spark, root).where("team is not null").distinct()
    names = identity.resolve(authors.join(teams, "repo"), _aliases(spark, root))
    return act.team_absences(names.select("team", "window_start", "name").distinct())


@job
def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Alias lines worth adding, from the pushes that unknown spellings appear in."""
    return identity.alias_suggestions(
        extract.pushed_authors(tables.read_chat_frames(spark, root)), _aliases(spark, root))


@job
def absence_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Signs that people reported absent did commit, and why the report missed them."""
    signs = evidence.author_signs(tables.read_chat_frames(spark, root)).checkpoint(eager=True)
    return evidence.absence_evidence(signs, _aliases(spark, root), roster_scan(spark, root))


@job
def frame_repair(spark: SparkSession, root: str) -> DataFrame:
    """Commit authors recovered from notifications that were cut off or misshapen."""
    return extract.repaired_authors(tables.read_chat_frames(spark, root))


@job
def person_absence_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily absence report per person: whoever committed under any spelling is present."""
    sightings = extract.author_frames(tables.read_chat_frames(spark, root)).checkpoint(eager=True)
    return persons.person_absences(sightings, _aliases(spark, root), roster_scan(spark, root))


@job
def feed_outages(spark: SparkSession, root: str) -> DataFrame:
    """The longest stretch without any frame that touches each UTC day."""
    return quality.longest_gaps(tables.read_chat_frames(spark, root).select("received_at"))


@job
def channel_push_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and UTC day: frames, commit notifications and attributed commit lines."""
    from rollcall.functions.time import window_start
    d = extract.decoded_rows(tables.read_chat_frames(spark, root))
    all_authors = F.flatten(F.transform(F.coalesce(F.col("texts"), F.array()),
                                        lambda t: F.coalesce(line_authors_all(t),
                                                             F.array())))
    keyed = d.select("msg_id", "received_at", "ts", "channel", "gated",
                     F.col("raw").isNull().alias("raw_null"),
                     F.size(all_authors).alias("n_lines"))
    first = frames.earliest_arrival(keyed, [F.col("raw_null")])
    return (first.where(F.col("ts").isNotNull())
            .groupBy(window_start("ts").alias("window_start"), "channel")
            .agg(F.count(F.lit(1)).alias("n_frames"),
                 F.count(F.when(F.col("gated"), 1)).alias("n_commit_frames"),
                 F.sum(F.when(F.col("gated"), F.col("n_lines")).otherwise(0))
                 .cast("bigint").alias("n_authored_lines")))


# ---------------------------------------------------------------- extraction steps, one by one

@job
def attachment_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per commit frame: how many attachment texts it has and the first one."""
    d = extract.json_decode(tables.read_chat_frames(spark, root))
    return d.select("msg_id", "n_texts", F.try_element_at("texts", F.lit(1)).alias("first_text"))


@job
def attachment_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per attachment (null texts included): ``msg_id, att_pos, text``."""
    return extract.attachment_rows(tables.read_chat_frames(spark, root)) \
        .select("msg_id", F.col("att_pos").cast("int").alias("att_pos"), "text")


@job
def commit_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every attachment text: ``msg_id, att_pos, line``."""
    return extract.commit_lines(tables.read_chat_frames(spark, root)) \
        .select("msg_id", F.col("att_pos").cast("int").alias("att_pos"), "line")


@job
def non_merge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Commit lines that are not merges."""
    from rollcall.functions.text import is_merge
    return commit_lines(spark, root).where(~is_merge("line"))


@job
def attributed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-merge lines that carry the author delimiter."""
    return non_merge_lines(spark, root).where(F.col("line").contains("-"))


@job
def line_authors(spark: SparkSession, root: str) -> DataFrame:
    """Each attributed line with its raw author (possibly empty): ``msg_id, line, author``."""
    from rollcall.functions.text import author_of
    return attributed_lines(spark, root).select("msg_id", "line", author_of("line").alias("author"))


@job
def report_body(spark: SparkSession, root: str) -> DataFrame:
    """The body of every daily report: absent names sorted and joined with LF."""
    return rep.daily_report(_activity(spark, root)).select("window_start", "body")


@job
def report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every daily report as numbered lines, however long it is."""
    return rep.numbered_lines(_activity(spark, root))


@job
def absence_by_range(spark: SparkSession, root: str) -> DataFrame:
    """For every span of report days, how many people made no commit in it."""
    a = _activity(spark, root)
    return attendance.absences_by_span(a.folks, a.windows)


@job
def attendance_forecast(spark: SparkSession, root: str) -> DataFrame:
    """How likely each known committer was to commit on each day, and whether they did."""
    a = _activity(spark, root)
    return forecast.attendance_forecast(a.folks.checkpoint(eager=True), a.windows)


@job
def report_label(spark: SparkSession, root: str) -> DataFrame:
    """The label of every daily report."""
    return rep.daily_report(_activity(spark, root)).select("window_start", "label")
