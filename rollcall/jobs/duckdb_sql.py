"""DuckDB statements that state what the batch jobs return.

Each constant is a complete query over the views ``chat_frames``,
``alias_lines`` and ``roster_lines`` (the landed tables).  They are written
as plain, brute-force SQL (cross joins and all), independent of the Spark
plans, and serve as test oracles: running both over the same tables must
give the same rows.
"""

from __future__ import annotations

# Remove characters U+0000 to U+0020 at both ends of an expression.
def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


_GATE = ("raw IS NOT NULL AND contains(raw, 'new commit') AND contains(raw, 'attachments') "
         "AND contains(raw, 'github')")

_DAY = "CAST(date_trunc('day', {ts} AT TIME ZONE 'UTC') AS TIMESTAMP)"

# Earliest arrival per msg_id; gated frames; decoding; sightings.  With
# ``per_row`` every landed row is its own frame, placed at its arrival time.
def _frame_ctes(p: str = "", per_row: bool = False) -> str:
    if per_row:
        frames = (f"{p}frames AS (SELECT msg_id, received_at AS ts, received_at, channel, raw "
                  "FROM chat_frames)")
    else:
        frames = f"""{p}frames AS (
  SELECT msg_id, ts, received_at, channel, raw FROM chat_frames
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, raw NULLS LAST) = 1
)"""
    return f"""
{frames},
{p}commit_frames AS (
  SELECT msg_id, ts, received_at, raw FROM {p}frames WHERE {_GATE}
),
{p}decoded0 AS (
  SELECT msg_id, ts, received_at, raw, json_valid(raw) AS ok,
         CASE WHEN json_valid(raw) THEN json_type(raw) END AS top_type
  FROM {p}commit_frames
),
{p}decoded1 AS (
  SELECT *, CASE WHEN top_type = 'OBJECT' THEN json_type(raw, '$.attachments') END AS att_type
  FROM {p}decoded0
),
{p}decoded AS (
  SELECT msg_id, ts, received_at, raw,
    CASE WHEN NOT ok THEN 'syntax' WHEN top_type <> 'OBJECT' THEN 'not_object'
         WHEN att_type IS NOT NULL AND att_type NOT IN ('ARRAY', 'NULL')
         THEN 'attachments_not_array' END AS reason,
    CASE WHEN ok AND top_type = 'OBJECT' AND att_type = 'ARRAY' THEN
      list_transform(from_json(json_extract(raw, '$.attachments'), '["JSON"]'),
        lambda e: CASE WHEN json_type(e, '$.text') = 'VARCHAR'
                       THEN json_extract_string(e, '$.text') END)
    END AS texts
  FROM {p}decoded1
),
{p}attachments AS (
  SELECT msg_id, ts, CAST(generate_subscripts(texts, 1) - 1 AS INTEGER) AS att_pos,
         unnest(texts) AS text
  FROM {p}decoded WHERE texts IS NOT NULL
),
{p}att_authors AS (
  SELECT msg_id, ts, att_pos,
    list_distinct(list_filter(list_transform(
      list_filter(regexp_split_to_array(text, '\\r?\\n'),
        lambda l: NOT (contains(l, 'Merge') OR contains(l, 'merge')) AND contains(l, '-')),
      lambda l: {_trim("string_split(l, '-')[-1]")}), lambda a: a <> '')) AS authors
  FROM {p}attachments
),
{p}sightings AS (
  SELECT msg_id, ts, att_pos,
    unnest(CASE WHEN len(coalesce(authors, [])) = 0 THEN [NULL::VARCHAR] ELSE authors END)
      AS author
  FROM {p}att_authors
)"""


FRAME_CTES = _frame_ctes()

ALIAS_CTES = f"""
alias_parsed AS (
  SELECT taken_at, line_no, line, string_split(line, '->') AS parts FROM alias_lines
),
alias_scanned AS (
  SELECT taken_at, line_no,
    len(list_filter(parts[2:], lambda x: x <> '')) > 0 AS valid,
    {_trim('parts[1]')} AS alias0, {_trim('parts[2]')} AS canonical0
  FROM alias_parsed
),
alias_all AS (
  SELECT taken_at, line_no, valid,
    CASE WHEN valid THEN alias0 END AS alias, CASE WHEN valid THEN canonical0 END AS canonical
  FROM alias_scanned
),
alias_current AS (
  SELECT * FROM alias_all WHERE taken_at = (SELECT max(taken_at) FROM alias_lines)
),
aliases AS (
  SELECT alias, arg_max(canonical, line_no) AS canonical FROM alias_current WHERE valid
  GROUP BY alias
),
seed AS (
  SELECT DISTINCT line AS name FROM roster_lines WHERE {_trim('line')} <> ''
),
copy_maps AS (
  SELECT taken_at AT TIME ZONE 'UTC' AS copy_at, alias, arg_max(canonical, line_no) AS canonical
  FROM alias_all WHERE valid GROUP BY ALL
)"""


def _activity_ctes(day: str = _DAY.format(ts="ts"), step: str = "INTERVAL 1 DAY",
                   p: str = "", history: bool = False) -> str:
    if history:
        # Each window resolves with the alias copy in force when it closes.
        names = f"""{p}window_names AS (
  SELECT DISTINCT w.window_start,
    CASE WHEN coalesce(m.canonical, w.author) <> '' THEN coalesce(m.canonical, w.author) END
      AS name
  FROM (SELECT w0.*, (SELECT max(c.taken_at AT TIME ZONE 'UTC') FROM alias_lines c
                      WHERE c.taken_at AT TIME ZONE 'UTC' <= w0.window_start + {step}) AS copy_at
        FROM {p}window_authors w0) w
  LEFT JOIN copy_maps m ON m.copy_at = w.copy_at AND m.alias = w.author
)"""
    else:
        names = f"""{p}window_names AS (
  SELECT DISTINCT w.window_start,
    CASE WHEN coalesce(a.canonical, w.author) <> '' THEN coalesce(a.canonical, w.author) END
      AS name
  FROM {p}window_authors w LEFT JOIN aliases a ON w.author = a.alias
)"""
    return f"""
{p}window_authors AS (
  SELECT DISTINCT {day} AS window_start, author FROM {p}sightings WHERE ts IS NOT NULL
),
{names},
{p}committers AS (SELECT window_start, name FROM {p}window_names WHERE name IS NOT NULL),
{p}report_windows AS (SELECT DISTINCT window_start FROM {p}window_names),
{p}roster AS (
  SELECT name, NULL::TIMESTAMP AS first_window FROM seed
  UNION ALL
  SELECT name, min(window_start) FROM {p}committers
  WHERE name NOT IN (SELECT name FROM seed) GROUP BY name
),
{p}absent AS (
  SELECT w.window_start, r.name
  FROM {p}roster r JOIN {p}report_windows w
    ON r.first_window IS NULL OR r.first_window < w.window_start
  WHERE NOT EXISTS (SELECT 1 FROM {p}committers c
                    WHERE c.window_start = w.window_start AND c.name = r.name)
),
{p}report AS (
  SELECT w.window_start,
    'Non-committers ' || strftime(w.window_start, '%d-%m-%Y') || '-'
      || CAST(epoch_ms(w.window_start + {step}) AS VARCHAR) || '.info' AS label,
    coalesce((SELECT string_agg(a.name, chr(10) ORDER BY a.name) FROM {p}absent a
              WHERE a.window_start = w.window_start), '') AS body
  FROM {p}report_windows w
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_BASE = _with(FRAME_CTES, ALIAS_CTES, _activity_ctes())

MESSAGE_SCAN = "SELECT msg_id, ts, raw FROM chat_frames WHERE raw IS NOT NULL"

MESSAGE_FILTER_MAP = f"SELECT msg_id, raw AS value FROM chat_frames WHERE {_GATE}"

COMMIT_MESSAGES = _with(FRAME_CTES) + "SELECT msg_id, ts, raw FROM commit_frames"

JSON_DECODE = _with(FRAME_CTES) + """SELECT msg_id, ts, reason IS NOT NULL AS malformed,
  CAST(len(texts) AS INTEGER) AS n_texts, texts FROM decoded"""

MALFORMED_COMMIT_FRAMES = _with(FRAME_CTES) + """SELECT msg_id, ts, reason, raw FROM decoded
WHERE reason IS NOT NULL"""

ATTACHMENT_AUTHORS = _with(FRAME_CTES) + "SELECT DISTINCT msg_id, ts, att_pos, author FROM sightings"

ALIAS_SCAN = _with(ALIAS_CTES) + "SELECT line_no, alias, canonical, valid FROM alias_current"

ALIAS_LAST_WINS = _with(ALIAS_CTES) + "SELECT alias, canonical FROM aliases"

ROSTER_SCAN = _with(ALIAS_CTES) + "SELECT name FROM seed"

ALIAS_RESOLUTION = _with(FRAME_CTES, ALIAS_CTES) + """
SELECT s.author, CASE WHEN coalesce(a.canonical, s.author) <> ''
                      THEN coalesce(a.canonical, s.author) END AS name
FROM (SELECT DISTINCT author FROM sightings WHERE author IS NOT NULL) s
LEFT JOIN aliases a ON s.author = a.alias"""

DAILY_COMMITTERS = _BASE + "SELECT window_start, name FROM committers"

CUMULATIVE_ROSTER = _BASE + "SELECT name, first_window FROM roster"

NEW_COMMITTERS = _BASE + "SELECT name, first_window FROM roster WHERE first_window IS NOT NULL"

DAILY_NON_COMMITTERS = _BASE + "SELECT window_start, name FROM absent"

DAILY_REPORT = _BASE + "SELECT window_start, label, body FROM report"

REPORT_BACKFILL_RANGE = _BASE + """SELECT window_start, label, body FROM report
WHERE window_start >= TIMESTAMP '2024-04-01' AND window_start < TIMESTAMP '2024-04-15'"""

REPORT_SINK = _BASE + """SELECT r.label, a.name FROM absent a JOIN report r USING (window_start)"""

ROSTER_SINK = CUMULATIVE_ROSTER

ROSTER_AS_OF = _BASE + """SELECT name, first_window FROM roster
WHERE first_window IS NULL OR first_window < TIMESTAMP '2024-04-01'"""

STALE_ROSTER_NAMES = _BASE + """SELECT name FROM seed
WHERE name NOT IN (SELECT name FROM committers)"""

ROSTER_ALIAS_SHADOWS = _with(ALIAS_CTES) + """SELECT s.name, a.canonical FROM seed s
JOIN aliases a ON s.name = a.alias WHERE a.canonical <> s.name"""

ROSTER_LINE_ISSUES = f"""
SELECT line, count(*) AS n_lines, {_trim('line')} = '' AS blank,
  {_trim('line')} <> '' AND {_trim('line')} <> line AS padded, count(*) > 1 AS repeated
FROM roster_lines GROUP BY line
HAVING {_trim('line')} = '' OR {_trim('line')} <> line OR count(*) > 1"""

UNUSED_ALIASES = _with(FRAME_CTES, ALIAS_CTES) + """SELECT alias, canonical FROM aliases
WHERE alias NOT IN (SELECT author FROM sightings WHERE author IS NOT NULL)"""

NAME_SPELLINGS = _with(FRAME_CTES, ALIAS_CTES) + f"""
SELECT coalesce(a.canonical, s.author) AS name, s.author, count(*) AS n_sightings,
       count(DISTINCT {_DAY.format(ts='s.ts')}) AS n_windows
FROM (SELECT DISTINCT msg_id, ts, att_pos, author FROM sightings) s
LEFT JOIN aliases a ON s.author = a.alias
WHERE s.author IS NOT NULL AND s.ts IS NOT NULL AND coalesce(a.canonical, s.author) <> ''
GROUP BY ALL"""

ALIAS_CONFLICTS = _with(ALIAS_CTES) + """
SELECT alias, arg_max(canonical, line_no) AS winner,
  list_sort(list_filter(list_distinct(list(canonical)),
                        lambda c: c <> arg_max(canonical, line_no))) AS others,
  count(*) AS n_lines
FROM alias_current WHERE valid GROUP BY alias HAVING count(DISTINCT canonical) >= 2"""

ALIAS_SNAPSHOT_CHANGES = _with(ALIAS_CTES) + """,
maps AS (SELECT taken_at, alias, arg_max(canonical, line_no) AS canonical FROM alias_all
         WHERE valid GROUP BY ALL),
copies AS (SELECT taken_at, lag(taken_at) OVER (ORDER BY taken_at) AS prev_at
           FROM (SELECT DISTINCT taken_at FROM alias_lines)),
newm AS (SELECT c.taken_at, m.alias, m.canonical FROM copies c JOIN maps m
         ON m.taken_at = c.taken_at WHERE c.prev_at IS NOT NULL),
oldm AS (SELECT c.taken_at, m.alias, m.canonical FROM copies c JOIN maps m
         ON m.taken_at = c.prev_at)
SELECT coalesce(n.taken_at, o.taken_at) AS taken_at, coalesce(n.alias, o.alias) AS alias,
  CASE WHEN o.alias IS NULL THEN 'added' WHEN n.alias IS NULL THEN 'removed' ELSE 'changed' END
    AS change,
  o.canonical AS old_canonical, n.canonical AS new_canonical
FROM newm n FULL JOIN oldm o ON n.taken_at = o.taken_at AND n.alias = o.alias
WHERE o.alias IS NULL OR n.alias IS NULL OR n.canonical <> o.canonical"""

AUTHOR_LINE_COUNTS = _with(FRAME_CTES, ALIAS_CTES) + f""",
line_rows AS (
  SELECT msg_id, unnest(list_filter(list_transform(
      list_filter(regexp_split_to_array(text, '\\r?\\n'),
        lambda l: NOT (contains(l, 'Merge') OR contains(l, 'merge')) AND contains(l, '-')),
      lambda l: {_trim("string_split(l, '-')[-1]")}), lambda a: a <> '')) AS author
  FROM attachments
)
SELECT coalesce(a.canonical, l.author) AS name, count(*) AS n_lines,
       count(DISTINCT l.msg_id) AS n_frames
FROM line_rows l LEFT JOIN aliases a ON l.author = a.alias
WHERE coalesce(a.canonical, l.author) <> '' GROUP BY 1"""

PERSON_ACTIVITY_SUMMARY = _BASE + """
SELECT r.name, r.name IN (SELECT name FROM seed) AS seeded,
  (SELECT min(window_start) FROM committers c WHERE c.name = r.name) AS first_active_window,
  (SELECT max(window_start) FROM committers c WHERE c.name = r.name) AS last_active_window,
  (SELECT count(*) FROM committers c WHERE c.name = r.name) AS active_windows,
  (SELECT count(*) FROM absent a WHERE a.name = r.name) AS absent_windows
FROM roster r"""

DAILY_ACTIVITY_COUNTS = _BASE + """
SELECT w.window_start,
  (SELECT count(*) FROM committers c WHERE c.window_start = w.window_start) AS n_active,
  (SELECT count(*) FROM roster r WHERE r.first_window = w.window_start) AS n_new,
  (SELECT count(*) FROM roster r WHERE r.first_window IS NULL
                                    OR r.first_window < w.window_start) AS n_roster,
  (SELECT count(*) FROM absent a WHERE a.window_start = w.window_start) AS n_absent
FROM report_windows w"""

ABSENTEE_LAST_SEEN = _BASE + """
SELECT a.window_start, a.name, l.last_active_window,
  CAST(date_diff('day', l.last_active_window, a.window_start) AS INTEGER) AS days_since
FROM absent a LEFT JOIN LATERAL (
  SELECT max(c.window_start) AS last_active_window FROM committers c
  WHERE c.name = a.name AND c.window_start < a.window_start) l ON true"""

WEEKLY_ABSENCE_REPORT = _with(FRAME_CTES, ALIAS_CTES, _activity_ctes(
    "CAST(date_trunc('week', ts AT TIME ZONE 'UTC') AS TIMESTAMP)", "INTERVAL 7 DAY")) + \
    "SELECT window_start, name FROM absent"

DAILY_REPORT_WITH_SILENT = _BASE + """,
span AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY))
    AS window_start FROM report_windows
),
silent AS (SELECT window_start FROM span
           WHERE window_start NOT IN (SELECT window_start FROM report_windows))
SELECT window_start, label, body FROM report
UNION ALL
SELECT s.window_start,
  'Non-committers ' || strftime(s.window_start, '%d-%m-%Y') || '-'
    || CAST(epoch_ms(s.window_start + INTERVAL 1 DAY) AS VARCHAR) || '.info',
  coalesce((SELECT string_agg(r.name, chr(10) ORDER BY r.name) FROM roster r
            WHERE r.first_window IS NULL OR r.first_window < s.window_start), '')
FROM silent s"""

FRAME_QUALITY_DAILY = f"""
WITH firsts AS (
  SELECT msg_id, received_at FROM chat_frames
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at) = 1
),
flags AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, raw IS NULL AS null_raw,
    ts IS NULL AS null_ts, coalesce({_GATE}, false) AS gated,
    coalesce({_GATE}, false) AND NOT (coalesce(json_valid(raw), false)
      AND CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' END
      AND coalesce(CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT'
                        THEN json_type(raw, '$.attachments') END, 'NULL') IN ('ARRAY', 'NULL'))
      AS malformed
  FROM chat_frames
)
SELECT day, count(*) AS n_rows, count(*) FILTER (null_raw) AS n_null_raw,
  count(*) FILTER (null_ts) AS n_null_ts, count(*) FILTER (gated) AS n_gated,
  count(*) FILTER (malformed) AS n_malformed,
  count(*) - (SELECT count(*) FROM firsts f
              WHERE CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) = flags.day) AS n_repeat
FROM flags GROUP BY day"""

DUPLICATE_DELIVERIES = """
SELECT msg_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_arrivals,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
  count(DISTINCT (ts, channel, raw)) = 1 AS same_content
FROM chat_frames GROUP BY msg_id HAVING count(*) >= 2"""

LATE_COMMIT_FRAMES = _with(FRAME_CTES) + f"""
SELECT msg_id, ts, received_at, {_DAY.format(ts='ts')} AS window_start,
  (epoch_us(received_at) - epoch_us({_DAY.format(ts='ts')} + INTERVAL 1 DAY)) / 3600e6
    AS hours_late
FROM commit_frames
WHERE ts IS NOT NULL
  AND epoch_us(received_at) > epoch_us({_DAY.format(ts='ts')} + INTERVAL 1 DAY) + 3600e6"""

EXTRACTION_DROP_COUNTS = _with(FRAME_CTES) + f""",
line_rows AS (
  SELECT ts, unnest(regexp_split_to_array(text, '\\r?\\n')) AS line FROM attachments
  WHERE text IS NOT NULL AND ts IS NOT NULL
),
kinds AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
    CASE WHEN contains(line, 'Merge') OR contains(line, 'merge') THEN 'merge'
         WHEN NOT contains(line, '-') THEN 'no_hyphen'
         WHEN {_trim("string_split(line, '-')[-1]")} = '' THEN 'empty_author'
         ELSE 'attributed' END AS kind
  FROM line_rows
)
SELECT day, count(*) AS n_lines, count(*) FILTER (kind = 'merge') AS n_merge,
  count(*) FILTER (kind = 'no_hyphen') AS n_no_hyphen,
  count(*) FILTER (kind = 'empty_author') AS n_empty_author,
  count(*) FILTER (kind = 'attributed') AS n_attributed
FROM kinds GROUP BY day"""

FRAME_INGEST = """
SELECT msg_id, ts, received_at, channel, raw,
  count(*) OVER (PARTITION BY msg_id) AS n_copies
FROM chat_frames
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, raw NULLS LAST) = 1"""

WINDOW_CLASSIFICATION = _BASE + f""",
frame_days AS (
  SELECT {_DAY.format(ts='ts')} AS window_start, count(*) AS n_frames FROM commit_frames
  WHERE ts IS NOT NULL GROUP BY 1
),
att_days AS (
  SELECT {_DAY.format(ts='ts')} AS window_start, count(DISTINCT (msg_id, att_pos)) AS n_att
  FROM sightings WHERE ts IS NOT NULL GROUP BY 1
),
days AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 DAY))
    AS window_start FROM frame_days
)
SELECT d.window_start,
  CASE WHEN coalesce(a.n_att, 0) = 0 THEN 'silent'
       WHEN NOT EXISTS (SELECT 1 FROM committers c WHERE c.window_start = d.window_start)
       THEN 'no_authors' ELSE 'normal' END AS status,
  coalesce(f.n_frames, 0) AS n_frames, coalesce(a.n_att, 0) AS n_attachments
FROM days d LEFT JOIN frame_days f USING (window_start) LEFT JOIN att_days a USING (window_start)"""

ARRIVAL_TIME_REPORT = _with(_frame_ctes(per_row=True), ALIAS_CTES, _activity_ctes()) + \
    "SELECT window_start, label, body FROM report"

REPORT_RECONCILIATION = _with(FRAME_CTES, _frame_ctes("arr_", per_row=True), ALIAS_CTES,
                              _activity_ctes(), _activity_ctes(p="arr_")) + """
SELECT coalesce(e.window_start, r.window_start) AS window_start, coalesce(e.name, r.name) AS name,
  e.name IS NOT NULL AS in_event_time, r.name IS NOT NULL AS in_arrival_time
FROM absent e FULL JOIN arr_absent r ON e.window_start = r.window_start AND e.name = r.name
WHERE e.name IS NULL OR r.name IS NULL"""

_CLOSED = """,
closed AS (
  SELECT window_start FROM report_windows
  WHERE window_start + INTERVAL 1 DAY <= (SELECT max(ts AT TIME ZONE 'UTC') FROM sightings
                                          WHERE ts IS NOT NULL) - INTERVAL 4 DAY
)
"""

_RUNS = """,
idx AS (SELECT window_start, row_number() OVER (ORDER BY window_start) AS i FROM report_windows),
absent_idx AS (SELECT a.name, idx.i FROM absent a JOIN idx USING (window_start)),
runs AS (SELECT name, i - row_number() OVER (PARTITION BY name ORDER BY i) AS g, i
         FROM absent_idx),
run_len AS (SELECT name, g, count(*) AS len, max(i) AS last_i FROM runs GROUP BY name, g),
streaks AS (
  SELECT r.name,
    coalesce((SELECT x.len FROM run_len x WHERE x.name = r.name
              AND x.last_i = (SELECT max(i) FROM idx)), 0) AS current_streak,
    coalesce((SELECT max(x.len) FROM run_len x WHERE x.name = r.name), 0) AS longest_streak,
    (SELECT max(c.window_start) FROM committers c WHERE c.name = r.name) AS last_active_window
  FROM roster r
)
"""

ABSENCE_STREAKS = _BASE + _RUNS + """SELECT name, current_streak, longest_streak,
  last_active_window FROM streaks"""

GONE_QUIET = _BASE + _RUNS + """SELECT name, current_streak, last_active_window FROM streaks
WHERE current_streak >= 7 AND name IN (SELECT name FROM committers)"""

RETURNING_COMMITTERS = _BASE + _RUNS + """
SELECT idx.window_start, c.name, x.len AS gap_windows
FROM committers c JOIN idx USING (window_start)
JOIN run_len x ON x.name = c.name AND x.last_i = idx.i - 1
WHERE x.len >= 5"""

NAME_VARIANT_GROUPS = _BASE + """,
active_names AS (SELECT name, count(*) AS active_windows FROM committers GROUP BY name),
folded AS (SELECT lower(nfc_normalize(name)) AS fold_key, name, active_windows
           FROM active_names)
SELECT fold_key, name, active_windows FROM folded
WHERE fold_key IN (SELECT fold_key FROM folded GROUP BY fold_key HAVING count(*) >= 2)"""

ALIAS_CHAINS = "WITH RECURSIVE " + ALIAS_CTES + """,
walk AS (
  SELECT alias AS start, canonical AS cur, [alias, canonical] AS path, 1 AS hops
  FROM aliases WHERE alias <> canonical
  UNION ALL
  SELECT w.start, e.canonical, list_append(w.path, e.canonical), w.hops + 1
  FROM walk w JOIN aliases e ON e.alias = w.cur AND e.alias <> e.canonical
  WHERE NOT list_contains(w.path, e.canonical)
),
ends AS (SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops FROM walk GROUP BY start)
SELECT a.alias,
  CASE WHEN a.alias = a.canonical THEN a.alias
       WHEN EXISTS (SELECT 1 FROM aliases e WHERE e.alias = n.cur AND e.alias <> e.canonical)
       THEN NULL ELSE n.cur END AS final_name,
  CAST(CASE WHEN a.alias = a.canonical THEN 0
       WHEN EXISTS (SELECT 1 FROM aliases e WHERE e.alias = n.cur AND e.alias <> e.canonical)
       THEN NULL ELSE n.hops END AS INTEGER) AS hops,
  a.alias <> a.canonical AND EXISTS (SELECT 1 FROM aliases e
                                     WHERE e.alias = n.cur AND e.alias <> e.canonical) AS cyclic
FROM aliases a LEFT JOIN ends n ON n.start = a.alias"""

_HISTORY = _with(FRAME_CTES, ALIAS_CTES, _activity_ctes(history=True))

REPORT_WITH_ALIAS_HISTORY = _HISTORY + "SELECT window_start, label, body FROM report"

STREAM_DAILY_AUTHORS = _BASE + _CLOSED + """SELECT DISTINCT window_start, author
FROM window_authors WHERE author IS NOT NULL AND window_start IN (SELECT window_start FROM closed)"""

STREAM_MONITOR = _BASE + _CLOSED + """SELECT r.label, a.name FROM absent a
JOIN report r USING (window_start) WHERE window_start IN (SELECT window_start FROM closed)"""

STREAM_RESUME = STREAM_MONITOR

STREAM_ALIAS_REFRESH = _HISTORY + _CLOSED + """SELECT r.label, a.name FROM absent a
JOIN report r USING (window_start) WHERE window_start IN (SELECT window_start FROM closed)"""

STREAM_ROSTER = _BASE + _CLOSED + """SELECT name, NULL::TIMESTAMP AS first_window FROM seed
UNION ALL
SELECT name, min(window_start) FROM committers
WHERE window_start IN (SELECT window_start FROM closed) AND name NOT IN (SELECT name FROM seed)
GROUP BY name"""

STREAM_NEW_COMMITTERS = _BASE + _CLOSED + """SELECT name, min(window_start) AS first_window
FROM committers
WHERE window_start IN (SELECT window_start FROM closed) AND name NOT IN (SELECT name FROM seed)
GROUP BY name"""

STREAM_WINDOW_COUNTS = _BASE + _CLOSED + """
SELECT w.window_start,
  (SELECT count(*) FROM committers c WHERE c.window_start = w.window_start) AS n_active,
  (SELECT count(*) FROM roster r WHERE r.first_window = w.window_start) AS n_new,
  (SELECT count(*) FROM roster r WHERE r.first_window IS NULL
                                    OR r.first_window < w.window_start) AS n_roster,
  (SELECT count(*) FROM absent a WHERE a.window_start = w.window_start) AS n_absent
FROM closed w"""

STREAM_FRAME_INGEST = """
SELECT msg_id, ts, received_at, channel, raw FROM chat_frames
QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY received_at, raw NULLS LAST) = 1"""

STREAM_FRAME_QUALITY = FRAME_QUALITY_DAILY.replace(
    """,
  count(*) - (SELECT count(*) FROM firsts f
              WHERE CAST(f.received_at AT TIME ZONE 'UTC' AS DATE) = flags.day) AS n_repeat""", "")

_LINE_AUTHORS = f"""list_filter(list_transform(
      list_filter(regexp_split_to_array(text, '\\r?\\n'),
        lambda l: NOT (contains(l, 'Merge') OR contains(l, 'merge')) AND contains(l, '-')),
      lambda l: {_trim("string_split(l, '-')[-1]")}), lambda a: a <> '')"""

REPO_DAILY_COMMITTERS = _with(FRAME_CTES, ALIAS_CTES) + f""",
repo_frames AS (
  SELECT msg_id,
    CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.text') = 'VARCHAR'
         THEN nullif(regexp_extract(json_extract_string(raw, '$.text'), '^\\[([^\\]:]+):', 1), '')
    END AS repo
  FROM commit_frames
),
named AS (
  SELECT DISTINCT {_DAY.format(ts='s.ts')} AS window_start, r.repo,
    CASE WHEN coalesce(a.canonical, s.author) <> '' THEN coalesce(a.canonical, s.author) END AS name
  FROM sightings s JOIN repo_frames r USING (msg_id)
  LEFT JOIN aliases a ON s.author = a.alias
  WHERE s.ts IS NOT NULL AND s.author IS NOT NULL
)
SELECT window_start, repo, name FROM named WHERE name IS NOT NULL"""

CHANNEL_PUSH_VOLUME = _with(FRAME_CTES) + f""",
line_counts AS (
  SELECT msg_id, sum(len({_LINE_AUTHORS})) AS n_lines FROM attachments
  WHERE text IS NOT NULL GROUP BY msg_id
)
SELECT {_DAY.format(ts='f.ts')} AS window_start, f.channel, count(*) AS n_frames,
  count(*) FILTER (c.msg_id IS NOT NULL) AS n_commit_frames,
  CAST(coalesce(sum(l.n_lines) FILTER (c.msg_id IS NOT NULL), 0) AS BIGINT) AS n_authored_lines
FROM frames f LEFT JOIN commit_frames c USING (msg_id) LEFT JOIN line_counts l USING (msg_id)
WHERE f.ts IS NOT NULL
GROUP BY 1, 2"""

ATTACHMENT_TEXTS = _with(FRAME_CTES) + """SELECT msg_id, CAST(len(texts) AS INTEGER) AS n_texts,
  texts[1] AS first_text FROM decoded"""

ATTACHMENT_ROWS = _with(FRAME_CTES) + "SELECT msg_id, att_pos, text FROM attachments"

_LINES = """,
lines AS (
  SELECT msg_id, att_pos, unnest(regexp_split_to_array(text, '\\r?\\n')) AS line
  FROM attachments WHERE text IS NOT NULL
)
"""

COMMIT_LINES = _with(FRAME_CTES) + _LINES + "SELECT msg_id, att_pos, line FROM lines"

NON_MERGE_LINES = _with(FRAME_CTES) + _LINES + """SELECT msg_id, att_pos, line FROM lines
WHERE NOT (contains(line, 'Merge') OR contains(line, 'merge'))"""

ATTRIBUTED_LINES = _with(FRAME_CTES) + _LINES + """SELECT msg_id, att_pos, line FROM lines
WHERE NOT (contains(line, 'Merge') OR contains(line, 'merge')) AND contains(line, '-')"""

LINE_AUTHORS = _with(FRAME_CTES) + _LINES + f"""SELECT msg_id, line,
  {_trim("string_split(line, '-')[-1]")} AS author FROM lines
WHERE NOT (contains(line, 'Merge') OR contains(line, 'merge')) AND contains(line, '-')"""

REPORT_BODY = _BASE + "SELECT window_start, body FROM report"

REPORT_LABEL = _BASE + "SELECT window_start, label FROM report"

#: Oracles keyed by job name.
ORACLES = {
    "message_scan": MESSAGE_SCAN,
    "message_filter_map": MESSAGE_FILTER_MAP,
    "commit_messages": COMMIT_MESSAGES,
    "json_decode": JSON_DECODE,
    "malformed_commit_frames": MALFORMED_COMMIT_FRAMES,
    "attachment_authors": ATTACHMENT_AUTHORS,
    "alias_scan": ALIAS_SCAN,
    "alias_last_wins": ALIAS_LAST_WINS,
    "roster_scan": ROSTER_SCAN,
    "alias_resolution": ALIAS_RESOLUTION,
    "daily_committers": DAILY_COMMITTERS,
    "cumulative_roster": CUMULATIVE_ROSTER,
    "new_committers": NEW_COMMITTERS,
    "daily_non_committers": DAILY_NON_COMMITTERS,
    "daily_report": DAILY_REPORT,
    "report_backfill_range": REPORT_BACKFILL_RANGE,
    "report_sink": REPORT_SINK,
    "roster_sink": ROSTER_SINK,
    "roster_as_of": ROSTER_AS_OF,
    "stale_roster_names": STALE_ROSTER_NAMES,
    "roster_alias_shadows": ROSTER_ALIAS_SHADOWS,
    "roster_line_issues": ROSTER_LINE_ISSUES,
    "unused_aliases": UNUSED_ALIASES,
    "name_spellings": NAME_SPELLINGS,
    "alias_conflicts": ALIAS_CONFLICTS,
    "author_line_counts": AUTHOR_LINE_COUNTS,
    "person_activity_summary": PERSON_ACTIVITY_SUMMARY,
    "daily_activity_counts": DAILY_ACTIVITY_COUNTS,
    "absentee_last_seen": ABSENTEE_LAST_SEEN,
    "weekly_absence_report": WEEKLY_ABSENCE_REPORT,
    "daily_report_with_silent": DAILY_REPORT_WITH_SILENT,
    "frame_quality_daily": FRAME_QUALITY_DAILY,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "late_commit_frames": LATE_COMMIT_FRAMES,
    "extraction_drop_counts": EXTRACTION_DROP_COUNTS,
    "frame_ingest": FRAME_INGEST,
    "window_classification": WINDOW_CLASSIFICATION,
    "arrival_time_report": ARRIVAL_TIME_REPORT,
    "report_reconciliation": REPORT_RECONCILIATION,
    "alias_snapshot_changes": ALIAS_SNAPSHOT_CHANGES,
    "absence_streaks": ABSENCE_STREAKS,
    "gone_quiet": GONE_QUIET,
    "returning_committers": RETURNING_COMMITTERS,
    "name_variant_groups": NAME_VARIANT_GROUPS,
    "alias_chains": ALIAS_CHAINS,
    "report_with_alias_history": REPORT_WITH_ALIAS_HISTORY,
    "repo_daily_committers": REPO_DAILY_COMMITTERS,
    "channel_push_volume": CHANNEL_PUSH_VOLUME,
    "attachment_texts": ATTACHMENT_TEXTS,
    "attachment_rows": ATTACHMENT_ROWS,
    "commit_lines": COMMIT_LINES,
    "non_merge_lines": NON_MERGE_LINES,
    "attributed_lines": ATTRIBUTED_LINES,
    "line_authors": LINE_AUTHORS,
    "report_body": REPORT_BODY,
    "report_label": REPORT_LABEL,
}
