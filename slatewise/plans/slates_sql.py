"""Plain SQL statements of the lobby, sheet and money-line jobs, for DuckDB
over the feed tables registered as views under their own names.  Used as
test oracles."""

SNAPSHOTS_CTE = """
snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS rn FROM lobby_snapshots) WHERE rn = 1
),
gd AS (
  SELECT *, list_min(list_transform(groups,
           lambda g: CAST(timezone('America/Los_Angeles', g.starts_at) AS DATE))) AS game_date
  FROM snaps
),
grp AS (
  SELECT snapshot_id, snapshot_ts, game_date, unnest(groups) AS g FROM gd
),
con AS (
  SELECT snapshot_id, snapshot_ts, game_date, unnest(contests) AS c FROM gd
)"""

LOBBY_GAME_DAYS_SQL = f"""WITH {SNAPSHOTS_CTE}
SELECT s.snapshot_id, s.snapshot_ts, s.game_date,
  (SELECT count(*) FROM grp WHERE grp.snapshot_id = s.snapshot_id
     AND CAST(timezone('America/Los_Angeles', grp.g.starts_at) AS DATE) = s.game_date) AS n_slates,
  (SELECT count(*) FROM con WHERE con.snapshot_id = s.snapshot_id AND con.c.sport = 'NBA'
     AND CAST(timezone('America/Los_Angeles', con.c.starts_at) AS DATE) = s.game_date) AS n_contests
FROM gd s WHERE s.game_date IS NOT NULL"""

SLATE_TYPE_CASE = """CASE {code} WHEN 70 THEN 'CLASSIC' WHEN 73 THEN 'TIERS' WHEN 81 THEN 'SHOWDOWN'
  WHEN 112 THEN 'IN_GAME_SHOWDOWN' END"""

LOBBY_SLATES_CTE = SNAPSHOTS_CTE + f""",
lobby_slates AS (
  SELECT snapshot_id, snapshot_ts, game_date, g.id AS slate_id,
         {SLATE_TYPE_CASE.format(code='g.contest_type_id')} AS slate_type,
         timezone('America/Los_Angeles', g.starts_at) AS start_local, g.sport AS sport,
         g.games_count AS games_count
  FROM grp WHERE CAST(timezone('America/Los_Angeles', g.starts_at) AS DATE) = game_date
),
lobby_contests AS (
  SELECT game_date, snapshot_id, snapshot_ts, c.id AS contest_id, c.draft_group_id AS slate_id,
         c.name AS name, timezone('America/Los_Angeles', c.starts_at) AS start_local,
         c.entries.total AS total_entries, c.entries.maximum AS maximum_entries,
         c.entries.fee AS entry_fee, c.payout AS total_payout, c.starts_at AS starts_at
  FROM con WHERE c.sport = 'NBA'
    AND CAST(timezone('America/Los_Angeles', c.starts_at) AS DATE) = game_date
)"""

LOBBY_SLATES_SQL = f"WITH {LOBBY_SLATES_CTE}\nSELECT * FROM lobby_slates"
LOBBY_CONTESTS_SQL = f"WITH {LOBBY_SLATES_CTE}\nSELECT * EXCLUDE (starts_at) FROM lobby_contests"

CONTEST_FILL_LATEST_SQL = f"""WITH {SNAPSHOTS_CTE},
nba AS (SELECT * FROM con WHERE c.sport = 'NBA'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c.id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS rn,
         min(snapshot_ts) OVER (PARTITION BY c.id) AS first_seen,
         max(snapshot_ts) OVER (PARTITION BY c.id) AS last_seen,
         count(DISTINCT snapshot_id) OVER (PARTITION BY c.id) AS n_snapshots
  FROM nba
)
SELECT c.id AS contest_id, c.draft_group_id AS slate_id, c.name AS name, first_seen, last_seen,
       n_snapshots, c.entries.total AS total_entries, c.entries.maximum AS maximum_entries,
       c.entries.fee AS entry_fee, c.payout AS total_payout,
       CAST(c.entries.total AS DOUBLE)
         / nullif(TRY_CAST(nullif(regexp_extract(c.name, '\\[(\\d+) Entries\\]', 1), '') AS BIGINT), 0)
         AS fill_rate
FROM ranked WHERE rn = 1"""

# Latest sheet per slate, parsed line by line.
DRAFTABLES_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY slate_id ORDER BY fetched_at DESC, sheet_id DESC) AS rn
    FROM salary_sheets) WHERE rn = 1
),
lines AS (
  SELECT slate_id, sheet_id, l.line, l.i FROM (
    SELECT slate_id, sheet_id,
           unnest(list_transform(regexp_split_to_array(body, '\\r?\\n'), lambda x, i: {'line': x, 'i': i})) AS l
    FROM latest)
),
header AS (
  SELECT sheet_id, min(i) AS hi FROM lines WHERE i > 1 AND contains(line, 'Position') GROUP BY sheet_id
),
cut AS (
  SELECT l.slate_id, l.sheet_id, l.i,
         string_split(substr(l.line, (SELECT strpos(h2.line, 'Position') FROM lines h2
                                      WHERE h2.sheet_id = l.sheet_id AND h2.i = h.hi)), ',') AS f
  FROM lines l JOIN header h ON h.sheet_id = l.sheet_id
  WHERE l.i > h.hi AND trim(l.line) <> ''
),
fixed AS (
  SELECT slate_id, sheet_id,
         CASE WHEN len(f) = 8 THEN list_concat(f[1:5], ['1'], f[6:8]) ELSE f END AS f
  FROM cut
),
draftables AS (
  SELECT slate_id, sheet_id,
         CAST(CASE WHEN TRY_CAST(trim(f[4]) AS DOUBLE) = floor(TRY_CAST(trim(f[4]) AS DOUBLE))
                   THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS BIGINT) AS dk_id,
         f[3] AS name, f[1] AS position,
         CAST(CASE WHEN TRY_CAST(trim(f[6]) AS DOUBLE) = floor(TRY_CAST(trim(f[6]) AS DOUBLE))
                   THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS INTEGER) AS salary,
         f[7] AS game_info, f[8] AS team, TRY_CAST(trim(f[9]) AS DOUBLE) AS avg_points
  FROM fixed WHERE len(f) = 9
)"""

DRAFTABLES_FROM_SHEETS_SQL = f"WITH {DRAFTABLES_CTE}\nSELECT * FROM draftables"

SHEET_ROSTER_SLOTS_SQL = """WITH firsts AS (
  SELECT sheet_id, slate_id, regexp_split_to_array(body, '\\r?\\n')[1] AS line FROM salary_sheets
),
slots AS (
  SELECT sheet_id, slate_id,
         string_split(CASE WHEN strpos(line, ',,Instructions') > 0
                           THEN substr(line, 1, strpos(line, ',,Instructions') - 1) ELSE line END, ',') AS s
  FROM firsts
)
SELECT sheet_id, slate_id, CAST(x.i AS INTEGER) AS slot_no, x.v AS slot FROM (
  SELECT sheet_id, slate_id, unnest(list_transform(s, lambda v, i: {'v': v, 'i': i})) AS x FROM slots)"""

MONEY_LINES_CTE = f"""
bball AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id) AS rn FROM result_slates WHERE sport = 3)
  WHERE rn = 1
),
valid AS (
  SELECT summary_id, TRY_CAST(json_extract(body, '$.gppAverage') AS DOUBLE) AS gpp,
         TRY_CAST(json_extract(body, '$.cashAverage') AS DOUBLE) AS cash,
         row_number() OVER (PARTITION BY summary_id ORDER BY fetched_at DESC) AS rn
  FROM slate_summaries WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
money_lines AS (
  SELECT b._id AS result_id, b.feed_date AS game_date, b.siteSlateId AS slate_id,
         {SLATE_TYPE_CASE.format(code='b.slateType')} AS slate_type, b.gameCount AS game_count,
         timezone('America/Los_Angeles',
                  CAST(TRY_CAST(replace(b.start, 'Z', '') AS TIMESTAMP) AS TIMESTAMPTZ)) AS start_local,
         coalesce(v.gpp, 0.0) AS gpp_avg, coalesce(v.cash, 0.0) AS cash_avg,
         v.summary_id IS NOT NULL AS has_summary
  FROM bball b LEFT JOIN (SELECT * FROM valid WHERE rn = 1) v ON v.summary_id = b._id
)"""

MONEY_LINES_SQL = f"WITH {MONEY_LINES_CTE}\nSELECT * FROM money_lines"
CASH_LINE_SLATES_SQL = (f"WITH {MONEY_LINES_CTE}\nSELECT result_id, game_date, slate_id, slate_type, "
                        "cash_avg, gpp_avg FROM money_lines WHERE cash_avg >= 100")

PLAYER_SALARY_TREND_SQL = f"""WITH {LOBBY_SLATES_CTE}, {DRAFTABLES_CTE},
classic AS (SELECT DISTINCT slate_id, game_date FROM lobby_slates WHERE slate_type = 'CLASSIC'),
rows AS (
  SELECT c.game_date, d.name, d.slate_id, d.salary, d.avg_points
  FROM draftables d JOIN classic c ON c.slate_id = d.slate_id
),
daily AS (
  SELECT name, game_date, min(salary) AS salary_min, max(salary) AS salary_max,
         max(avg_points) AS avg_points_max, count(DISTINCT slate_id) AS n_slates
  FROM rows GROUP BY name, game_date
)
SELECT *, CAST(salary_max - lag(salary_max) OVER (PARTITION BY name ORDER BY game_date) AS INTEGER)
          AS salary_change
FROM daily"""

MONEY_LINE_REFRESH_SQL = (f"WITH {MONEY_LINES_CTE}\nSELECT result_id, game_date, slate_id, slate_type, "
                          "gpp_avg, cash_avg, has_summary FROM money_lines")

LOBBY_REFRESH_SQL = f"""WITH {LOBBY_SLATES_CTE},
win AS (
  SELECT game_date, snapshot_id FROM (
    SELECT game_date, snapshot_id,
           row_number() OVER (PARTITION BY game_date ORDER BY snapshot_ts DESC, snapshot_id DESC) AS rn
    FROM gd WHERE game_date IS NOT NULL) WHERE rn = 1
)
SELECT c.* EXCLUDE (starts_at) FROM lobby_contests c JOIN win w
  ON w.game_date = c.game_date AND w.snapshot_id = c.snapshot_id"""
