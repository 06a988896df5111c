"""Plain SQL statements of the contest-entry and feed-health jobs, for DuckDB
over the feed tables registered as views under their own names.  Used as
test oracles."""

from slatewise.plans.report_sql import COMPARISON_CTE, PAGE_SCRIPTS_CTE, SITE_RESULTS_CTE
from slatewise.plans.slates_sql import DRAFTABLES_CTE, LOBBY_SLATES_CTE, MONEY_LINES_CTE

ENTRIES_CTE = LOBBY_SLATES_CTE + """,
directory AS (
  SELECT contest_id, game_date, slate_id, starts_at FROM (
    SELECT *, row_number() OVER (PARTITION BY contest_id ORDER BY snapshot_ts DESC, snapshot_id DESC) AS rn
    FROM lobby_contests) WHERE rn = 1
),
uniq_entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM contest_entries) WHERE rn = 1
),
known_entries AS (
  SELECT e.*, d.game_date, d.slate_id, d.starts_at FROM uniq_entries e JOIN directory d USING (contest_id)
),
cells AS (
  SELECT entry_id, entrant, game_date, slate_id, x.v AS slot_value, x.i AS slot_no FROM (
    SELECT entry_id, entrant, game_date, slate_id,
           unnest(list_transform([pg, sg, sf, pf, c, g, f, util], lambda v, i: {'v': v, 'i': i})) AS x
    FROM known_entries)
),
exposure AS (
  SELECT c.entrant, c.game_date, c.slot_value,
         array_to_string(regexp_extract_all(c.slot_value, '(\\S+)')[1:-2], ' ') AS name,
         count(*) AS count, count(*) / max(l.n) AS exposure
  FROM cells c JOIN (SELECT entrant, game_date, count(*) AS n FROM known_entries GROUP BY ALL) l
    USING (entrant, game_date)
  WHERE c.slot_value IS NOT NULL
  GROUP BY c.entrant, c.game_date, c.slot_value
)"""

LINEUP_EXPOSURE_SQL = f"WITH {ENTRIES_CTE}\nSELECT * FROM exposure"

SCORES_CTE = ENTRIES_CTE + "," + SITE_RESULTS_CTE + """,
unique_results AS (
  SELECT game_date, name, min(dk_points) AS dk_points FROM site_results
  GROUP BY game_date, name HAVING count(*) = 1
),
scored_cells AS (
  SELECT c.*, array_to_string(regexp_extract_all(c.slot_value, '(\\S+)')[1:-2], ' ') AS name
  FROM cells c WHERE c.slot_value IS NOT NULL
),
entry_scores AS (
  SELECT e.entry_id, e.contest_id, e.entrant, e.game_date, e.slate_id,
         CAST(count(s.slot_value) AS INTEGER) AS n_players,
         coalesce(sum(coalesce(r.dk_points, 0.0)), 0.0) AS score,
         CAST(count(s.slot_value) - count(r.dk_points) AS INTEGER) AS n_unmatched
  FROM known_entries e
  LEFT JOIN scored_cells s ON s.entry_id = e.entry_id
  LEFT JOIN unique_results r ON r.game_date = e.game_date AND r.name = s.name
  GROUP BY e.entry_id, e.contest_id, e.entrant, e.game_date, e.slate_id
)"""

ENTRY_SCORES_SQL = f"WITH {SCORES_CTE}\nSELECT * EXCLUDE (slate_id) FROM entry_scores"

ENTRANT_MONEY_LINE_HITS_SQL = f"""WITH {SCORES_CTE}, {MONEY_LINES_CTE}
SELECT s.entrant, s.game_date, count(*) AS entries, avg(s.score) AS mean_score,
       count(*) FILTER (WHERE s.score >= m.cash_avg AND m.cash_avg >= 100) AS cash_hits,
       count(*) FILTER (WHERE s.score >= m.gpp_avg AND m.gpp_avg > 0) AS gpp_hits
FROM entry_scores s JOIN money_lines m ON m.slate_id = s.slate_id
GROUP BY s.entrant, s.game_date"""

FIELD_OWNERSHIP_SQL = f"""WITH {SCORES_CTE}, {DRAFTABLES_CTE},
one_draftable AS (
  SELECT slate_id, dk_id, min({{'name': name, 'salary': salary}}) AS d FROM draftables GROUP BY ALL
),
held AS (
  SELECT DISTINCT entry_id, slate_id,
         TRY_CAST(nullif(regexp_extract(slot_value, '\\((\\d+)\\)\\s*$', 1), '') AS BIGINT) AS dk_id
  FROM cells
),
totals AS (SELECT slate_id, count(*) AS n, max(game_date) AS game_date FROM known_entries GROUP BY slate_id),
counts AS (SELECT slate_id, dk_id, count(*) AS count FROM held WHERE dk_id IS NOT NULL GROUP BY ALL)
SELECT c.slate_id, c.dk_id, o.d.name AS name, o.d.salary AS salary, c.count, c.count / t.n AS ownership,
       r.dk_points AS actual
FROM counts c JOIN totals t USING (slate_id)
LEFT JOIN one_draftable o ON o.slate_id = c.slate_id AND o.dk_id = c.dk_id
LEFT JOIN unique_results r ON r.game_date = t.game_date AND r.name = o.d.name"""

ENTRANT_SHARE_TOPK_SQL = f"""WITH {ENTRIES_CTE},
per AS (SELECT game_date, entrant, count(*) AS entries FROM known_entries GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_date ORDER BY entries DESC, entrant ASC) AS rank,
         entries / sum(entries) OVER (PARTITION BY game_date) AS share
  FROM per
)
SELECT game_date, CAST(rank AS INTEGER) AS rank, entrant, entries, share FROM ranked WHERE rank <= 10"""

EXPOSURE_REPORT_SQL = f"""WITH {ENTRIES_CTE}, {COMPARISON_CTE}
SELECT x.game_date, x.name, x.count, x.exposure, c.salary, c.actual, c.vendor, c.gridline, c.five_game,
       c.range_quant, CASE WHEN c.salary <> 0 THEN c.actual / c.salary * 1000 END AS value
FROM exposure x JOIN compared c ON c.game_date = x.game_date AND c.name = x.name
WHERE x.entrant = 'volume_grinder'"""

SLOT_ACCEPTS = """[['PG'], ['SG'], ['SF'], ['PF'], ['C'], ['PG', 'SG'], ['SF', 'PF'],
                   ['PG', 'SG', 'SF', 'PF', 'C']]"""

LINEUP_VALIDITY_AUDIT_SQL = f"""WITH {ENTRIES_CTE}, {DRAFTABLES_CTE},
one_draftable AS (
  SELECT slate_id, dk_id, min({{'name': name, 'salary': salary, 'position': position}}) AS d
  FROM draftables GROUP BY ALL
),
has_sheet AS (SELECT DISTINCT slate_id FROM draftables),
all_cells AS (
  SELECT e.entry_id, x.v AS slot_value, x.i AS slot_no,
         TRY_CAST(nullif(regexp_extract(x.v, '\\((\\d+)\\)\\s*$', 1), '') AS BIGINT) AS dk_id
  FROM (SELECT entry_id, unnest(list_transform([pg, sg, sf, pf, c, g, f, util],
                                               lambda v, i: {{'v': v, 'i': i}})) AS x
        FROM uniq_entries) e
),
looked AS (
  SELECT a.*, o.d AS info, d.game_date IS NOT NULL AS known
  FROM all_cells a
  JOIN uniq_entries u USING (entry_id)
  LEFT JOIN directory d ON d.contest_id = u.contest_id
  LEFT JOIN one_draftable o ON o.slate_id = d.slate_id AND o.dk_id = a.dk_id
),
per_entry AS (
  SELECT entry_id, bool_or(NOT known) AS unknown_contest,
         bool_or(slot_value IS NULL) AS empty_slot,
         bool_or(known AND dk_id IS NOT NULL AND info IS NULL) AS unknown_player,
         count(dk_id) > count(DISTINCT dk_id) AS repeated_player,
         bool_or(known AND info IS NOT NULL AND NOT list_has_any(string_split(info.position, '/'),
                 ({SLOT_ACCEPTS})[slot_no])) AS wrong_position,
         bool_and(known) AND coalesce(sum(info.salary), 0) > 50000 AS over_cap
  FROM looked GROUP BY entry_id
),
flags AS (
  SELECT u.entry_id, u.contest_id, u.entrant, p.*, (d.game_date IS NOT NULL AND u.entered_at > d.starts_at) AS after_lock
  FROM uniq_entries u JOIN per_entry p USING (entry_id) LEFT JOIN directory d ON d.contest_id = u.contest_id
)
SELECT entry_id, contest_id, entrant, reason FROM (
  SELECT entry_id, contest_id, entrant, 'unknown_contest' AS reason FROM flags WHERE unknown_contest
  UNION ALL SELECT entry_id, contest_id, entrant, 'empty_slot' FROM flags WHERE empty_slot
  UNION ALL SELECT entry_id, contest_id, entrant, 'unknown_player' FROM flags WHERE unknown_player
  UNION ALL SELECT entry_id, contest_id, entrant, 'repeated_player' FROM flags WHERE repeated_player
  UNION ALL SELECT entry_id, contest_id, entrant, 'wrong_position' FROM flags WHERE wrong_position
  UNION ALL SELECT entry_id, contest_id, entrant, 'over_cap' FROM flags WHERE over_cap
  UNION ALL SELECT entry_id, contest_id, entrant, 'after_lock' FROM flags WHERE after_lock)"""

FEED_COLUMN_PROFILE_SQL = """WITH cells AS (
  SELECT unnest([
    {'c': 'request_date', 'v': CAST(request_date AS VARCHAR)}, {'c': 'name', 'v': name},
    {'c': 'salary', 'v': CAST(salary AS VARCHAR)}, {'c': 'team', 'v': team},
    {'c': 'position', 'v': position}, {'c': 'opp', 'v': opp},
    {'c': 'ceiling', 'v': CAST(ceiling AS VARCHAR)}, {'c': 'floor', 'v': CAST(floor AS VARCHAR)},
    {'c': 'projection', 'v': CAST(projection AS VARCHAR)}]) AS x
  FROM vendor_lines
),
counts AS (SELECT x.c AS column_name, x.v AS value, count(*) AS n FROM cells WHERE x.v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rn FROM counts),
cols AS (SELECT unnest(['request_date', 'name', 'salary', 'team', 'position', 'opp', 'ceiling', 'floor',
                        'projection']) AS column_name)
SELECT cols.column_name, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS n_values, count(c.value) AS n_distinct,
       max(CASE WHEN c.rn = 1 THEN c.value END) AS top_value,
       max(CASE WHEN c.rn = 1 THEN c.n END) AS top_count
FROM cols LEFT JOIN ranked c USING (column_name) GROUP BY cols.column_name"""

MISSING_FEED_DATES_SQL = """WITH days AS (
  SELECT DISTINCT CAST(try_strptime(game_date, '%b %d, %Y') AS DATE) AS game_date FROM box_scores
  WHERE try_strptime(game_date, '%b %d, %Y') IS NOT NULL
),
present AS (
  SELECT DISTINCT feed_date AS game_date, 'result_slates' AS feed FROM result_slates WHERE sport = 3
  UNION SELECT DISTINCT request_date, 'projection_pages' FROM projection_pages
  UNION SELECT DISTINCT request_date, 'result_pages' FROM result_pages
  UNION SELECT DISTINCT request_date, 'vendor_lines' FROM vendor_lines
  UNION SELECT DISTINCT request_date, 'source_projections' FROM source_projections
),
wanted AS (
  SELECT game_date, unnest(['result_slates', 'projection_pages', 'result_pages', 'vendor_lines',
                            'source_projections']) AS feed FROM days
)
SELECT w.game_date, w.feed FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.game_date = w.game_date AND p.feed = w.feed)"""

FEED_REJECTS_SQL = f"""WITH {PAGE_SCRIPTS_CTE}, {MONEY_LINES_CTE},
snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS rn FROM lobby_snapshots) WHERE rn = 1
),
gd AS (
  SELECT *, list_min(list_transform(groups,
           lambda g: CAST(timezone('America/Los_Angeles', g.starts_at) AS DATE))) AS game_date
  FROM snaps
),
rejects AS (
  SELECT 'projection_pages' AS feed, CAST(page_id AS VARCHAR) AS record_key, request_date AS game_date,
         'invalid_page' AS reason FROM scripted WHERE len(scripts) < 3
  UNION ALL SELECT 'projection_pages', p.player_name, game_date, 'null_import_data'
    FROM vendor_players WHERE p.import_data IS NULL
  UNION ALL SELECT 'lobby_snapshots', CAST(snapshot_id AS VARCHAR), game_date, 'empty_lobby'
    FROM gd WHERE len(contests) = 0 OR len(groups) = 0
  UNION ALL SELECT 'lobby_snapshots', CAST(g.id AS VARCHAR),
         CAST(timezone('America/Los_Angeles', g.starts_at) AS DATE), 'unknown_slate_type'
    FROM (SELECT unnest(groups) AS g FROM gd) WHERE coalesce(g.contest_type_id NOT IN (70, 73, 81, 112), true)
  UNION ALL SELECT 'result_slates', CAST(siteSlateId AS VARCHAR), feed_date, 'unknown_slate_type'
    FROM bball WHERE coalesce(slateType NOT IN (70, 73, 81, 112), true)
  UNION ALL SELECT 'result_slates', result_id, game_date, 'no_summary' FROM money_lines WHERE NOT has_summary
  UNION ALL SELECT 'source_projections', CAST(doc_id AS VARCHAR), request_date, 'unequal_lists'
    FROM source_projections
    WHERE len(list_filter(playerProjectionTableList[1:4],
          lambda t: coalesce(len(t.playerProjectionList), -1) <> len(playerEntryList))) > 0
)
SELECT feed, record_key, min(game_date) AS game_date, reason FROM rejects GROUP BY feed, record_key, reason"""

