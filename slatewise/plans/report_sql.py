"""Plain SQL statements of the page-parsing and daily-report jobs, for DuckDB
over the feed tables registered as views under their own names.  Used as
test oracles."""

PAGE_SCRIPTS_CTE = """
scripted AS (
  SELECT page_id, request_date,
         regexp_extract_all(regexp_extract(body, '(?s)<section class="pag bdy"[^>]*>(.*?)</section>', 1),
                            '(?s)<script[^>]*>(.*?)</script>', 1) AS scripts
  FROM projection_pages
),
valid_pages AS (SELECT * FROM scripted WHERE len(scripts) >= 3),
player_payload AS (
  SELECT page_id, request_date,
         regexp_replace(regexp_extract(regexp_split_to_array(scripts[3], '\\r?\\n')[3], '^[^=]*=(.*)$', 1),
                        '[;\\s]+$', '') AS payload
  FROM valid_pages
),
vendor_players AS (
  SELECT page_id, request_date AS game_date, unnest(from_json(payload,
    '[{"player_name":"VARCHAR","team":"VARCHAR","import_data":[{"fpts":"DOUBLE","slate":"VARCHAR","salary":"INTEGER"}]}]')) AS p
  FROM player_payload WHERE json_valid(payload)
)"""

VENDOR_PAGE_PROJECTIONS_SQL = f"""WITH {PAGE_SCRIPTS_CTE}
SELECT page_id, game_date, p.player_name AS name, p.import_data[1].fpts AS projection
FROM vendor_players WHERE len(p.import_data) > 0"""

VENDOR_PAGE_SLATES_SQL = f"""WITH {PAGE_SCRIPTS_CTE},
slate_payload AS (
  SELECT page_id,
         regexp_replace(regexp_extract(regexp_split_to_array(scripts[2], '\\r?\\n')[5], '^\\s*slates:\\s*(.*)$', 1),
                        ',\\s*$', '') AS payload
  FROM valid_pages
),
entries AS (
  SELECT page_id, payload, unnest(json_keys(payload)) AS k
  FROM slate_payload WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
)
SELECT page_id, k AS slate_name,
       TRY_CAST(json_extract_string(payload, '$."' || k || '".date') AS DATE) AS slate_date,
       CASE WHEN k = 'All Games' THEN CAST(0 AS BIGINT)
            ELSE TRY_CAST(json_extract_string(payload, '$."' || k || '".importId') AS BIGINT) END AS import_id
FROM entries"""

SITE_RESULTS_CTE = """
pre AS (
  SELECT page_id,
    replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      regexp_replace(regexp_extract(body, '(?s)<pre[^>]*>(.*)</pre>', 1), '<[^>]*>', '', 'g'),
      '&#39;', ''''), '&#039;', ''''), '&#x27;', ''''), '&apos;', ''''), '&quot;', '"'), '&#34;', '"'),
      '&lt;', '<'), '&gt;', '>'), '&nbsp;', ' '), '&amp;', '&') AS txt
  FROM result_pages
),
kept AS (
  SELECT page_id, list_filter(list_transform(regexp_split_to_array(txt, '\\r?\\n'),
                                             lambda l: string_split(l, ';')),
                              lambda a: len(a) = 14) AS rows
  FROM pre
),
bound AS (
  SELECT page_id, rows[1] AS h, unnest(rows[2:]) AS r FROM kept WHERE len(rows) >= 2
),
site_results AS (
  SELECT page_id,
    CAST(try_strptime(r[list_position(h, 'Date')], '%Y%m%d') AS DATE) AS game_date,
    CASE WHEN len(string_split(r[list_position(h, 'Name')], ',')) >= 2
         THEN trim(string_split(r[list_position(h, 'Name')], ',')[2] || ' '
                   || string_split(r[list_position(h, 'Name')], ',')[1])
         ELSE r[list_position(h, 'Name')] END AS name,
    TRY_CAST(trim(r[list_position(h, 'DK Pts')]) AS DOUBLE) AS dk_points,
    CAST(CASE WHEN TRY_CAST(trim(r[list_position(h, 'DK Salary')]) AS DOUBLE)
                   = floor(TRY_CAST(trim(r[list_position(h, 'DK Salary')]) AS DOUBLE))
              THEN TRY_CAST(trim(r[list_position(h, 'DK Salary')]) AS DOUBLE) END AS INTEGER) AS salary
  FROM bound
)"""

SITE_RESULTS_SQL = f"WITH {SITE_RESULTS_CTE}\nSELECT * FROM site_results"

SOURCE_ROWS_CTE = """
aligned AS (
  SELECT doc_id, request_date AS game_date, playerEntryList AS players,
         playerProjectionTableList[1:4] AS tables
  FROM source_projections
  WHERE len(list_filter(playerProjectionTableList[1:4],
        lambda t: coalesce(len(t.playerProjectionList), -1) <> len(playerEntryList))) = 0
),
by_table AS (SELECT doc_id, game_date, players, unnest(tables) AS t FROM aligned),
source_rows AS (
  SELECT doc_id, game_date, CAST(i - 1 AS INTEGER) AS player_no,
         players[i].firstName || ' ' || players[i].lastName AS name, t.title AS source,
         t.playerProjectionList[i].value AS projection
  FROM (SELECT *, unnest(generate_series(1, len(players))) AS i FROM by_table)
),
source_wide AS (
  SELECT doc_id, CAST(i - 1 AS INTEGER) AS player_no, game_date,
         players[i].firstName || ' ' || players[i].lastName AS name,
         tables[list_position(list_transform(tables, lambda t: t.title), 'Gridline Model Projection')].playerProjectionList[i].value AS gridline,
         tables[list_position(list_transform(tables, lambda t: t.title), 'Five Game Average')].playerProjectionList[i].value AS five_game,
         tables[list_position(list_transform(tables, lambda t: t.title), 'Range Quant Forecast')].playerProjectionList[i].value AS range_quant,
         tables[list_position(list_transform(tables, lambda t: t.title), 'Season Average Baseline')].playerProjectionList[i].value AS season_baseline
  FROM (SELECT *, unnest(generate_series(1, len(players))) AS i FROM aligned)
)"""

SOURCE_PROJECTION_ROWS_SQL = f"WITH {SOURCE_ROWS_CTE}\nSELECT * FROM source_rows"
SOURCE_PROJECTION_WIDE_SQL = f"WITH {SOURCE_ROWS_CTE}\nSELECT * FROM source_wide"

VENDOR_LINES_CTE = """
vendor_typed AS (
  SELECT DISTINCT request_date AS game_date, name, salary, team, position, opp, ceiling, floor, projection
  FROM vendor_lines
)"""

VENDOR_LINE_PROJECTIONS_SQL = f"WITH {VENDOR_LINES_CTE}\nSELECT * FROM vendor_typed"

COMPARISON_CTE = SITE_RESULTS_CTE + "," + SOURCE_ROWS_CTE + "," + VENDOR_LINES_CTE + """,
compared AS (
  SELECT s.game_date, s.name, coalesce(s.dk_points, 0.0) AS actual, coalesce(v.salary, 0) AS salary,
         coalesce(v.projection, 0.0) AS vendor, coalesce(w.gridline, 0.0) AS gridline,
         coalesce(w.five_game, 0.0) AS five_game, coalesce(w.range_quant, 0.0) AS range_quant,
         coalesce(w.season_baseline, 0.0) AS season_baseline
  FROM site_results s
  JOIN vendor_typed v ON v.game_date = s.game_date AND v.name = s.name
  JOIN source_wide w ON w.game_date = s.game_date AND w.name = s.name
),
errors AS (
  SELECT game_date, name, source, actual, projection, salary,
         abs(actual - projection) AS abs_error, (actual - projection) ^ 2 AS sq_error,
         CASE WHEN actual <> 0 THEN abs(actual - projection) / actual END AS rel_error
  FROM (
    SELECT game_date, name, 'vendor' AS source, actual, vendor AS projection, salary FROM compared
    UNION ALL SELECT game_date, name, 'gridline', actual, gridline, salary FROM compared
    UNION ALL SELECT game_date, name, 'five_game', actual, five_game, salary FROM compared
    UNION ALL SELECT game_date, name, 'range_quant', actual, range_quant, salary FROM compared
    UNION ALL SELECT game_date, name, 'season_baseline', actual, season_baseline, salary FROM compared)
)"""

SOURCE_COMPARISON_SQL = f"WITH {COMPARISON_CTE}\nSELECT * FROM compared"
PROJECTION_ERRORS_SQL = f"WITH {COMPARISON_CTE}\nSELECT * FROM errors"

SOURCE_SCORECARD_SQL = f"""WITH {COMPARISON_CTE}
SELECT game_date, source, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(sq_error)) AS rmse,
       sum(actual) / nullif(sum(projection), 0) AS ratio
FROM errors GROUP BY game_date, source"""

WEIGHTED_SCORECARD_SQL = f"""WITH {COMPARISON_CTE}
SELECT game_date, source,
       sum(salary * abs_error) / nullif(sum(salary), 0) AS w_mae,
       sqrt(sum(salary * sq_error) / nullif(sum(salary), 0)) AS w_rmse,
       sum(salary * actual) / nullif(sum(salary * projection), 0) AS w_ratio
FROM errors GROUP BY game_date, source"""

BEST_VALUE_SQL = f"""WITH {COMPARISON_CTE},
ranked AS (
  SELECT *, actual / salary * 1000 AS value,
         row_number() OVER (PARTITION BY game_date ORDER BY actual / salary DESC, name ASC, salary DESC,
                            actual DESC, vendor, gridline, five_game, range_quant, season_baseline) AS rank
  FROM compared WHERE salary > 0
)
SELECT game_date, CAST(rank AS INTEGER) AS rank, name, salary, actual, value, vendor, gridline, five_game,
       range_quant, season_baseline
FROM ranked WHERE rank <= 10"""

WORST_VALUE_SQL = f"""WITH {COMPARISON_CTE},
ranked AS (
  SELECT *, CASE WHEN salary <> 0 THEN actual / salary * 1000 END AS value FROM compared
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_date ORDER BY value ASC NULLS LAST, salary DESC,
                               name ASC, actual ASC) AS rank FROM ranked
)
SELECT game_date, CAST(rank AS INTEGER) AS rank, name, salary, actual, value FROM numbered WHERE rank <= 10"""

TOP_HITS_SQL = f"""WITH {COMPARISON_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, source ORDER BY rel_error ASC NULLS LAST, name ASC,
                               abs_error ASC, projection ASC) AS rank
  FROM errors WHERE NOT (actual = 0 AND projection = 0)
)
SELECT game_date, source, CAST(rank AS INTEGER) AS rank, name, actual, projection, rel_error
FROM numbered WHERE rank <= 10"""

TOP_MISSES_SQL = f"""WITH {COMPARISON_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_date, source ORDER BY
              (actual = 0 AND projection <> 0) DESC,
              CASE WHEN actual = 0 AND projection <> 0 THEN projection END DESC NULLS LAST,
              rel_error DESC NULLS LAST, name ASC, projection ASC) AS rank
  FROM errors
)
SELECT game_date, source, CAST(rank AS INTEGER) AS rank, name, actual, projection, rel_error
FROM numbered WHERE rank <= 10"""
