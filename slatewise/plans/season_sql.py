"""Plain SQL statements of the season jobs, written for DuckDB over the feed
tables registered as views under their own names.  They state each result
independently of the Spark plans (row-by-row joins instead of windows and
as-of expansion) and serve as test oracles."""

# The current box-score line per (player_id, game_id).
CURRENT_LINES_CTE = """
current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT b.*, row_number() OVER (
      PARTITION BY player_id, game_id
      ORDER BY fetched_at DESC NULLS LAST, pts DESC NULLS LAST, reb DESC NULLS LAST,
               ast DESC NULLS LAST, "min" DESC NULLS LAST, fg3m DESC NULLS LAST,
               stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST) AS rn
    FROM box_scores b) WHERE rn = 1
)"""

# Site points of a line aliased l, with the double count dc.
DKP_EXPR = """(l.pts * 1.0 + l.fg3m * 0.5 + l.reb * 1.25 + l.ast * 1.5 + l.stl * 2.0
     + l.blk * 2.0 - l.tov * 0.5
     + CASE WHEN l.dc >= 2 THEN 1.5 ELSE 0.0 END + CASE WHEN l.dc >= 3 THEN 3.0 ELSE 0.0 END)"""

DC_EXPR = """(CASE WHEN coalesce(pts, 0) >= 10 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(reb, 0) >= 10 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(ast, 0) >= 10 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(stl, 0) >= 10 THEN 1 ELSE 0 END
   + CASE WHEN coalesce(blk, 0) >= 10 THEN 1 ELSE 0 END)"""

GAME_LOG_CTE = CURRENT_LINES_CTE + f""",
roster_names AS (
  SELECT season, player_id,
         trim(regexp_replace(arg_max(name, listed_at), '\\s+', ' ', 'g')) AS name
  FROM roster GROUP BY season, player_id
),
parsed AS (
  SELECT c.*, CAST(try_strptime(c.game_date, '%b %d, %Y') AS DATE) AS gdate, {DC_EXPR} AS dc
  FROM current_lines c
),
game_log AS (
  SELECT l.season, l.season_type, l.player_id, r.name, l.game_id, l.gdate AS game_date,
         l."min" AS minutes, l.pts, l.fg3m, l.reb, l.ast, l.stl, l.blk, l.tov,
         CAST(l.dc AS INTEGER) AS double_count, CAST({DKP_EXPR} AS DOUBLE) AS dkp
  FROM parsed l JOIN roster_names r ON l.season = r.season AND l.player_id = r.player_id
  WHERE l.gdate IS NOT NULL
)"""

GAME_LOG_SQL = f"WITH {GAME_LOG_CTE}\nSELECT * FROM game_log"

FIRST_GAME_CTE = GAME_LOG_CTE + """,
first_game_per_day AS (
  SELECT game_date, name, player_id, game_id, dkp, minutes, pts, ast, reb, stl, blk, tov
  FROM (SELECT *, row_number() OVER (PARTITION BY game_date, name ORDER BY game_id, player_id) rn
        FROM game_log) WHERE rn = 1
)"""

FIRST_GAME_PER_DAY_SQL = f"WITH {FIRST_GAME_CTE}\nSELECT * FROM first_game_per_day"

PLAYER_PROFILES_SQL = f"""WITH {GAME_LOG_CTE},
g AS (SELECT *, CASE WHEN minutes <> 0 THEN dkp / minutes END AS dkpm FROM game_log)
SELECT season, player_id, max(name) AS name, count(*) AS games, avg(dkp) AS dkp_mean,
       CASE WHEN avg(dkp) <> 0 THEN stddev_samp(dkp) / avg(dkp) END AS dkp_cv,
       avg(dkpm) AS dkpm_mean,
       CASE WHEN avg(dkpm) <> 0 THEN stddev_samp(dkpm) / avg(dkpm) END AS dkpm_cv
FROM g GROUP BY season, player_id"""

STAT_CORRECTIONS_SQL = f"""WITH versions AS (
  SELECT player_id, game_id, count(*) AS n_versions FROM (
    SELECT DISTINCT player_id, game_id, "min", pts, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb,
           reb, ast, stl, blk, tov, pf, plus_minus FROM box_scores)
  GROUP BY player_id, game_id HAVING count(*) >= 2
),
ordered AS (
  SELECT b.*, {DC_EXPR} AS dc,
    row_number() OVER (PARTITION BY player_id, game_id ORDER BY fetched_at DESC NULLS LAST,
      pts DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, "min" DESC NULLS LAST,
      fg3m DESC NULLS LAST, stl DESC NULLS LAST, blk DESC NULLS LAST, tov DESC NULLS LAST) AS rn_last,
    row_number() OVER (PARTITION BY player_id, game_id ORDER BY fetched_at ASC NULLS FIRST,
      pts ASC NULLS FIRST, reb ASC NULLS FIRST, ast ASC NULLS FIRST, "min" ASC NULLS FIRST,
      fg3m ASC NULLS FIRST, stl ASC NULLS FIRST, blk ASC NULLS FIRST, tov ASC NULLS FIRST) AS rn_first
  FROM box_scores b
),
scored AS (SELECT l.*, CAST({DKP_EXPR} AS DOUBLE) AS dkp FROM ordered l)
SELECT v.player_id, v.game_id, f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       v.n_versions, f.dkp AS first_dkp, l.dkp AS last_dkp, l.dkp - f.dkp AS delta_dkp
FROM versions v
JOIN scored f ON f.player_id = v.player_id AND f.game_id = v.game_id AND f.rn_first = 1
JOIN scored l ON l.player_id = v.player_id AND l.game_id = v.game_id AND l.rn_last = 1"""

TEAM_GAME_TOTALS_SQL = f"""WITH {CURRENT_LINES_CTE},
lines AS (
  SELECT c.*, CAST(try_strptime(c.game_date, '%b %d, %Y') AS DATE) AS gdate, {DC_EXPR} AS dc,
         regexp_extract(matchup, '^(.*?) (?:vs\\.|@) (.*)$', 1) AS team,
         regexp_extract(matchup, '^(.*?) (?:vs\\.|@) (.*)$', 2) AS opponent,
         contains(matchup, ' vs. ') AS home
  FROM current_lines c
  WHERE regexp_matches(matchup, '^(.*?) (?:vs\\.|@) (.*)$')
),
scored AS (SELECT l.*, {DKP_EXPR} AS dkp FROM lines l WHERE gdate IS NOT NULL),
totals AS (
  SELECT game_id, team, min(gdate) AS game_date, min(opponent) AS opponent, bool_or(home) AS home,
         count(*) AS players, CAST(coalesce(sum(pts), 0) AS BIGINT) AS pts, sum(dkp) AS dkp,
         CASE WHEN sum(CASE WHEN wl = 'W' THEN 1 ELSE 0 END) > sum(CASE WHEN wl = 'L' THEN 1 ELSE 0 END)
              THEN 'W' ELSE 'L' END AS wl
  FROM scored GROUP BY game_id, team
)
SELECT t.game_id, t.team, t.game_date, t.opponent, t.home, t.players, t.pts, t.dkp, t.wl,
       CASE WHEN o.pts IS NULL THEN NULL
            ELSE (t.pts > o.pts AND t.wl = 'W') OR (t.pts < o.pts AND t.wl = 'L') END AS wl_consistent
FROM totals t LEFT JOIN totals o ON o.game_id = t.game_id AND o.team = t.opponent"""

SLATE_PLAYERS_CTE = """
bball AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id) rn FROM result_slates WHERE sport = 3)
  WHERE rn = 1
),
slate_players AS (
  SELECT _id AS result_id, feed_date AS game_date, siteSlateId AS slate_id,
         CASE slateType WHEN 70 THEN 'CLASSIC' WHEN 73 THEN 'TIERS' WHEN 81 THEN 'SHOWDOWN'
                        WHEN 112 THEN 'IN_GAME_SHOWDOWN' END AS slate_type,
         p.name AS name, p.dkName AS dk_name, p.salary AS salary, p.slatePosition AS position,
         p.team AS team, p.opponent AS opponent, p.scheduleId AS schedule_id,
         coalesce(p.projectedFpts, 0.0) AS projected_fpts
  FROM (SELECT *, unnest(slatePlayers) AS p FROM bball)
),
classic_projections AS (
  SELECT DISTINCT 'vendor' AS model, game_date, name, projected_fpts AS proj, salary
  FROM slate_players WHERE slate_type = 'CLASSIC'
),
classic_salaries AS (
  SELECT DISTINCT game_date, name, salary FROM slate_players
  WHERE slate_type = 'CLASSIC' AND salary IS NOT NULL
)"""

SLATE_PLAYERS_SQL = f"WITH {SLATE_PLAYERS_CTE}\nSELECT * FROM slate_players"
CLASSIC_PROJECTIONS_SQL = f"WITH {SLATE_PLAYERS_CTE}\nSELECT * FROM classic_projections"
CLASSIC_SALARIES_SQL = f"WITH {SLATE_PLAYERS_CTE}\nSELECT * FROM classic_salaries"

DAILY_RESULTS_CTE = FIRST_GAME_CTE + "," + SLATE_PLAYERS_CTE + """,
daily_results AS (
  SELECT f.game_date, f.name, s.salary, f.dkp, f.minutes, f.pts, f.ast, f.reb, f.stl, f.blk, f.tov
  FROM first_game_per_day f LEFT JOIN classic_salaries s
    ON s.game_date = f.game_date AND s.name = f.name
  WHERE f.game_date IN (SELECT game_date FROM classic_salaries)
)"""

DAILY_RESULTS_SQL = f"WITH {DAILY_RESULTS_CTE}\nSELECT * FROM daily_results"

# Every date of [first game date, last game date + 1 day), paired with every
# earlier game of the same season, by brute force.
HISTORY_CTE = """,
dates AS (
  SELECT CAST(d AS DATE) AS d FROM (
    SELECT unnest(generate_series(CAST(min(game_date) AS TIMESTAMP),
                                  CAST(max(game_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
    FROM game_log)
),
history AS (
  SELECT d.d AS game_date, g.season, g.player_id, g.name, g.dkp,
         row_number() OVER (PARTITION BY d.d, g.season, g.player_id
                            ORDER BY g.game_date DESC, g.game_id DESC) AS back
  FROM dates d JOIN game_log g ON g.game_date < d.d
)"""

SEASON_AVG_CTE = """,
season_avg AS (
  SELECT 'season_avg' AS model, game_date, season, player_id, max(name) AS name, avg(dkp) AS proj
  FROM history GROUP BY game_date, season, player_id
)"""

ROLLING_AVG_CTE = """,
rolling_avg AS (
  SELECT 'rolling_avg_5' AS model, game_date, season, player_id, max(name) AS name, avg(dkp) AS proj
  FROM history WHERE back <= 5 GROUP BY game_date, season, player_id
)"""

SEASON_AVG_PROJECTION_SQL = (f"WITH {GAME_LOG_CTE}{HISTORY_CTE}{SEASON_AVG_CTE}\n"
                             "SELECT * FROM season_avg")
ROLLING_AVG_PROJECTION_SQL = (f"WITH {GAME_LOG_CTE}{HISTORY_CTE}{ROLLING_AVG_CTE}\n"
                              "SELECT * FROM rolling_avg")

BACKFILL_CTE = (DAILY_RESULTS_CTE.replace("WITH ", "") + HISTORY_CTE + SEASON_AVG_CTE
                + ROLLING_AVG_CTE + """,
backfill AS (
  SELECT model, game_date, name, proj FROM season_avg
  UNION ALL SELECT model, game_date, name, proj FROM rolling_avg
  UNION ALL SELECT model, game_date, name, proj FROM classic_projections
    WHERE game_date >= (SELECT min(game_date) FROM game_log)
      AND game_date <= (SELECT max(game_date) FROM game_log)
),
matched AS (
  SELECT b.model, b.game_date, b.name, b.proj, r.dkp, r.salary
  FROM backfill b JOIN daily_results r ON r.game_date = b.game_date AND r.name = b.name
),
accuracy AS (
  SELECT m.model, m.game_date, count(*) AS n,
    sqrt(coalesce(sum((proj - dkp) ^ 2), 0) / count(*)) AS rmse,
    sqrt(coalesce(sum((proj - dkp) ^ 2), 0) / count(*)) / nullif(avg(dkp), 0) AS nrmse,
    coalesce(sum(abs(proj - dkp)), 0) / count(*) AS mae,
    coalesce(sum(abs(proj - dkp)), 0) / count(*) / nullif(avg(dkp), 0) AS nmae,
    sum(proj) / nullif(sum(dkp), 0) AS total_ratio,
    count(*) / max(t.results) AS coverage,
    1 - sum((proj - dkp) ^ 2) / nullif(var_pop(dkp) * count(dkp), 0) AS r2
  FROM matched m JOIN (SELECT game_date, count(*) AS results FROM daily_results GROUP BY game_date) t
    ON t.game_date = m.game_date
  GROUP BY m.model, m.game_date
)""")

PROJECTION_BACKFILL_SQL = f"WITH {BACKFILL_CTE}\nSELECT * FROM backfill"
MATCHED_PROJECTIONS_SQL = f"WITH {BACKFILL_CTE}\nSELECT * FROM matched"
DAILY_ACCURACY_SQL = f"WITH {BACKFILL_CTE}\nSELECT * FROM accuracy"
ROLLING_ACCURACY_FLAGSHIP_SQL = (f"WITH {BACKFILL_CTE}\n"
                                 "SELECT * FROM accuracy WHERE model = 'rolling_avg_5'")
MODEL_ACCURACY_SUMMARY_SQL = f"""WITH {BACKFILL_CTE}
SELECT model, count(*) AS n_days, avg(rmse) AS rmse, avg(nrmse) AS nrmse, avg(mae) AS mae,
       avg(nmae) AS nmae, avg(total_ratio) AS total_ratio, avg(coverage) AS coverage, avg(r2) AS r2
FROM accuracy GROUP BY model"""
