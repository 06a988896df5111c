"""Season jobs against their SQL statements, and hand-computed cases."""

import pytest

from slatewise.plans import season, season_sql
from tests.compare import assert_same, duck

CASES = [
    ("game_log", season_sql.GAME_LOG_SQL),
    ("first_game_per_day", season_sql.FIRST_GAME_PER_DAY_SQL),
    ("stat_corrections", season_sql.STAT_CORRECTIONS_SQL),
    ("team_game_totals", season_sql.TEAM_GAME_TOTALS_SQL),
    ("player_profiles", season_sql.PLAYER_PROFILES_SQL),
    ("slate_players", season_sql.SLATE_PLAYERS_SQL),
    ("classic_projections", season_sql.CLASSIC_PROJECTIONS_SQL),
    ("classic_salaries", season_sql.CLASSIC_SALARIES_SQL),
    ("daily_results", season_sql.DAILY_RESULTS_SQL),
    ("season_avg_projection", season_sql.SEASON_AVG_PROJECTION_SQL),
    ("rolling_avg_projection", season_sql.ROLLING_AVG_PROJECTION_SQL),
    ("projection_backfill", season_sql.PROJECTION_BACKFILL_SQL),
    ("matched_projections", season_sql.MATCHED_PROJECTIONS_SQL),
    ("daily_accuracy", season_sql.DAILY_ACCURACY_SQL),
    ("rolling_accuracy_flagship", season_sql.ROLLING_ACCURACY_FLAGSHIP_SQL),
    ("model_accuracy_summary", season_sql.MODEL_ACCURACY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, name, sql, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(season, name)(spark, base), duck(base), sql)
