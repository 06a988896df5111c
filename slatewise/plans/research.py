"""Jobs for choosing players: records, learned projections, blended sources, teammates and names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import gamelog as gl
from slatewise.operators import lineups as lu
from slatewise.operators import matchups as mu
from slatewise.operators import regression as rg
from slatewise.operators import report as rp
from slatewise.operators import research as rs
from slatewise.operators.crosswalk import player_crosswalk as crosswalk
from slatewise.plans import report, season, slates
from slatewise.session import ensure_rdd_checkpoint_dir
from slatewise.sources.tables import read_feed


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scored game log with each game's matchup."""
    return gl.game_log(read_feed(spark, base_dir, "box_scores"), read_feed(spark, base_dir, "roster"), extra=("matchup",))


def learned_projection(spark: SparkSession, base_dir: str, penalty: float = 1.0) -> DataFrame:
    """Points of every game after the first month, projected by a model learned from the months before."""
    return rg.learned_projection(_games(spark, base_dir), penalty)


def source_blend(spark: SparkSession, base_dir: str, penalty: float = 1.0) -> DataFrame:
    """For every day, the mix of the five projection sources that fitted all earlier days best."""
    ensure_rdd_checkpoint_dir(spark)
    compared = report.source_comparison(spark, base_dir).checkpoint()
    return rg.source_blend(compared, rp.source_scorecard(rp.projection_errors(compared)), rp.SOURCES, penalty)


def slate_research_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each draftable player's salary beside the player's record before the game day."""
    players = lu.draftables_for_slates(slates.draftables_from_sheets(spark, base_dir), lu.classic_slates(slates.lobby_slates(spark, base_dir)))
    return rs.slate_research_sheet(players, season.game_log(spark, base_dir))


def teammate_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which teammates score well in the same games."""
    return rs.teammate_correlation(_games(spark, base_dir))


def opponent_difficulty(spark: SparkSession, base_dir: str, penalty: float = 1.0) -> DataFrame:
    """How many points more or fewer each position scores against each opponent, the players' own level aside."""
    return mu.opponent_difficulty(_games(spark, base_dir), read_feed(spark, base_dir, "roster"), penalty)


def absence_boost(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more each player scores and plays when a certain teammate is out."""
    return mu.absence_boost(_games(spark, base_dir))


def player_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of a name in six feeds with the roster player it stands for."""
    feeds = {
        "vendor_line_projections": report.vendor_line_projections, "slate_players": season.slate_players,
        "source_projection_rows": report.source_projection_rows, "site_results": report.site_results,
        "draftables_from_sheets": slates.draftables_from_sheets, "vendor_page_projections": report.vendor_page_projections}
    names = [job(spark, base_dir).select(F.lit(feed).alias("feed"), "name").distinct() for feed, job in feeds.items()]
    return crosswalk(reduce(DataFrame.unionByName, names), read_feed(spark, base_dir, "roster"))
