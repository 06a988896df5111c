"""Contest-entry jobs: exposure, ownership, scores, audits and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import entries as en
from slatewise.operators import lobby as lb
from slatewise.operators.lineup_search import DEFAULT_CAP
from slatewise.plans import report, slates
from slatewise.session import ensure_rdd_checkpoint_dir
from slatewise.sources.tables import read_feed

HOT_ENTRANT = "volume_grinder"


def contest_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per basketball contest: game day, slate and start instant."""
    contests = lb.lobby_contests(read_feed(spark, base_dir, "lobby_snapshots"), with_start=True)
    return lb.contest_directory(contests)


def _entries(spark, base_dir):
    return read_feed(spark, base_dir, "contest_entries")


def lineup_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entrant and game day: how many lineups hold each player and the share."""
    return en.lineup_exposure(_entries(spark, base_dir), contest_directory(spark, base_dir))


def entry_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual score of every contest entry."""
    return en.entry_scores(_entries(spark, base_dir), contest_directory(spark, base_dir),
                           report.site_results(spark, base_dir))


def contest_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each entry finished in its contest, and how far behind the winner."""
    ensure_rdd_checkpoint_dir(spark)
    return en.contest_standings(entry_scores(spark, base_dir).checkpoint())


def lineup_duplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many rivals entered the same eight players, or all but one, and would share the prize."""
    return en.lineup_duplication(_entries(spark, base_dir))


def entrant_money_line_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per entrant and game day: entries, mean score and money-line hits."""
    scores = en.entry_scores(_entries(spark, base_dir), contest_directory(spark, base_dir),
                             report.site_results(spark, base_dir), keep_slate=True)
    return en.entrant_money_line_hits(scores, slates.money_lines(spark, base_dir))


def field_ownership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per slate and draftable: share of all entries holding the player."""
    return en.field_ownership(_entries(spark, base_dir), contest_directory(spark, base_dir),
                              slates.draftables_from_sheets(spark, base_dir),
                              report.site_results(spark, base_dir))


def lineup_validity_audit(spark: SparkSession, base_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Invalid entered lineups with the reasons they fail."""
    return en.audit_lineups(_entries(spark, base_dir), contest_directory(spark, base_dir),
                            slates.draftables_from_sheets(spark, base_dir), cap)


def entrant_share_topk(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per game day, the k entrants with most entries and their share."""
    return en.entrant_share_topk(_entries(spark, base_dir), contest_directory(spark, base_dir), k)


def entrant_distinct_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct entrants per game day and per contest."""
    return en.entrant_distinct_approx(_entries(spark, base_dir), contest_directory(spark, base_dir))


def exposure_report(spark: SparkSession, base_dir: str, entrant: str = HOT_ENTRANT) -> DataFrame:
    """The hot entrant's exposures beside salary, actual points, projections and value."""
    return en.exposure_report(lineup_exposure(spark, base_dir), report.source_comparison(spark, base_dir),
                              entrant)
