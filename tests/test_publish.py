"""Written outputs: partition replacement and model validation before writing."""

import os
import tempfile

import pytest

from slatewise.plans import publish


def test_unknown_model_writes_nothing(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="proj-"), "p")
    with pytest.raises(ValueError):
        publish.publish_projections(spark, sf001, out, models=("season_avg", "magic"))
    assert not os.path.exists(out)
    with pytest.raises(ValueError):
        publish.publish_projections(spark, sf001, out, models=("rolling_avg_0",))


def test_game_log_rerun_replaces_only_its_dates(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="log-"), "g")
    publish.publish_game_log(spark, sf001, out)
    full = spark.read.parquet(out).count()
    publish.publish_game_log(spark, sf001, out, start="2030-11-01", end="2030-11-08")
    assert spark.read.parquet(out).count() == full


def test_entry_audit_splits_entries(spark, sf001):
    folder = tempfile.mkdtemp(prefix="audit-")
    publish.publish_entry_audit(spark, sf001, f"{folder}/q", f"{folder}/v")
    bad = {r["entry_id"] for r in spark.read.parquet(f"{folder}/q").collect()}
    good = {r["entry_id"] for r in spark.read.parquet(f"{folder}/v").collect()}
    entries = {r["entry_id"] for r in spark.read.parquet(os.path.join(sf001, "contest_entries.parquet")).collect()}
    assert not (bad & good) and bad | good == entries


def test_a_season_published_by_ranges_equals_one_published_at_once(spark, sf001):
    folder = tempfile.mkdtemp(prefix="season-")
    found = lambda *a, **k: {(r.table_name, r.game_date): r.n_rows for r in publish.season_publish(spark, sf001, *a, **k).collect()}
    whole = found(folder=f"{folder}/whole")
    jobs = publish.PUBLISHED | publish.KEPT_BY_STREAMS
    assert {name for name, _ in whole} == set(jobs)
    for name in ("game_log", "site_results", "draft_board_refresh"):
        rows = jobs[name](spark, sf001).groupBy("game_date").count().collect()
        assert {r.game_date: r["count"] for r in rows} == {d: n for (t, d), n in whole.items() if t == name}
    # The ranges share a fortnight, which the second run publishes again.
    early, late = found(end="2030-12-29", folder=f"{folder}/parts"), found(start="2030-12-15", folder=f"{folder}/parts")
    assert early and late and early | late == {k: n for k, n in whole.items() if k[1]}
    log = jobs["game_log"](spark, sf001)
    kept = publish.published_table(spark, f"{folder}/parts", "game_log", log).rows()
    assert kept.exceptAll(log).isEmpty() and log.exceptAll(kept).isEmpty()


def test_dates_without_rows_any_more_go(spark):
    table = publish.published_table(spark, tempfile.mkdtemp(prefix="dated-"), "t", spark.createDataFrame([], "n int, game_date date"))
    rows = spark.sql("select 1 as n, date'2031-01-01' as game_date union all select 2, date'2031-01-02' union all select 3, null")
    table.replace(rows, table.rows())
    assert {r.n for r in table.rows().collect()} == {1, 2, 3}
    table.replace(rows.where("n = 2"), publish._within(table.rows(), end="2031-01-03"))
    assert {r.n for r in table.rows().collect()} == {2, 3}
    table.replace(rows.where("n = 2"), table.rows())
    assert {r.n for r in table.rows().collect()} == {2}
