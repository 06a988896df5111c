"""Approximate jobs against exact answers, and plan shape checks."""

import os

import numpy as np
from pyspark.sql import functions as F
from slatewise.operators import gamelog as gl
from slatewise.plans import  season, slates


def base(folder="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


def test_points_quantiles_within_rank_tolerance(spark):
    b = base()
    approx = {(r["position"], r["month"]): r for r in season.points_quantiles_approx(spark, b).collect()}
    log = season.game_log(spark, b).where(F.col("dkp").isNotNull() & (F.col("minutes") > 0))
    pos = gl.roster_names(spark.read.parquet(os.path.join(b, "roster.parquet"))).select(
        "season", "player_id", F.get(F.split("position", "/"), 0).alias("position"))
    rows = log.join(pos, ["season", "player_id"], "left").select(
        "position", F.trunc("game_date", "month").alias("month"), "dkp").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["position"], r["month"]), []).append(r["dkp"])
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert approx[key]["n"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo = values[max(int(np.floor((q - 0.01) * n)) - 1, 0)]
            hi = values[min(int(np.ceil((q + 0.01) * n)), n - 1)]
            assert lo <= approx[key][col] <= hi, (key, col)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns(spark):
    b = base("sf0.001")
    plan = season.player_profiles(spark, b)._jdf.queryExecution().executedPlan().toString()
    scans = [line.split("[", 1)[1].split("]", 1)[0] for line in plan.split("\n") if "FileScan parquet [" in line]
    box = [s for s in scans if "fetched_at" in s]
    assert box and all("plus_minus" not in s and "fga" not in s for s in box)


def test_repartitioning_never_changes_a_result(spark):
    b = base("sf0.001")
    box = spark.read.parquet(os.path.join(b, "box_scores.parquet"))
    roster = spark.read.parquet(os.path.join(b, "roster.parquet"))
    one = sorted(map(tuple, gl.game_log(box, roster).collect()))
    many = sorted(map(tuple, gl.game_log(box.repartition(7, "fetched_at"), roster.repartition(3)).collect()))
    assert one == many
