"""Physical-plan checks: core jobs stay in generated JVM code, with no Python
evaluation, Cartesian products or nested-loop joins."""

import re

import pytest

from kickstat.operators import history as H
from kickstat.plans import features, reports
from kickstat.plans.match_table import load_match_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df, run: bool = True) -> str:
    """The physical plan; after running, adaptive execution shows its final stages."""
    if run:
        df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["backtest", "decayed_team_form", "league_averages", "season_standings"])
def test_core_plans(spark, small_dir, name):
    if name == "backtest":
        df = reports.backtest_job(spark, small_dir)
    elif name == "decayed_team_form":
        df = features.decayed_team_form_job(spark, small_dir)
    elif name == "league_averages":
        df = features.league_averages_job(spark, small_dir)
    else:
        df = reports.season_standings_job(spark, small_dir)
    plan = _plan(df)
    for word in FORBIDDEN:
        assert word not in plan, word
    assert "isFinalPlan=true" in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_team_windows_are_partitioned(spark, small_dir):
    m = features.saved_match_table(spark, small_dir)
    plan = _plan(H.team_windows(m, 40, 8), run=False)
    plain = re.sub(r"#\d+L?", "", plan)
    assert "hashpartitioning(league_id, team" in plain
    assert "SinglePartition" not in plain


def test_windows_are_not_shuffled_row_by_row(spark, small_dir):
    """What a window lists is spread out after the last shuffle, so a shuffle carries matches, not windows."""
    m = features.saved_match_table(spark, small_dir)
    teams = H.playing_teams(m)
    listed = H.match_windows(m, 40, 8)
    for df in (
        H.team_windows(m, 40, 8),
        H.pooled_team_form(m, listed, teams, ["xg1", "xg2"]),
        H.own_team_form(m, listed, ["xg1", "xg2"]),
        H.team_luck(m, listed, teams),
    ):
        above = _plan(df, run=False).split("Generate ")[0]
        assert "Exchange" not in above and "Join" not in above


def test_match_table_shuffles_only_what_is_asked_for(spark, small_dir):
    """Columns that nobody reads stay out of the plan, and repeated results rows need no shuffle of their own."""
    narrow = load_match_table(spark, small_dir, features.HISTORY_COLUMNS)
    plan = re.sub(r"#\d+L?", "", _plan(narrow, run=False))
    assert "proj_score1" not in plan and "corners1:double" not in plan
    assert "hashpartitioning(file_id" not in plan
    whole = load_match_table(spark, small_dir).select(*features.HISTORY_COLUMNS)
    assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.collect()))


def test_teams_are_described_once(spark, small_dir):
    """Both sides of a fixture look up their team in one join, so the teams' rows are not written to be read twice."""
    rows = features.matchday_features(features.saved_match_table(spark, small_dir), columns=features.MODEL_INPUTS)
    assert {f.split("/")[-2].rsplit("-", 1)[0] for f in rows.inputFiles()} == {"match_table", "fixture_cells"}


def test_form_joins_nothing_by_match(spark, small_dir):
    """A match's values go to its teams at once, so no table of all pooled matches is joined or broadcast."""
    m = features.saved_match_table(spark, small_dir)
    plan = re.sub(r"#\d+L?", "", _plan(H.pooled_team_form(m, H.match_windows(m, 40, 8), H.playing_teams(m), ["xg1", "xg2"], n_luck=10), run=False))
    assert "hashpartitioning(match_id" not in plan and "Join [match_id]" not in plan


def test_values_that_nobody_reads_are_left_out(spark, small_dir):
    """A job that reads some columns of the model table gets the same rows of them, made from fewer values."""
    some = ["match_id", "corners1_home", "avg_xg_diff", "H"]
    table = features.model_table(spark, small_dir, some)
    whole = features.model_table(spark, small_dir)
    saved = features.saved_match_table(spark, small_dir, unread=features.UNMEASURED)
    assert saved.where("prob1 != 0 or max_h != 0").isEmpty() and not saved.where("xg1 != 0").isEmpty()
    assert "shots1_home" not in spark.read.parquet(*table.inputFiles()).columns

    def rows(df):
        return sorted([r[0], *[round(v, 9) for v in r[1:]]] for r in df.select(*some).collect())

    assert rows(table) == rows(whole)


def test_own_form_shuffles_measures_once(spark, small_dir):
    m = features.saved_match_table(spark, small_dir)
    plan = _plan(H.own_team_form(m, H.match_windows(m, 40, 8), ["corners1", "corners2"]), run=False)
    assert "Join" not in plan.split("Union")[0]
