"""Spark jobs against their DuckDB reference SQL on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from kickstat.plans import features, reports
from kickstat.plans.reference_sql import REFERENCE_SQL
from kickstat.sources import aliases

from conftest import data_root

JOBS = {
    "feed_projection_metrics": reports.feed_projection_metrics_job,
    "draw_inflated_probabilities": reports.draw_inflated_probabilities_job,
    "outcome_probabilities": reports.outcome_probabilities_job,
    "over_under_probabilities": reports.over_under_probabilities_job,
    "blended_xg": reports.blended_xg_job,
    "totals_outcome": reports.totals_outcome_job,
    "goals_long": reports.goals_long_job,
    "clip_predictions": reports.clip_predictions_job,
    "mean_impute": features.mean_impute_job,
    "team_luck_table": reports.team_luck_table_job,
    "regression_metrics": reports.regression_metrics_job,
    "canonicalize_team_names": aliases.canonicalize_team_names_job,
}


def _norm(v):
    if isinstance(v, float):
        v = None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):
        v = v.item()
    return (v is None, v if v is not None else 0)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name):
    job = JOBS[name]
    d = os.path.join(data_root(), "sf0.01")
    con = duckdb.connect()
    for t in ("ratings", "box_scores", "team_aliases"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want_df = con.execute(REFERENCE_SQL[name]).fetchdf()
    got = job(spark, d)
    assert list(want_df.columns) == got.columns
    want = sorted(tuple(_norm(v) for v in row) for row in want_df.astype(object).where(want_df.notna(), None).itertuples(index=False))
    have = sorted(tuple(_norm(v) for v in row) for row in got.collect())
    assert len(want) == len(have)
    assert want == have
