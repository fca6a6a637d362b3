"""End-to-end runs on the smallest tables and on the copy with nulls, repeats and repeated keys."""

import pytest
from pyspark.sql import functions as F

from kickstat.plans import features, match_table, reports
from kickstat.session import read_table
from kickstat.sources import box_scores, ratings


def test_match_table_is_keyed_by_match(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        m = match_table.load_match_table(spark, d)
        n = m.count()
        assert n > 0
        assert m.select("match_id").distinct().count() == n
        assert ratings.load_current_ratings(spark, d).count() == n


def test_reconcile_keeps_every_ratings_row(spark, odd_dir):
    pairs = match_table.reconcile_feeds_job(spark, odd_dir)
    cur = ratings.load_current_ratings(spark, odd_dir)
    assert pairs.select("match_id").distinct().count() == cur.count()
    friendlies = cur.where(F.col("league_id") == 1).select("match_id")
    assert pairs.join(friendlies, "match_id").where(F.col("file_id").isNotNull()).count() == 0


def test_results_ingest_on_odd_tables(spark, odd_dir):
    res = box_scores.load_conformed_results(spark, odd_dir)
    usable = {r.file_id for r in box_scores.usable_latest_files(read_table(spark, odd_dir, "box_files")).collect()}
    assert {r.file_id for r in res.select("file_id").distinct().collect()} <= usable
    dated = res.where(F.col("date").isNotNull())
    assert dated.count() > 0 and dated.where(~F.col("date").between("1990-01-01", "2030-01-01")).isEmpty()


def test_form_and_backtest_run(spark, small_dir, odd_dir):
    form = features.decayed_team_form_job(spark, small_dir)
    assert form.count() > 0
    keys = form.select("as_of", "team", "measure")
    assert keys.distinct().count() == keys.count()
    bets = reports.backtest_job(spark, odd_dir)
    assert bets.count() == bets.select("match_id").distinct().count()
    assert bets.where(~F.col("bet").isin("H", "D", "A", "HD", "HA", "AD", "X")).count() == 0


def test_history_features_ignore_future_matches(spark, small_dir):
    """Changing results on or after a date leaves that date's features unchanged."""
    m = features.saved_match_table(spark, small_dir)
    as_of = m.where(F.col("date") >= F.lit("2017-03-01").cast("date")).agg(F.min("date")).first()[0]
    changed = m.withColumn(
        "xg1", F.when(F.col("date") >= F.lit(as_of), F.col("xg1") + 1.0).otherwise(F.col("xg1"))
    )
    a = features.matchday_features(m, start=as_of, end=as_of, k=20).select("match_id", "xg1_home", "xg2_away")
    b = features.matchday_features(changed, start=as_of, end=as_of, k=20).select("match_id", "xg1_home", "xg2_away")
    assert sorted(a.collect()) == sorted(b.collect())


def test_saved_match_table_is_reused_while_fresh(spark, small_dir):
    from kickstat.session import fresh_path

    import datetime as dt

    from kickstat.sources.freshness import feed_last_valid_dates

    last = min(r.last_valid_date for r in feed_last_valid_dates(spark, small_dir).collect())
    fresh = str(last + dt.timedelta(days=3))
    path = fresh_path(spark, "saved_matches_test")
    first = match_table.materialize_matches(spark, small_dir, path, as_of=fresh)
    n = first.count()
    again = match_table.materialize_matches(spark, small_dir, path, as_of=fresh)
    assert again.count() == n
    assert again.inputFiles() == first.inputFiles()
    rebuilt = match_table.materialize_matches(spark, small_dir, path, as_of="2030-01-01")
    assert rebuilt.count() == n


def test_refresh_is_idempotent_and_matches_full_ingest(spark, small_dir):
    from kickstat.session import fresh_path, read_table

    box_scores_raw = read_table(spark, small_dir, "box_scores")
    files = read_table(spark, small_dir, "box_files")
    path = fresh_path(spark, "results_refresh_test")
    early = files.where(F.col("landed_at") < F.lit("2021-01-01").cast("timestamp"))
    box_scores.write_results_table(box_scores.conformed_results(box_scores_raw, early), path)
    once = sorted(box_scores.refresh_latest_season(spark, box_scores_raw, files, path).collect())
    twice = sorted(box_scores.refresh_latest_season(spark, box_scores_raw, files, path).collect())
    full = sorted(box_scores.load_conformed_results(spark, small_dir).collect())
    assert once == twice == full


def test_stopped_refresh_keeps_the_old_season_and_an_empty_rebuild_replaces_it(spark, small_dir, monkeypatch):
    from kickstat.session import fresh_path, read_table

    raw, files = read_table(spark, small_dir, "box_scores"), read_table(spark, small_dir, "box_files")
    path = fresh_path(spark, "results_stop_test")
    box_scores.write_results_table(box_scores.conformed_results(raw, files), path)
    before = sorted(box_scores.read_results_table(spark, path).collect())
    with monkeypatch.context() as stopped:
        # The run stops after the new rows are written and before they become current.
        stopped.setattr(box_scores, "_versions", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            box_scores.refresh_latest_season(spark, raw, files, path)
    assert sorted(box_scores.read_results_table(spark, path).collect()) == before
    latest = files.agg(F.max("season_code")).first()[0]
    unusable = files.withColumn("header", F.when(F.col("season_code") != latest, F.col("header")).otherwise(F.array().cast("array<string>")))
    left = box_scores.refresh_latest_season(spark, raw, unusable, path)
    assert sorted(left.collect()) == [r for r in before if r.season_code != latest]


def test_repartitioning_changes_nothing(spark, small_dir):
    from kickstat.operators import history as H

    m = features.saved_match_table(spark, small_dir)
    shuffled = m.repartition(13, "team2")

    def form(matches):
        req = H.fixture_requests(matches)
        windows = H.team_windows(matches, 40, 8, requests=req)
        wide = H.pooled_team_form(matches, windows, req.select("as_of", "team").distinct(), ["xg1", "xg2", "shots1"])
        return sorted((r.as_of, r.team, round(r.xg1, 12), round(r.xg2, 12), round(r.shots1, 12)) for r in wide.collect())

    assert form(m) == form(shuffled)
    a = sorted(H.league_averages(m).collect())
    b = sorted(H.league_averages(shuffled).collect())
    assert len(a) == len(b) and all(x[:2] == y[:2] and abs(x[2] - y[2]) < 1e-12 for x, y in zip(a, b))


def test_matchday_export_round_trips(spark, small_dir):
    from kickstat.session import fresh_path

    m = features.saved_match_table(spark, small_dir)
    day = m.where(F.col("date") >= F.lit("2019-01-01").cast("date")).agg(F.min("date")).first()[0]
    out = fresh_path(spark, "export_test")
    rows = features.matchday_feature_export(spark, small_dir, out, str(day))
    back = (spark.read.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .schema(rows.schema).csv(out))
    assert back.count() == rows.count()
    assert rows.exceptAll(back).count() == 0 and back.exceptAll(rows).count() == 0


def test_model_table_needs_only_its_own_columns(spark, small_dir):
    """Columns outside the model table still decide which rows are complete."""
    m = features.saved_match_table(spark, small_dir)
    # Made up for the test: every third match lacks a value that the model table does not show.
    m = m.withColumn("fouls1", F.when(F.col("match_id") % 3 > 0, F.col("fouls1"))).localCheckpoint()
    days = {"start": "2019-01-01", "end": "2019-03-01", "n_matches": 12, "min_matches": 3, "k": 20}
    slim = features.prepare_training_table(features.matchday_features(m, columns=features.MODEL_INPUTS, **days))
    full = features.prepare_training_table(features.matchday_features(m, **days))
    rounded = [F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in full.dtypes]
    assert sorted(map(str, slim.select(rounded).collect())) == sorted(map(str, full.select(rounded).collect()))
