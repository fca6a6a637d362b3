import datetime as dt

from kickstat.session import fresh_path

HEADER = ["div", "date", "home_team", "away_team", "ftr", "shots1", "shots2", "shotsot1", "shotsot2", "fouls1",
          "fouls2", "corners1", "corners2", "yellow1", "yellow2", "red1", "red2", "max_h", "max_d", "max_a",
          "avg_h", "avg_d", "avg_a", "max_over", "max_under", "avg_over", "avg_under"]


def test_ratings_stream_restarts_from_checkpoint(spark, small_dir):
    from pyspark.sql import functions as F

    from kickstat.session import read_table
    from kickstat.sources.ratings import load_current_ratings
    from kickstat.streaming.ratings_upsert import run_ratings_upsert

    raw = read_table(spark, small_dir, "ratings")
    landing, table, ckpt = (fresh_path(spark, n) for n in ("land", "table", "ckpt"))
    bucket = F.pmod(F.xxhash64("match_id", "pulled_at"), F.lit(2))
    # First run sees half the pulls; a second run with the same checkpoint picks up only the new files.
    raw.where(bucket == 0).repartition(3).write.mode("append").parquet(landing)
    run_ratings_upsert(spark, landing, table, ckpt)
    raw.where(bucket == 1).repartition(3).write.mode("append").parquet(landing)
    got = run_ratings_upsert(spark, landing, table, ckpt)
    want = load_current_ratings(spark, small_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_form_is_current_after_each_batch_and_after_a_restart(spark, small_dir):
    from pyspark.sql import functions as F

    from kickstat.plans.match_table import build_match_table
    from kickstat.session import read_table
    from kickstat.sources.box_scores import conformed_results
    from kickstat.sources.ratings import current_ratings
    from kickstat.streaming.team_form import form_as_of, run_team_form_stream

    as_of = "2019-12-22"
    raw = read_table(spark, small_dir, "ratings")
    results = conformed_results(read_table(spark, small_dir, "box_scores"), read_table(spark, small_dir, "box_files"))
    landing, table, form, ckpt = (fresh_path(spark, n) for n in ("land", "table", "form", "ckpt"))
    half = F.pmod(F.xxhash64("match_id", "pulled_at"), F.lit(2))

    def values(rows):
        return {(r.team, r.measure): r.value for r in rows.collect()}

    def expected(pulls):
        return values(form_as_of(build_match_table(current_ratings(pulls), results, read_table(spark, small_dir, "team_aliases")), as_of))

    def same(got, want):
        return got.keys() == want.keys() and all(
            got[k] == want[k] or abs(got[k] - want[k]) < 1e-9 for k in want
        )

    raw.where(half == 0).coalesce(1).write.mode("append").parquet(landing)
    first = values(run_team_form_stream(spark, small_dir, landing, table, form, ckpt, as_of))
    assert same(first, expected(raw.where(half == 0)))
    # A second run continues from the checkpoint and reads the new file only.
    raw.where(half == 1).coalesce(1).write.mode("append").parquet(landing)
    last = values(run_team_form_stream(spark, small_dir, landing, table, form, ckpt, as_of))
    assert last and last != first and same(last, expected(raw))
    assert sorted(r.batch for r in spark.read.parquet(form).select("batch").distinct().collect()) == [0, 1]
