import datetime as dt

from pyspark.sql import functions as F

from kickstat.schema import BOX_FILES_SCHEMA, BOX_SCORES_SCHEMA, RATINGS_SCHEMA
from kickstat.sources import aliases, box_scores, freshness, ratings
from kickstat.streaming.ratings_upsert import merge_batch, read_current_table
from kickstat.session import fresh_path

CURRENT = ["div", "date", "home_team", "away_team", "ftr", "shots1", "shots2", "shotsot1", "shotsot2", "fouls1", "fouls2",
           "corners1", "corners2", "yellow1", "yellow2", "red1", "red2", "max_h", "max_d", "max_a", "avg_h", "avg_d",
           "avg_a", "max_over", "max_under", "avg_over", "avg_under"]
LEGACY = [c if not c.startswith(("max_", "avg_")) else "bb_" + c for c in CURRENT]


def _box_row(file_id, date, home, away, price=None, legacy=None):
    vals = {f.name: None for f in BOX_SCORES_SCHEMA.fields}
    vals.update({"file_id": file_id, "div": "X1", "date": date, "home_team": home, "away_team": away, "ftr": "H"})
    for c in ["shots1", "shots2", "shotsot1", "shotsot2", "fouls1", "fouls2", "corners1", "corners2",
              "yellow1", "yellow2", "red1", "red2"]:
        vals[c] = 1.0
    if price is not None:
        vals["max_h"] = price
    if legacy is not None:
        vals["bb_max_h"] = legacy
    return tuple(vals[f.name] for f in BOX_SCORES_SCHEMA.fields)


def test_results_ingest_reconciles_headers(spark):
    t = dt.datetime
    files = spark.createDataFrame([
        (1, "landing/1617/X1.csv", "1617", "X1", t(2017, 6, 1), LEGACY),
        (2, "landing/1718/X1.csv", "1718", "X1", t(2018, 6, 1), [c for c in CURRENT if not c.startswith("corners")]),
        (3, "landing/2021/X1.csv", "2021", "X1", t(2020, 12, 1), CURRENT),
        (4, "landing/2021/X1.csv", "2021", "X1", t(2021, 3, 1), CURRENT),
    ], BOX_FILES_SCHEMA)
    rows = spark.createDataFrame([
        _box_row(1, "13/08/16", "A", "B", legacy=2.5), _box_row(1, "13/08/16", "A", "B", legacy=2.5),
        _box_row(1, "2019-8-1", "C", "D", legacy=3.0),
        _box_row(2, "13/08/17", "A", "B", price=2.0),
        _box_row(3, "01/09/2020", "A", "B", price=1.9),
        _box_row(4, "01/09/2020", "A", "B", price=1.9), _box_row(4, "2021-02-01", "B", "A", price=2.1),
    ], BOX_SCORES_SCHEMA)
    out = box_scores.conformed_results(rows, files).collect()
    assert sorted(r.file_id for r in out) == [1, 1, 4, 4]
    legacy = [r for r in out if r.file_id == 1 and r.home_team == "A"][0]
    assert legacy.max_h == 2.5 and legacy.date == dt.date(2016, 8, 13)
    assert [r.date for r in out if r.home_team == "C"] == [None]
    skipped = box_scores.skipped_files(files).collect()
    assert [(r.file_id, r.missing) for r in skipped] == [(2, ["corners1", "corners2"])]


def test_latest_pull_wins(spark):
    def pull(mid, ts, score):
        vals = {f.name: None for f in RATINGS_SCHEMA.fields}
        vals.update({"match_id": mid, "pulled_at": ts, "date": "2020-01-05", "season": 2019, "league_id": 2,
                     "league": "L", "team1": "A", "team2": "B", "spi1": 50.0, "spi2": 40.0, "score1": score})
        return tuple(vals[f.name] for f in RATINGS_SCHEMA.fields)

    t = dt.datetime
    raw = spark.createDataFrame([pull(1, t(2020, 1, 4), None), pull(1, t(2020, 1, 6), 2.0), pull(1, t(2020, 1, 6), 2.0)],
                                RATINGS_SCHEMA)
    cur = ratings.current_ratings(raw).collect()
    assert len(cur) == 1 and cur[0].score1 == 2.0 and cur[0].date == dt.date(2020, 1, 5)
    # The streaming upsert reaches the same state in any order, and replays change nothing.
    table = fresh_path(spark, "upsert_test")
    late, early = raw.where(F.col("score1").isNotNull()), raw.where(F.col("score1").isNull())
    merge_batch(late, table)
    merge_batch(early, table)
    merge_batch(late, table)
    got = read_current_table(spark, table).collect()
    assert len(got) == 1 and got[0].score1 == 2.0


def test_alias_mapping_last_line_wins_and_is_exact(spark):
    al = spark.createDataFrame([(1, "Utd", "UNITED"), (2, "Utd", "United"), (3, "City ", "City")],
                               "line_no long, replace string, replace_with string")
    box = spark.createDataFrame([("Utd", "City"), ("City ", "Other")], "home_team string, away_team string")
    got = {r.box_name: r.team for r in aliases.canonicalize_team_names(box, al).collect()}
    assert got == {"Utd": "United", "City": "City", "City ": "City", "Other": "Other"}


def test_last_valid_date(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 1.0, 1.0), (dt.date(2020, 1, 2), None, 1.0), (dt.date(2020, 1, 3), 1.0, None)],
        "date date, a double, b double",
    )
    assert freshness.last_valid_date(df, ["date"]).first()[0] == dt.date(2020, 1, 2)


def test_csv_files_are_matched_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('match_id,spi1,spi2,team1\n1,10.5,20.5,"Red, ""old""\nTown "\n')
    (tmp_path / "b.csv").write_text("extra,spi2,team1,spi1,match_id\nx,2.5, A,1.5,2\nx,,,,3\n")
    from kickstat.sources.csv_feed import read_feed_csv

    got = {r.match_id: (r.spi1, r.spi2, r.team1) for r in read_feed_csv(spark, str(tmp_path), RATINGS_SCHEMA).collect()}
    assert got == {1: (10.5, 20.5, 'Red, "old"\nTown '), 2: (1.5, 2.5, " A"), 3: (None, None, None)}


def test_csv_feed_round_trip_with_missing_column_and_bad_value(spark, tmp_path):
    from kickstat.sources.csv_feed import read_feed_csv, write_feed_csv

    schema = RATINGS_SCHEMA
    path = str(tmp_path / "feed")
    # Made-up feed rows: one has a non-numeric rating on purpose.
    src = spark.createDataFrame([(1, "2020-01-05", "A", "B", "55.5"), (2, "2020-01-06", "C", "D", "n/a")],
                                "match_id long, date string, team1 string, team2 string, spi1 string")
    write_feed_csv(src, path)
    got = {r.match_id: r for r in read_feed_csv(spark, path, schema).collect()}
    assert got[1].spi1 == 55.5 and got[2].spi1 is None
    assert got[1].score1 is None and got[1].date == "2020-01-05"
    assert got[1].source_file.endswith(".csv")
