import datetime

from pyspark.sql import functions as F

from kickstat.plans import match_table
from kickstat.schema import MODEL_FEATURES, PRICE_COLUMNS


def test_aliases_are_suggested_by_shared_fixtures(spark):
    day = [datetime.date(2020, 1, d) for d in (1, 2, 3)]
    spellings = spark.createDataFrame([("Elmfen Utd",), ("Nowhere",)], "box_name string")
    # Made-up fixtures: two show Elmfen United and one each shows another team against the same opponent.
    mapped = spark.createDataFrame(
        [(day[0], "Elmfen Utd", "Corbel", "Elmfen Utd", "Corbel"), (day[1], "Dorle", "Elmfen Utd", "Dorle", "Elmfen Utd"),
         (day[2], "Elmfen Utd", "Corbel", "Elmfen Utd", "Corbel"), (None, "Elmfen Utd", "Corbel", "Elmfen Utd", "Corbel"),
         (day[0], "Nowhere", "Unseen", "Nowhere", "Unseen")],
        "date date, home_team string, away_team string, home_key string, away_key string")
    current = spark.createDataFrame(
        [(day[0], "Elmfen United", "Corbel"), (day[1], "Dorle", "Elmfen United"), (day[2], "Ashby", "Corbel"), (day[2], "Corbel", "Wrong Side")],
        "date date, team1 string, team2 string")
    rows = {r.box_name: (r.team, r.votes) for r in match_table.suggest_team_aliases(spellings, mapped, current).collect()}
    assert rows == {"Elmfen Utd": ("Elmfen United", 2), "Nowhere": (None, 0)}


def made_up_seasons(spark):
    """Two seasons of 60 matches whose home goals follow the rating difference."""
    i = F.col("match_id")
    rows = spark.range(120).withColumnRenamed("id", "match_id").withColumns({
        "season": F.when(i < 60, 2018).otherwise(2019), "date": F.date_add(F.lit("2019-01-01").cast("date"), i.cast("int")),
        "score1": (i % 4).cast("double"), "score2": (i % 3).cast("double"), "ftr": F.lit("H")})
    return rows.withColumns({c: (i % 4).cast("double") for c in MODEL_FEATURES} | {c: F.lit(2.5) for c in PRICE_COLUMNS})
