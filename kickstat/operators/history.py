"""Point-in-time team history: what was known about each team going into each date.

For an as-of date ``d`` the *valid history* is every match dated strictly
before ``d`` whose result, xG, non-shot xG, results-feed teams and shots are
all known.  Same-day matches are never history.

All dates are computed in one plan keyed by the as-of date; there is no
per-date driver loop.  The "last N matches of a team in its league" windows
are an as-of join written as one window and one equi-join:

1. every valid match is emitted once per team (``league_id``, ``team``) and
   every fixture request (as-of date, team, league) is added to the same
   stream;
2. one window per (league, team), ordered by date with requests before the
   matches of the same day, gives each match its sequence number and each
   request the number ``n`` of matches strictly before its date;
3. a second window over the same partition, ordered by that number, gives
   each match the list of requests whose last ``N`` matches hold it.

So windows are kept per match, as a short list of dates, and only such lists
are shuffled.  They become one row per (date, match) after the rows of a team
have met in one partition, where they are averaged at once.

The window partitions are bounded by the calendar: a team plays at most once
per date, so a (league, team) partition holds at most two rows per date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kickstat.schema import FORM_EXCLUDED_MEASURES, HISTORY_REQUIRED

DEFAULT_START = "2017-01-01"
DEFAULT_END = "2021-03-01"


def _date(value) -> Column:
    return F.lit(str(value)).cast("date")


def is_valid_history(required: list[str] = HISTORY_REQUIRED) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_matches(matches: DataFrame) -> DataFrame:
    return matches.where(is_valid_history())


def valid_history(matches: DataFrame, as_of) -> DataFrame:
    """(match_id, role): 'history' for valid matches before ``as_of``, 'fixture' for matches on it."""
    d = _date(as_of)
    role = F.when(F.col("date") == d, "fixture").when((F.col("date") < d) & is_valid_history(), "history")
    return matches.select("match_id", role.alias("role")).where(F.col("role").isNotNull())


def matchday_teams(matches: DataFrame) -> DataFrame:
    """(date, side, team, league_id); on a repeat, the fixture with the greatest match_id gives the league."""
    sides = matches.select(
        "date",
        "match_id",
        "league_id",
        F.inline(
            F.array(
                F.struct(F.lit("home").alias("side"), F.col("team1").alias("team")),
                F.struct(F.lit("away").alias("side"), F.col("team2").alias("team")),
            )
        ),
    )
    return sides.groupBy("date", "side", "team").agg(F.max_by("league_id", "match_id").alias("league_id"))


def fixture_requests(matches: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(as_of, team, league_id): every team playing on a date in [start, end], per fixture league."""
    teams = matchday_teams(matches.where(F.col("date").between(_date(start), _date(end))))
    return teams.select(F.col("date").alias("as_of"), "team", "league_id").distinct()


def playing_teams(matches: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(as_of, team) for every team with a fixture on a date in [start, end]."""
    return fixture_requests(matches, start, end).select("as_of", "team").distinct()


def match_windows(
    matches: DataFrame,
    n_matches: int = 40,
    min_matches: int = 8,
    start=DEFAULT_START,
    end=DEFAULT_END,
    requests: DataFrame | None = None,
) -> DataFrame:
    """(league_id, team, opponent, match_id, asked, days): for each valid match of a team, the dates whose window holds it.

    ``asked`` has the date and the match's rank in its window, ``days`` has the date alone; see ``team_windows``."""
    if requests is None:
        requests = fixture_requests(matches, start, end)
    sides = F.array_distinct(F.array(F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
                                     F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent"))))
    hist = valid_matches(matches).select(
        "league_id",
        F.inline(sides),
        "date",
        "match_id",
        F.lit(1).alias("kind"),
    )
    asks = requests.select(
        "league_id", "team", F.lit(None).cast("string").alias("opponent"), F.col("as_of").alias("date"),
        F.lit(None).cast(T.LongType()).alias("match_id"), F.lit(0).alias("kind"),
    )
    team = Window.partitionBy("league_id", "team")
    before = team.orderBy("date", "kind", "match_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.col("league_id").isNotNull() & F.col("team").isNotNull() & F.col("date").isNotNull()
    stream = hist.unionByName(asks).where(known).withColumn("n", F.sum("kind").over(before))
    passes = (F.col("kind") == 0) & (F.least(F.col("n"), F.lit(n_matches)) > min_matches)
    holding = team.orderBy("n").rangeBetween(Window.currentRow, n_matches - 1)
    asked = F.collect_list(F.when(passes, F.struct(F.col("date").alias("as_of"), "n"))).over(holding)
    listed = stream.withColumn("asked", asked).where((F.col("kind") == 1) & (F.size("asked") > 0))
    ranked = F.transform("asked", lambda a: F.struct(a["as_of"].alias("as_of"), (a["n"] - F.col("n") + 1).cast("int").alias("rank")))
    return listed.select("league_id", "team", "opponent", "match_id", ranked.alias("asked"), F.col("asked.as_of").alias("days"))


def team_windows(
    matches: DataFrame,
    n_matches: int = 40,
    min_matches: int = 8,
    start=DEFAULT_START,
    end=DEFAULT_END,
    requests: DataFrame | None = None,
) -> DataFrame:
    """(as_of, team, league_id, match_id, rank): each playing team's last ``n_matches``
    valid matches in its fixture's league before the date, rank 1 the most recent.

    A window counts only if it holds more than ``min_matches`` rows."""
    listed = match_windows(matches, n_matches, min_matches, start, end, requests)
    rows = listed.select("team", "league_id", "match_id", F.inline("asked"))
    return rows.select("as_of", "team", "league_id", "match_id", "rank")


def _days(windows: DataFrame) -> Column:
    """The dates of a row of ``match_windows``, or of ``team_windows``, which has one."""
    return F.col("days") if "days" in windows.columns else F.array("as_of")


# --- team form -------------------------------------------------------------


def form_measures(matches: DataFrame, exclude: list[str] = FORM_EXCLUDED_MEASURES) -> list[str]:
    """Every double column of the match table, minus ``exclude``."""
    return [
        f.name for f in matches.schema.fields
        if isinstance(f.dataType, T.DoubleType) and f.name not in exclude
    ]


def partner(name: str, measures: list[str]) -> str | None:
    """The same measure of the other side, if there is one."""
    if name.endswith("1") and name[:-1] + "2" in measures:
        return name[:-1] + "2"
    if name.endswith("2") and name[:-1] + "1" in measures:
        return name[:-1] + "1"
    return None


def mirror_views(matches: DataFrame, measures: list[str], keep: list[str] | None = None) -> DataFrame:
    """Each match twice: view 'home' (team = team1) as is, view 'away' (team = team2)
    with every paired measure swapped (x1 <-> x2).  Unpaired measures are shared."""
    keep = keep or []
    home = [F.lit("home").alias("view"), F.col("team1").alias("team"), F.col("team2").alias("opponent")]
    away = [F.lit("away").alias("view"), F.col("team2").alias("team"), F.col("team1").alias("opponent")]
    for m in measures:
        p = partner(m, measures)
        home.append(F.col(m).alias(m))
        away.append(F.col(p if p else m).alias(m))
    carried = [F.col(c) for c in keep]
    return matches.select(*carried, F.inline(F.array(F.struct(*home), F.struct(*away))))


def _weighted_means(views: DataFrame, keys: list[str], measures: list[str], decay: float, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Recency-weighted mean of every measure per key, null when any value is missing, and ``extra`` aggregates."""
    w = F.exp(F.lit(-float(decay)) * F.datediff(F.col("as_of"), F.col("date")).cast("double"))
    weighted = views.withColumn("w", w)
    total_w = F.sum("w")
    aggs = []
    for m in measures:
        complete = F.count(F.col(m)) == F.count(F.lit(1))
        aggs.append(F.when(complete, F.try_divide(F.sum(F.col("w") * F.col(m)), total_w)).alias(m))
    aggs.append(F.try_divide(F.sum(F.col("w") * F.col("w")), total_w).alias("weight"))
    return weighted.groupBy(*keys).agg(*aggs, *extra)


def _pooled_views(
    matches: DataFrame, windows: DataFrame, teams: DataFrame, values: list[str], n_recent: int | None = None
) -> DataFrame:
    """(team, as_of, recent, date, values...): every view of a match on each date on which its team plays and any window holds the match.

    ``recent`` tells whether a window's last ``n_recent`` matches hold it.  Each window's dates go to both teams of the match and
    meet the match's values there, so values are shuffled once per team, and the result stays in the team's partition.
    """
    if "opponent" not in windows.columns:
        windows = windows.drop("team").join(matches.select("match_id", F.col("team1").alias("team"), F.col("team2").alias("opponent")), "match_id")
    recent = F.array().cast("array<date>") if n_recent is None else F.filter("asked", lambda a: a["rank"] <= n_recent)["as_of"]
    both = F.explode(F.array_distinct(F.array("team", "opponent"))).alias("team")
    listed = windows.select("match_id", _days(windows).alias("days"), recent.alias("recent"), F.lit(None).alias("seen"), both)
    dated = [c for c in ("date",) if c in matches.columns]
    valid = matches.where(is_valid_history([c for c in HISTORY_REQUIRED if c in matches.columns]))
    views = mirror_views(valid, values, keep=["match_id", *dated])
    views = views.select("match_id", F.lit(None).alias("days"), F.lit(None).alias("recent"), F.struct(*dated, *values).alias("seen"), "team")
    met = listed.unionByName(views).where("team is not null").repartition("team").groupBy("team", "match_id").agg(
        *[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("days", "recent")], F.collect_list("seen").alias("seen")
    )
    playing = teams.groupBy("team").agg(F.collect_set("as_of").alias("playing"))
    dated = met.join(playing, "team").select("*", F.explode(F.array_intersect("days", "playing")).alias("as_of"))
    return dated.select("team", "as_of", F.array_contains("recent", F.col("as_of")).alias("recent"), F.inline("seen"))


def _with_luck(matches: DataFrame) -> DataFrame:
    return matches.withColumns({f"luck{s}": F.col(f"score{s}") - F.col(f"xg{s}") for s in "12"})


def pooled_team_form(
    matches: DataFrame,
    windows: DataFrame,
    teams: DataFrame,
    measures: list[str],
    decay: float = 0.00325,
    n_luck: int | None = None,
) -> DataFrame:
    """Wide form per (as_of, team) over the pooled windows of the date.

    A team is averaged over every pooled view in which it is the team, so it
    may use more than N matches, or have form without a window of its own.
    With ``n_luck``, which must not exceed N, ``team_luck`` over the last ``n_luck`` matches is added, and teams without it are left out.
    """
    keys = ["as_of", "team"]
    if n_luck is None:
        return _weighted_means(_pooled_views(matches, windows, teams, measures), keys, measures, decay)
    views = _pooled_views(_with_luck(matches), windows, teams, [*measures, "luck1", "luck2"], n_luck)
    luck = F.avg(F.when(F.col("recent"), F.col("luck1"))).alias("team_luck")
    return _weighted_means(views, keys, measures, decay, (luck,)).where("team_luck is not null")


def own_team_form(
    matches: DataFrame,
    windows: DataFrame,
    measures: list[str],
    decay: float = 0.00325,
) -> DataFrame:
    """Wide form per (as_of, team) over the team's own window only, each match
    seen from the team's side (the corrected scope that ignores other teams' windows)."""
    views = mirror_views(valid_matches(matches).select("match_id", "date", "team1", "team2", *measures), measures, keep=["match_id", "date"])
    # A match of a team against itself counts once, from the home side.
    views = views.where((F.col("view") == "home") | ~F.col("team").eqNullSafe(F.col("opponent")))
    seen = F.struct("date", *measures)
    listed = windows.select("team", "match_id", _days(windows).alias("days"), F.lit(None).alias("seen"))
    # Views and lists of dates meet in their team's partition, where they are averaged: each is shuffled once.
    both = listed.unionByName(views.select("team", "match_id", F.lit(None).alias("days"), seen.alias("seen"))).repartition("team")
    met = both.groupBy("team", "match_id").agg(F.flatten(F.collect_list("days")).alias("days"), F.first("seen", ignorenulls=True).alias("seen"))
    dated = met.select("team", "seen.*", F.explode("days").alias("as_of"))
    return _weighted_means(dated, ["as_of", "team"], measures, decay)


def form_long(wide: DataFrame, measures: list[str]) -> DataFrame:
    """(as_of, team, measure, value) from the wide form."""
    cols = measures + ["weight"]
    return wide.unpivot(["as_of", "team"], cols, "measure", "value")


# --- luck and league averages -------------------------------------------------


def team_luck(matches: DataFrame, windows: DataFrame, teams: DataFrame) -> DataFrame:
    """(as_of, team, team_luck): mean goals minus xG over the pooled windows of the date."""
    views = _pooled_views(_with_luck(matches), windows, teams, ["luck1", "luck2"])
    return views.groupBy("as_of", "team").agg(F.avg("luck1").alias("team_luck"))


LEAGUE_MEASURES = ["xg1", "xg2", "score1", "score2"]


def league_averages(matches: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(as_of, league_id, xg1_league, xg2_league, score1_league, score2_league): unweighted
    means over all valid history of the league before each fixture date.

    Daily sums and counts per league run through one window per league
    (bounded by the number of dates); fixture dates are slotted in before the
    matches of the same day so they see only earlier days.
    """
    daily = (
        valid_matches(matches)
        .groupBy("league_id", "date")
        .agg(F.count(F.lit(1)).alias("cnt"), *[F.sum(m).alias(m) for m in LEAGUE_MEASURES])
        .withColumn("kind", F.lit(1))
    )
    asks = (
        matches.where(F.col("date").between(_date(start), _date(end)))
        .select("league_id", "date")
        .distinct()
        .select("league_id", "date", F.lit(0).cast("long").alias("cnt"),
                *[F.lit(None).cast("double").alias(m) for m in LEAGUE_MEASURES], F.lit(0).alias("kind"))
    )
    w = Window.partitionBy("league_id").orderBy("date", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stream = daily.unionByName(asks)
    running = stream.select(
        "league_id", "date", "kind",
        F.sum("cnt").over(w).alias("n"),
        *[F.sum(m).over(w).alias(m) for m in LEAGUE_MEASURES],
    )
    out = running.where((F.col("kind") == 0) & (F.col("n") > 0))
    return out.select(
        F.col("date").alias("as_of"),
        "league_id",
        *[F.try_divide(F.col(m), F.col("n").cast("double")).alias(f"{m}_league") for m in LEAGUE_MEASURES],
    )
