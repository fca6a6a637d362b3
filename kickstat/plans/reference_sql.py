"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the raw tables as views named after them (``ratings``,
``box_scores``, ``team_aliases``) and returns what the Spark job of the same
name returns.  The tests run both and compare them.
"""

# Current ratings: the newest pull of each match, date parsed from YYYY-MM-DD.
CURRENT_RATINGS_CTE = """
WITH cur AS (
    SELECT * REPLACE (CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date)
    FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY pulled_at DESC) AS rn FROM ratings)
    WHERE rn = 1
)
"""

BLENDED_XG_SQL = CURRENT_RATINGS_CTE + """
SELECT match_id,
       (xg1 + nsxg1) / 2 AS avg_xg1, (xg2 + nsxg2) / 2 AS avg_xg2,
       (xg1 + nsxg1 + adj_score1) / 3 AS adj_avg_xg1, (xg2 + nsxg2 + adj_score2) / 3 AS adj_avg_xg2
FROM cur
"""

TOTALS_OUTCOME_SQL = CURRENT_RATINGS_CTE + """
SELECT match_id, CASE WHEN score1 + score2 > 2.5 THEN 'Over' ELSE 'Under' END AS over_under FROM cur
"""

GOALS_LONG_SQL = CURRENT_RATINGS_CTE + """
SELECT match_id, team1 AS team, team2 AS opponent, score1 AS goals, 1 AS home FROM cur
WHERE score1 IS NOT NULL AND score2 IS NOT NULL
UNION ALL
SELECT match_id, team2, team1, score2, 0 FROM cur WHERE score1 IS NOT NULL AND score2 IS NOT NULL
"""

CLIP_PREDICTIONS_SQL = CURRENT_RATINGS_CTE + """
SELECT match_id,
       CASE WHEN proj_score1 < 0.0001 THEN 0.0001 ELSE proj_score1 END AS score1_pred,
       CASE WHEN proj_score2 < 0.0001 THEN 0.0001 ELSE proj_score2 END AS score2_pred
FROM cur
"""

MEAN_IMPUTE_SQL = CURRENT_RATINGS_CTE + """
SELECT match_id,
       coalesce(importance1, avg(importance1) OVER ()) AS importance1,
       coalesce(importance2, avg(importance2) OVER ()) AS importance2
FROM cur
"""

TEAM_LUCK_TABLE_SQL = CURRENT_RATINGS_CTE + """,
sides AS (
    SELECT season, team1 AS team, score1 - xg1 AS f, score2 - xg2 AS a FROM cur
    WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND xg1 IS NOT NULL AND xg2 IS NOT NULL
    UNION ALL
    SELECT season, team2, score2 - xg2, score1 - xg1 FROM cur
    WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND xg1 IS NOT NULL AND xg2 IS NOT NULL
)
SELECT season, team, count(*) AS matches, sum(f) AS goals_minus_xg_for, sum(a) AS goals_minus_xg_against
FROM sides GROUP BY season, team
"""

REGRESSION_METRICS_SQL = CURRENT_RATINGS_CTE + """,
p AS (SELECT * FROM cur WHERE proj_score1 IS NOT NULL AND proj_score2 IS NOT NULL
      AND score1 IS NOT NULL AND score2 IS NOT NULL)
SELECT count(*) AS n,
       (avg((score1 - proj_score1) ^ 2) + avg((score2 - proj_score2) ^ 2)) / 2 AS mse,
       (avg(abs(score1 - proj_score1)) + avg(abs(score2 - proj_score2))) / 2 AS mae,
       (sqrt(avg((score1 - proj_score1) ^ 2)) + sqrt(avg((score2 - proj_score2) ^ 2))) / 2 AS rmse,
       (avg(2 * (CASE WHEN score1 = 0 THEN 0 ELSE score1 * ln(score1 / proj_score1) END - score1 + proj_score1))
        + avg(2 * (CASE WHEN score2 = 0 THEN 0 ELSE score2 * ln(score2 / proj_score2) END - score2 + proj_score2))) / 2
        AS deviance
FROM p
"""

CANONICALIZE_TEAM_NAMES_SQL = """
WITH names AS (
    SELECT home_team AS box_name FROM box_scores WHERE home_team IS NOT NULL
    UNION SELECT away_team FROM box_scores WHERE away_team IS NOT NULL
),
amap AS (SELECT replace, arg_max(replace_with, line_no) AS replace_with FROM team_aliases GROUP BY replace)
SELECT box_name, coalesce(replace_with, box_name) AS team FROM names LEFT JOIN amap ON amap.replace = names.box_name
"""

# Poisson score grid 0..10 each side from the projected goals, not renormalised.
GRID_CTE = CURRENT_RATINGS_CTE + """,
rates AS (SELECT match_id, proj_score1 AS r1, proj_score2 AS r2 FROM cur
          WHERE proj_score1 IS NOT NULL AND proj_score2 IS NOT NULL),
goals AS (SELECT range AS k FROM range(0, 11)),
cells AS (
    SELECT match_id, h.k AS h, a.k AS a,
           (exp(-r1) * pow(r1, h.k) / CAST(factorial(CAST(h.k AS INTEGER)) AS DOUBLE)) * (exp(-r2) * pow(r2, a.k) / CAST(factorial(CAST(a.k AS INTEGER)) AS DOUBLE)) AS p
    FROM rates, goals AS h, goals AS a
)
"""

OUTCOME_PROBABILITIES_SQL = GRID_CTE + """
SELECT match_id,
       sum(CASE WHEN h > a THEN p ELSE 0 END) AS homewin,
       sum(CASE WHEN h = a THEN p ELSE 0 END) AS draw,
       sum(CASE WHEN h < a THEN p ELSE 0 END) AS awaywin
FROM cells GROUP BY match_id
"""

OVER_UNDER_PROBABILITIES_SQL = GRID_CTE + """
SELECT match_id,
       sum(CASE WHEN h + a > 2.5 THEN p ELSE 0 END) AS "over",
       sum(CASE WHEN h + a < 2.5 THEN p ELSE 0 END) AS under
FROM cells GROUP BY match_id
"""

FEED_PROJECTION_METRICS_SQL = CURRENT_RATINGS_CTE + """,
p AS (SELECT * FROM cur WHERE proj_score1 IS NOT NULL AND proj_score2 IS NOT NULL
      AND score1 IS NOT NULL AND score2 IS NOT NULL)
SELECT season, count(*) AS n,
       (avg((score1 - proj_score1) ^ 2) + avg((score2 - proj_score2) ^ 2)) / 2 AS mse,
       (avg(abs(score1 - proj_score1)) + avg(abs(score2 - proj_score2))) / 2 AS mae,
       (sqrt(avg((score1 - proj_score1) ^ 2)) + sqrt(avg((score2 - proj_score2) ^ 2))) / 2 AS rmse,
       (avg(2 * (CASE WHEN score1 = 0 THEN 0 ELSE score1 * ln(score1 / proj_score1) END - score1 + proj_score1))
        + avg(2 * (CASE WHEN score2 = 0 THEN 0 ELSE score2 * ln(score2 / proj_score2) END - score2 + proj_score2))) / 2
        AS deviance
FROM p GROUP BY ROLLUP (season)
"""

# Goals 0..9; every cell scaled by 1 - p, diagonal cell k gains p * teta * (1 - teta)^(k - 1); p = 0.1, teta = 0.15.
DRAW_INFLATED_PROBABILITIES_SQL = CURRENT_RATINGS_CTE + """,
rates AS (SELECT match_id, proj_score1 AS r1, proj_score2 AS r2 FROM cur
          WHERE proj_score1 IS NOT NULL AND proj_score2 IS NOT NULL),
goals AS (SELECT range AS k FROM range(0, 10)),
cells AS (
    SELECT match_id, h.k AS h, a.k AS a,
           0.9 * (exp(-r1) * pow(r1, h.k) / CAST(factorial(CAST(h.k AS INTEGER)) AS DOUBLE))
               * (exp(-r2) * pow(r2, a.k) / CAST(factorial(CAST(a.k AS INTEGER)) AS DOUBLE))
           + CASE WHEN h.k = a.k THEN 0.1 * 0.15 * pow(0.85, h.k - 1) ELSE 0 END AS p
    FROM rates, goals AS h, goals AS a
),
o AS (
    SELECT match_id,
           sum(CASE WHEN h > a THEN p ELSE 0 END) AS homewin,
           sum(CASE WHEN h = a THEN p ELSE 0 END) AS draw,
           sum(CASE WHEN h < a THEN p ELSE 0 END) AS awaywin
    FROM cells GROUP BY match_id
)
SELECT match_id, homewin, draw, awaywin, 3 * homewin + draw AS xpts1, 3 * awaywin + draw AS xpts2 FROM o
"""

REFERENCE_SQL = {
    "feed_projection_metrics": FEED_PROJECTION_METRICS_SQL,
    "draw_inflated_probabilities": DRAW_INFLATED_PROBABILITIES_SQL,
    "outcome_probabilities": OUTCOME_PROBABILITIES_SQL,
    "over_under_probabilities": OVER_UNDER_PROBABILITIES_SQL,
    "blended_xg": BLENDED_XG_SQL,
    "totals_outcome": TOTALS_OUTCOME_SQL,
    "goals_long": GOALS_LONG_SQL,
    "clip_predictions": CLIP_PREDICTIONS_SQL,
    "mean_impute": MEAN_IMPUTE_SQL,
    "team_luck_table": TEAM_LUCK_TABLE_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "canonicalize_team_names": CANONICALIZE_TEAM_NAMES_SQL,
}
