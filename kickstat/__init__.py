"""kickstat: football match analytics on Spark.

Reconciles the match-ratings feed with the results feed, derives match
metrics, builds point-in-time team features (recency-weighted form, luck,
league averages, similar past matches), profiles the model table, trains and
cross-validates goal models, turns predicted goals into outcome
probabilities and backtests value bets.  Every step is a DataFrame
transformation or a Spark ML stage, so it runs unchanged from a laptop to a
cluster.
"""

__version__ = "0.1.0"
