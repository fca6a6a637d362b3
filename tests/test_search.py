from dataclasses import replace

import numpy as np
import pytest
from kickstat.plans import search
from kickstat.plans.search import configuration, propose
from kickstat.schema import MODEL_FEATURES


@pytest.fixture(scope="module")
def rows(spark):
    """Matches made up for these tests; goals depend on two of the features."""
    draw = np.random.default_rng(0)
    x = draw.random((900, len(MODEL_FEATURES)))
    goals = draw.poisson(np.exp(np.stack([x[:, 0] * 1.5, 1.2 - 1.5 * x[:, 1]], 1))).astype(float)
    results = np.where(goals[:, 0] > goals[:, 1], "H", np.where(goals[:, 0] < goals[:, 1], "A", "D"))
    prices = [2.4, 3.4, 3.1, 2.4, 3.4, 3.1, 1.9, 2.0, 1.9, 2.0]
    table = [(i, i, "train" if i < 720 else "holdout", i // 120 if i < 720 else None, *map(float, a), *map(float, g), str(r), *prices) for i, (a, g, r) in enumerate(zip(x, goals, results))]
    priced = [f"{kind}_{side}" for kind in ("max", "avg") for side in ("h", "d", "a")] + [f"{kind}_{side}" for kind in ("max", "avg") for side in ("over", "under")]
    doubles = lambda names: [f"{name} double" for name in names]
    columns = ["match_id long", "idx long", "split string", "fold int", *doubles(MODEL_FEATURES), "score1 double", "score2 double", "ftr string", *doubles(priced)]
    return spark.createDataFrame(table, ", ".join(columns))


def test_proposals_move_towards_good_points():
    draw, tried = np.random.default_rng(0), []
    for _ in range(6):
        tried += [(p, float(np.abs(p - 0.3).sum())) for p in propose("boosted", tried, 5, draw)]
    losses = [loss for _, loss in tried]
    assert np.mean(losses[-10:]) < 0.7 * np.mean(losses[:5])
    for family in search.SPACES:
        for point in propose(family, [], 5, draw):
            assert set(configuration(family, point)) == set(search.SPACES[family])
