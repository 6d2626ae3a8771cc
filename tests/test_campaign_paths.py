"""Campaign credit equals that of a Markov chain solved directly for every removed campaign."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from exports import hit
from tidemark.operators.attribution import campaign_path_attribution
from tidemark.sources.tables import HIT_FEED


def made_up_hits(visits, seed=3):
    """One or two hits per visit, for a busy visitor and some others; some visits order, some lack a campaign."""
    rng = random.Random(seed)
    hits = []
    for i in range(visits):
        visitor = 7 if i % 2 else 100 + rng.randrange(9)
        start = 1_000 * i
        campaign = rng.choice(["a", "a", "b", "c", "d", None, None])
        hits.append(hit(2 * i, "2023-01-01", visitor, "home", start + 5, start, campaign))
        if rng.random() < 0.25:
            hits.append(hit(2 * i + 1, "2023-01-01", visitor, " Order Confirmation", start + 9, start, "too late"))
    return hits


def paths_of(hits):
    """Each path as its campaigns and whether it ends in an order."""
    visits = defaultdict(dict)
    for h in sorted(hits, key=lambda h: h[5]):
        campaign, ordered = visits[h[2]].get(h[8], (None, False))
        visits[h[2]][h[8]] = (campaign or h[11], ordered or h[9].strip().lower() == "order confirmation")
    paths = []
    for history in visits.values():
        path = []
        for _, (campaign, ordered) in sorted(history.items()):
            path += [campaign] if campaign else []
            if ordered:
                paths.append((path, True))
                path = []
        paths.append((path, False))
    return [p for p in paths if p[0]]


def order_probability(steps, removed=None):
    """Probability of getting from start to order, by solving the chain's linear equations."""
    places = sorted({a for a, _ in steps})
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    left, right = np.eye(len(places)), np.zeros(len(places))
    for (a, b), n in steps.items():
        if b == "(order)":
            right[places.index(a)] += n / leaving[a]
        elif b != "(lost)" and b != removed:
            left[places.index(a), places.index(b)] -= n / leaving[a]
    return np.linalg.solve(left, right)[places.index("(start)")]


@pytest.mark.parametrize("stretch_seconds", [2_500, 10**9])
def test_credit_equals_direct_solution(spark, stretch_seconds):
    hits = made_up_hits(160)
    paths = paths_of(hits)
    steps = Counter()
    for campaigns, ordered in paths:
        way = ["(start)", *campaigns, "(order)" if ordered else "(lost)"]
        steps.update(zip(way, way[1:]))
    names = {c for campaigns, _ in paths for c in campaigns}
    effect = {c: 1 - order_probability(steps, c) / order_probability(steps) for c in names}
    orders = sum(ordered for _, ordered in paths)
    got = {r.campaign: r for r in campaign_path_attribution(spark.createDataFrame(hits + hits[:9], HIT_FEED), stretch_seconds).collect()}
    assert got.keys() == names
    for c, row in got.items():
        assert row.paths == sum(c in campaigns for campaigns, _ in paths)
        assert row.order_paths == sum(c in campaigns and ordered for campaigns, ordered in paths)
        assert row.removal_effect == pytest.approx(effect[c], abs=1e-9)
        assert row.credit == pytest.approx(orders * effect[c] / sum(effect.values()), abs=1e-9)


def test_without_orders_or_campaigns(spark):
    lost = spark.createDataFrame([hit(1, "2023-01-01", campaign="a"), hit(2, "2023-01-01", visitor=8)], HIT_FEED)
    assert [tuple(r) for r in campaign_path_attribution(lost).collect()] == [("a", 1, 0, 0.0, 0.0)]
    assert campaign_path_attribution(spark.createDataFrame([], HIT_FEED)).collect() == []
