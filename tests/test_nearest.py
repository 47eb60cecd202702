"""The nearest place against all pairs, on positions made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from wardstat.operators import nearest
from wardstat.operators.nearest import nearest_places

POSITIONS = "id long, latitude double, longitude double"


def km(a, b) -> float:
    p, q = math.radians(a[1]), math.radians(b[1])
    across = math.sin(math.radians(a[2] - b[2]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1.0, math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * across)))


@pytest.mark.parametrize("crowd", [3, 200])
def test_nearest_equals_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(nearest, "CROWD", crowd)
    draw = random.Random(1)
    anywhere = [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(120)]
    town = [(-23.5 + draw.gauss(0, 0.01), -46.6 + draw.gauss(0, 0.01)) for _ in range(150)]
    edges = [(10.0, 179.999), (10.0, -179.999), (10.0, 180.0), (10.0, -180.0), (90.0, 0.0), (90.0, 77.0), (-90.0, 5.0), (89.9, -100.0),
             (0.0, 1.0), (0.0, -1.0), (0.0, 0.0), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0)]
    missing = [(None, 1.0), (1.0, None), (91.0, 0.0), (0.0, 181.0), (None, None)]
    spots = [(i, *x) for i, x in enumerate(anywhere + town + edges + missing)]
    draw.shuffle(spots)
    places, targets = spots[::2], spots[1::2]
    found = nearest_places(spark.createDataFrame(places, POSITIONS), spark.createDataFrame(targets, POSITIONS)).collect()
    assert len(found) == len(places)
    valid = {x[0]: x for x in spots if None not in x and abs(x[1]) <= 90 and abs(x[2]) <= 180}
    for key, target, distance in found:
        if key not in valid:
            assert target is None and distance is None
            continue
        wanted = min((round(km(valid[key], x), 9), x[0]) for x in targets if x[0] in valid)
        assert target == wanted[1] and distance == pytest.approx(wanted[0], abs=1e-6)


def test_no_targets_give_nulls(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, None, None)], POSITIONS)
    assert sorted(map(tuple, nearest_places(places, places.where("id = 2")).collect())) == [(1, None, None), (2, None, None)]
    assert nearest_places(places.limit(0), places).count() == 0
