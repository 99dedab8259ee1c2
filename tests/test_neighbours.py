"""Neighbours of stations, and hours that depart from them, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import math
import random

from isoterma.operators import neighbours
from tests.conftest import rows


def nearest(places, count):
    """The nearest stations of each by comparing all of them."""
    found = []
    for a, lat_a, lon_a in places:
        def distance(b):
            north, east = (math.sin(math.radians(x) / 2) ** 2 for x in (b[1] - lat_a, b[2] - lon_a))
            return north + math.cos(math.radians(lat_a)) * math.cos(math.radians(b[1])) * east, b[0]

        found += [(a, b[0]) for b in sorted((b for b in places if b[0] != a), key=distance)[:count]]
    return sorted(found)


def table(spark, places):
    return spark.createDataFrame(places, "id string, latitud double, longitud double")


def test_nearest_stations_equal_a_full_comparison(spark):
    pick = random.Random(3)
    town = [(f"t{i:03}", 4.6 + pick.gauss(0, 0.02), -74.1 + pick.gauss(0, 0.02)) for i in range(60)]
    country = [(f"c{i:03}", pick.uniform(-4, 12), pick.uniform(-79, -67)) for i in range(60)]
    # Stations around the poles and the date line, and one far from all others.
    edges = [(f"p{i}", 89.9 - i / 50, 60.0 * i) for i in range(7)] + [(f"d{i}", i / 10, 179.9 if i % 2 else -179.9) for i in range(7)] + [("far", -50.0, 20.0)]
    places = town + country + edges
    assert rows(neighbours.nearest_stations(table(spark, places))) == nearest(places, 5)


def test_few_equally_near_and_incomplete_stations(spark):
    few = [("a", 0.0, 0.0), ("b", 10.0, 0.0), ("c", -80.0, 170.0)]
    assert rows(neighbours.nearest_stations(table(spark, few))) == nearest(few, 5)
    cross = [("m", 0.0, 0.0), ("z", 1.0, 0.0), ("y", -1.0, 0.0)]
    odd = [*cross, *cross, ("n", None, 1.0), (None, 0.0, 0.0)]
    assert ("m", "y") in rows(neighbours.nearest_stations(table(spark, odd), 1))
    assert neighbours.nearest_stations(table(spark, [])).count() == 0


def test_only_the_station_that_departs_is_reported(spark):
    start = dt.datetime(2024, 1, 1)
    weather = random.Random(5)
    hours = []
    for k in range(24 * 20):
        shared = weather.gauss(0, 3)
        for i, name in enumerate("abcdef"):
            fault = 9.0 if name == "c" and k == 100 else 0.0
            hours.append((name, start + dt.timedelta(hours=k), 20.0 + i + shared + weather.uniform(-0.5, 0.5) + fault))
    table_ = spark.createDataFrame(hours, "estacion_id string, hora timestamp_ntz, temperatura double")
    places = table(spark, [(name, float(i), 0.0) for i, name in enumerate("abcdef")])
    found = neighbours.compare_neighbouring_stations(table_, neighbours.nearest_stations(places)).collect()
    assert [(r.estacion_id, r.hora, r.vecinas) for r in found] == [("c", start + dt.timedelta(hours=100), 5)]
    assert 8 < found[0].diferencia < 10 and found[0].z_score > 10
