"""Small accident feeds and random points for tests."""

from __future__ import annotations

import datetime as dt
import random

from crashflow.schemas import FEED

LANDED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def feature(number, feed_file="accidents/2024-01.geojson", feed_time=LANDED, lat=None, long=None, **fields):
    """One delivered feature; fields left out are null."""
    names = FEED["properties"].dataType.names
    point = None if lat is None and long is None else {"lat": lat, "long": None if long is None else str(long)}
    return {
        "feed_file": feed_file, "feed_time": feed_time, "type": "Feature", "geometry": None,
        "properties": dict.fromkeys(names) | {"id": number, "point": point} | fields,
    }


def feed_of(spark, features):
    return spark.createDataFrame(features, FEED)


def clustered_points(count, seed, spots=12, spread=0.0006):
    """Positions of six decimals around a few spots of one city."""
    rnd = random.Random(seed)
    centres = [(55.7 + rnd.uniform(0, 0.02), 37.6 + rnd.uniform(0, 0.03)) for _ in range(spots)]
    picked = [rnd.choice(centres) for _ in range(count)]
    return [(round(lat + rnd.gauss(0, spread), 6), round(long + rnd.gauss(0, spread), 6)) for lat, long in picked]
