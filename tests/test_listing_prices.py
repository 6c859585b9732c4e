"""Price model and comparable prices against plain versions on small made-up listings."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.ml.gram import least_squares
from kestrel.ml.sparse import sparse_least_squares
from kestrel.operators import nearest_places
from kestrel.plans import listing_prices
from kestrel.plans.listings import listing_record_parse

LISTING = ("file_name string, line_no int, id bigint, room_type string, district string, area string, latitude double, "
           "longitude double, price double, min_nights int, reviews int, host_listings int, available_days int")


@pytest.fixture(scope="module")
def listings(spark):
    """Made-up listings: a crowded place, towns, lone ones, both sides of the date line, and a pole."""
    rng = random.Random(3)
    places = [(52.5, 13.4)] * 40
    places += [(52.5 + rng.random() / 50, 13.4 + rng.random() / 50) for _ in range(150)]
    places += [(round(rng.uniform(-80, 80), 1), round(rng.uniform(-180, 180), 1)) for _ in range(40)]
    places += [(10 + i / 1000, side * 179.9995) for i in range(8) for side in (1, -1)] + [(90.0, 0.0), (90.0, 120.0), (-0.0, 0.0)]
    places += [(None, 13.4), (95.0, 13.4), (float("nan"), 1.0)]
    rows = [(rng.choice("ab"), i, 7, "rare" if i % 60 == 0 else rng.choice(["flat", "room"]), f"d{i % 3}", f"a{i % 3}-{i % 11}",
             lat, lon, float(rng.randint(20, 300)), i % 4, rng.randint(0, 90), 1, i % 365)
            for i, (lat, lon) in enumerate(places)]
    return spark.createDataFrame(rows, LISTING).checkpoint()


def _metres(a, b):
    (lat, lon), (lat2, lon2) = [[math.radians(x) for x in (r["latitude"], r["longitude"])] for r in (a, b)]
    chord = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(1, chord))) + 0.5)


def test_comparable_prices_match_all_pairs(listings):
    rows = [r for r in listings.collect() if r["latitude"] is not None and -90 <= r["latitude"] <= 90]
    expected = {}
    for row in rows:
        near = sorted((_metres(row, r), r["file_name"], r["line_no"], r["price"]) for r in rows
                      if r is not row and r["room_type"] == row["room_type"])[:10]
        expected[row["line_no"]] = (len(near), float(np.median([n[3] for n in near])) if near else None,
                                    near[-1][0] if near else None)
    found = listing_prices.comparable_prices(listings).collect()
    assert {r["line_no"]: (r["n_comparables"], r["median_price"], r["farthest_m"]) for r in found} == expected
    assert len(found) == len(rows)


def test_search_reaches_little_farther_than_the_nearest(spark):
    """Made-up places: all within reach of one are sorted, so they must be few, but enough."""
    rng, k = np.random.default_rng(4), 11
    data = [("many", float(lat), float(lon), 1 + i % 3) for i, (lat, lon) in enumerate(rng.uniform([52, 13], [53, 14], (2000, 2)))]
    data += [("few", 52.0 + i, 13.0, 1) for i in range(5)]
    places = spark.createDataFrame(data, "room_type string, lat double, lon double, _n long")
    found = nearest_places._reaches(places, k, "room_type").toPandas()
    assert len(found) == len(data) and (found["reach"][found["room_type"] == "few"] >= math.pi).all()
    found = found[found["room_type"] == "many"].merge(places.toPandas())
    lat, lon = np.radians(found["lat"].to_numpy()), np.radians(found["lon"].to_numpy())
    chord = (np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2)
    held = (2 * np.arcsin(np.sqrt(chord)) <= found["reach"].to_numpy()[:, None] + 1e-12) @ found["_n"].to_numpy()
    assert held.min() >= k and held.mean() < 5 * k


def test_price_model_leaves_no_residual_in_any_category(spark, odd_dir):
    priced = listing_prices.expected_prices(listing_record_parse(spark, odd_dir)).withColumn(
        "rest", F.col("price") - F.col("expected_price"))
    assert priced.count() > 1000
    for category in listing_prices.CATEGORIES:
        assert all(abs(r["rest"]) < 1e-4 for r in priced.groupBy(category).agg(F.sum("rest").alias("rest")).collect())
    for count in listing_prices.COUNTS:
        assert abs(priced.agg(F.sum(F.col("rest") * F.col(count))).first()[0]) < 1e-2


def test_price_model_equals_dense_least_squares(listings):
    rows = listing_prices.expected_prices(listings).collect()
    levels = [sorted({r[c] for r in rows}) for c in listing_prices.CATEGORIES]
    features = np.array([[1.0, *[r[c] for c in listing_prices.COUNTS],
                          *[float(r[c] == v) for c, vs in zip(listing_prices.CATEGORIES, levels) for v in vs]] for r in rows])
    prices = np.array([r["price"] for r in rows])
    expected = features @ np.linalg.lstsq(features, prices, rcond=None)[0]
    assert np.allclose([r["expected_price"] for r in rows], expected, atol=1e-6)
    assert listing_prices.expected_prices(listings.limit(0)).count() == 0


def test_sparse_solver_equals_the_gram_form(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 100))
    y = x @ rng.normal(size=100) + rng.normal(size=400)
    df = spark.createDataFrame([(row.tolist(), float(label)) for row, label in zip(x, y)], "values array<double>, label double")
    _, weights, _ = least_squares(df, [F.col("values")[i] for i in range(100)], F.col("label"), intercept=False)
    found = sparse_least_squares(df.withColumn("indices", F.sequence(F.lit(0), F.lit(99))), 100)
    assert np.allclose(found, weights, atol=1e-8)


def test_sparse_solver_takes_a_hundred_thousand_features(spark):
    rows = spark.range(100_000, numPartitions=4).select(
        F.array(F.col("id").cast("int"), F.lit(100_000)).alias("indices"), F.array(F.lit(1.0), F.lit(1.0)).alias("values"),
        (F.col("id") % 7).cast("double").alias("label"))
    found = sparse_least_squares(rows, 100_001)
    assert np.allclose(found[:-1] + found[-1], np.arange(100_000) % 7, atol=1e-6)
