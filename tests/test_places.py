"""Nearest sellers and delivery areas on made-up places whose answers are known."""

from feira.operators.places import delivery_clusters, nearest_sellers
from tables import bundle


def at(zip_code, lat, lng):
    return (zip_code, lat, lng, "x", "SP")


def test_sellers_far_away_and_at_equal_distance(spark):
    places = [at(1, 0.0, -40.0), at(2, 0.0, -40.5), at(3, 0.0, -39.5), at(4, -34.9, -74.9), at(5, 50.0, -40.0), at(6, None, -40.0)]
    customers = [(str(i), "p", z, "x", "SP") for i, z in enumerate([1, 1, 4, 5, 6, 7, None])]
    sellers = [("d", 2, "x", "SP"), ("c", 3, "x", "SP"), ("b", 2, "x", "SP"), ("a", 4, "x", "SP"), ("z", 5, "x", "SP"), ("y", None, "x", "SP")]
    found = {tuple(r)[:3]: r["distance_km"] for r in nearest_sellers(bundle(spark, geolocation=places, customers=customers, sellers=sellers)).collect()}
    assert sorted(found) == [(1, 1, "b"), (1, 2, "c"), (1, 3, "d"), (4, 1, "a"), (4, 2, "b"), (4, 3, "d")]
    assert found[1, 1, "b"] == found[1, 2, "c"] == 55.6 and found[4, 1, "a"] == 0
    assert [r[1:3] for r in nearest_sellers(bundle(spark, geolocation=places, customers=customers, sellers=sellers[:1])).collect()] == [(1, "d")] * 2
    assert nearest_sellers(bundle(spark)).count() == 0


def test_chained_areas_and_outliers(spark):
    """Places every 80 km form one area; a small one beside it belongs to it, one far off to none."""
    places = [at(10 + i, -10.0, -50.0 + 0.73 * i) for i in range(6)] + [at(1, -10.8, -50.0), at(2, -20.0, -50.0), at(3, -30.0, -60.0)]
    deliveries = {**{10 + i: 30 for i in range(6)}, 1: 1, 2: 1, 3: 100, 4: 5}
    customers = [(f"{z}-{i}", "p", z, "x", "SP") for z, n in deliveries.items() for i in range(n)]
    orders = [(f"o{c[0]}", c[0], "delivered", None, None, None, "2018-01-01 00:00:00", None) for c in customers] + [("x", "2-0", "created", *[None] * 5)]
    t = bundle(spark, geolocation=places, customers=customers, order_headers=orders)
    found = {r[0]: tuple(r)[1:] for r in delivery_clusters(t, least_percent=12).collect()}
    assert found == {**{10 + i: (30, True, 10) for i in range(6)}, 1: (1, False, 10), 2: (1, False, None), 3: (100, True, 3)}
    assert delivery_clusters(bundle(spark)).count() == 0
