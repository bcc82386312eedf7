"""Samples are placed in the outlines that hold them."""

from feira import load_tables
from feira.operators.geo import check_point_locations
from tables import bundle

from conftest import data_dir

# Made up for the test: a square with a hole, and a state of two triangles.
OUTLINES = [
    ("Acre", "Polygon", "[[[0,0],[10,0],[10,10],[0,10],[0,0]],[[4,4],[6,4],[6,6],[4,6],[4,4]]]"),
    ("Bahia", "MultiPolygon", "[[[[20,0],[30,0],[20,10],[20,0]]],[[[4.5,4.5],[5.5,4.5],[5,5.5],[4.5,4.5]]]]"),
]


def test_counts_own_other_and_no_outline(spark):
    samples = [
        (1, 1.0, 1.0, "x", "AC"),
        (1, 1.0, 1.0, "x", "AC"),
        (1, 4.1, 4.1, "x", "AC"),
        (1, 5.0, 5.0, "x", "AC"),
        (1, 1.0, 21.0, "x", "BA"),
        (1, 9.0, 29.0, "x", "BA"),
        (1, None, 29.0, "x", "BA"),
        (1, 1.0, 21.0, "x", None),
        (1, 1.0, 1.0, "x", "ZZ"),
    ]
    result = check_point_locations(bundle(spark, geolocation=samples, state_shapes=OUTLINES))
    assert {tuple(r) for r in result.collect()} == {
        ("AC", 4, 2, 1, 1, 0),
        ("BA", 3, 1, 0, 1, 1),
        (None, 1, 0, 1, 0, 0),
        ("ZZ", 1, 0, 1, 0, 0),
    }


def test_counts_add_up_to_all_samples(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = check_point_locations(t).collect()
    assert sum(r.points for r in rows) == t["geolocation"].count()
    assert all(r.points == sum(r[2:]) for r in rows)
