"""Density grid, region outlines, profiles and approximate statistics against direct computations."""

import math

import duckdb
import numpy as np
import pandas as pd

from feira import load_tables
from feira.operators import approx, explore, geo, profiling
from feira.sources.geojson import STATE_CODES, state_outlines
from tables import bundle

from conftest import data_dir


def test_density_grid_matches_direct_kernel_sum(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    grid = geo.point_density_grid(t).toPandas()
    assert len(grid) == 200 * 200
    pts = (
        explore.payments_by_coordinate(t)
        .where("latitude is not null and longitude is not null")
        .selectExpr("cast(longitude as double) x", "cast(latitude as double) y")
        .toPandas()
        .to_numpy()
    )
    cov = np.cov(pts.T) * len(pts) ** (-1 / 3)
    sample = grid.sample(3000, random_state=7)
    exact = geo.exact_density(pts, sample[["longitude", "latitude"]].to_numpy(), cov)
    assert np.abs(exact - sample["density"].to_numpy()).max() <= 0.01 * grid["density"].max()
    levels = grid["level"].dropna()
    assert levels.min() >= 0 and levels.max() == 24
    mass_without_level = grid.loc[grid["level"].isna(), "density"].sum() / grid["density"].sum()
    assert mass_without_level <= 0.05 + 1e-9


def test_density_grid_needs_three_points(spark):
    t = bundle(spark)
    assert geo.point_density_grid(t).count() == 0


def test_state_outlines(spark):
    shapes = load_tables(spark, data_dir("sf0.001"))["state_shapes"]
    rows = state_outlines(shapes).collect()
    assert len(rows) == 27 and all(r.code == STATE_CODES[r.name] for r in rows)
    multi = [r for r in rows if r.geometry_type == "MultiPolygon"]
    single = [r for r in rows if r.geometry_type == "Polygon"]
    assert multi and all(len(r.polygons) >= 1 for r in multi)
    assert all(len(r.polygons) == 1 and len(r.polygons[0][0][0]) == 2 for r in single)


def test_profile_matches_pandas(spark):
    # Rows made up for the test: nulls, a repeated row, negatives and zeros.
    rows = [("a", 1.0, -2), ("b", 0.0, 0), ("a", 1.0, -2), (None, None, 5), ("c", 2.5, None)]
    df = spark.createDataFrame(rows, "s string, d double, n bigint")
    got = {r.feature: r for r in profiling.profile_table(df, "t").collect()}
    pdf = pd.DataFrame(rows, columns=["s", "d", "n"])
    assert got["s"].duplicate == 1 and got["s"].data_type == "string"
    assert got["d"].null_pct == round(100 * 1 / 5, 3) and got["n"].neg_pct == 40.0 and got["d"].zero_pct == 20.0
    assert got["s"].n_unique == pdf["s"].nunique() == 3
    assert got["n"].sample_unique == sorted(str(v) for v in {-2, 0, 5})
    assert got["s"].neg_pct == 0.0


def test_missingness_fractions(spark):
    t = load_tables(spark, data_dir("odd"))
    rows = profiling.missingness_matrix(t).collect()
    assert len({r.column_name for r in rows}) == 40
    assert all(0.0 <= r.null_fraction <= 1.0 for r in rows)
    wide = profiling.wide_order_table(t)
    assert sum(r.rows for r in rows if r.column_name == "order_id") == wide.count()


def test_approx_buyers_within_tolerance(spark):
    source = data_dir("sf0.01")
    got = {r.customer_city: r.buyers for r in approx.approx_distinct_buyers_by_city(load_tables(spark, source)).collect()}
    exact = duckdb.sql(
        f"SELECT c.customer_city, COUNT(DISTINCT c.customer_unique_id) FROM '{source}/customers.parquet' c "
        f"WHERE c.customer_id IN (SELECT customer_id FROM '{source}/order_headers.parquet') GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for city, n in exact:
        if n <= 1000:
            assert got[city] == n
        assert math.isclose(got[city], n, rel_tol=0.03)


def test_approx_quartiles_rank_error(spark):
    source = data_dir("sf0.01")
    r = approx.approx_price_freight_quartiles(load_tables(spark, source)).first()
    prices = np.sort(duckdb.sql(f"SELECT price FROM '{source}/order_items.parquet' WHERE price IS NOT NULL").fetchnumpy()["price"])
    n = len(prices)
    for p, v in ((0.25, r.q1_price), (0.5, r.median_price), (0.75, r.q3_price)):
        lo, hi = np.searchsorted(prices, v, "left"), np.searchsorted(prices, v, "right")
        assert hi > lo
        assert min(abs(rank - p * n) for rank in range(lo, hi + 1)) <= 0.005 * n
    assert r.min_price == prices[0] and r.max_price == prices[-1]


def test_profile_tables_counts_match_duckdb(spark):
    source = data_dir("odd")
    t = load_tables(spark, source)
    got = {(r.table_name, r.feature): r for r in profiling.profile_tables(t).collect()}
    con = duckdb.connect()
    for table in profiling.MARKETPLACE_TABLES:
        path = f"{source}/{table}.parquet"
        df = t[table]
        numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("long", "double")}
        n = con.execute(f"SELECT COUNT(*) FROM '{path}'").fetchone()[0]
        distinct_rows = con.execute(f"SELECT COUNT(*) FROM (SELECT DISTINCT * FROM '{path}')").fetchone()[0]
        for c in df.columns:
            r = got[(table, c)]
            nulls, neg, zero, unique = con.execute(
                f"SELECT COUNT(*) FILTER (WHERE {c} IS NULL), "
                + (f"COUNT(*) FILTER (WHERE {c} < 0), COUNT(*) FILTER (WHERE {c} = 0), " if c in numeric else "0, 0, ")
                + f"COUNT(DISTINCT {c}) FROM '{path}'"
            ).fetchone()
            assert r.null_pct == (round(100 * nulls / n, 3) if n else 0.0)
            assert (r.neg_pct, r.zero_pct) == ((round(100 * neg / n, 3), round(100 * zero / n, 3)) if n else (0.0, 0.0))
            assert r.duplicate == n - distinct_rows
            assert r.n_unique == unique
            assert len(r.sample_unique) == min(20, unique)


def test_state_outlines_equal_a_direct_json_parse(spark):
    import json

    source = data_dir("sf0.001")
    shapes = load_tables(spark, source)["state_shapes"]
    got = {r.name: r for r in state_outlines(shapes).collect()}
    raw = duckdb.sql(f"SELECT name, geometry_type, coordinates FROM '{source}/state_shapes.parquet'").fetchall()
    assert len(got) == len(raw)
    for name, kind, text in raw:
        coords = json.loads(text)
        expected = [coords] if kind == "Polygon" else coords
        row = got[name]
        assert row.code == STATE_CODES.get(name)
        assert [[[list(p) for p in ring] for ring in poly] for poly in row.polygons] == expected
