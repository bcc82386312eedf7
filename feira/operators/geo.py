"""Geography of revenue: state map, payment hotspots and a kernel density surface."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feira.functions.workers import ship_by_value
from feira.operators.explore import (
    PAYMENTS_BY_COORDINATE_SQL,
    PAYMENTS_BY_STATE_SQL,
    payment_totals_by_coordinate,
    payment_totals_by_state,
)
from feira.session import shared_dir
from feira.sources.geojson import STATE_CODES, state_outlines

T = Mapping[str, DataFrame]


def state_payment_map(t: T, cap: float = 2_000_000) -> DataFrame:
    """Every region outline with its state code, payment total and an intensity capped at ``cap``.

    Payment totals are aggregated to one row per state before the join; the
    join strategy is left to Spark's size checks (a small side is broadcast at
    plan time or by adaptive execution, a large one stays a sort-merge join).
    """
    shapes = state_outlines(t["state_shapes"]).select("name", "code")
    totals = payment_totals_by_state(t).where(F.col("state").isNotNull())
    joined = shapes.join(totals, shapes["code"] == totals["state"], "left")
    total = F.coalesce(F.col("total_payment"), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)")
    return joined.select(
        "name",
        "code",
        total.alias("total_payment"),
        (F.least(total.cast("double"), F.lit(float(cap))) / float(cap)).alias("intensity"),
        (total > F.lit(cap)).alias("above_cap"),
    )


STATE_PAYMENT_MAP_SQL = (
    "WITH codes(name, code) AS (VALUES "
    + ", ".join("('{}', '{}')".format(n, c) for n, c in STATE_CODES.items())
    + "), totals AS ("
    + PAYMENTS_BY_STATE_SQL
    + """)
SELECT s.name, codes.code,
       CAST(coalesce(t.total_payment, 0) AS DECIMAL(38,2)) AS total_payment,
       LEAST(coalesce(t.total_payment, 0)::DOUBLE, 2000000.0) / 2000000.0 AS intensity,
       coalesce(t.total_payment, 0) > 2000000 AS above_cap
FROM state_shapes s LEFT JOIN codes ON codes.name = s.name
LEFT JOIN totals t ON t.state = codes.code
"""
)


def payment_hotspots(t: T, cap: float = 10_000) -> DataFrame:
    """Payment totals per geolocation point with an intensity capped at ``cap`` and an above-cap flag."""
    points = payment_totals_by_coordinate(t)
    total = F.col("total_payment")
    # Capped with when/otherwise: least() would turn a null total into the cap.
    capped = F.when(total > F.lit(cap), F.lit(float(cap))).otherwise(total.cast("double"))
    return points.select(
        "latitude",
        "longitude",
        "total_payment",
        (capped / float(cap)).alias("intensity"),
        F.coalesce(total > F.lit(cap), F.lit(False)).alias("above_cap"),
    )


PAYMENT_HOTSPOTS_SQL = (
    "WITH p AS ("
    + PAYMENTS_BY_COORDINATE_SQL.replace("ORDER BY total_payment", "")
    + """)
SELECT latitude, longitude, total_payment,
       CASE WHEN total_payment > 10000 THEN 10000.0 ELSE total_payment::DOUBLE END / 10000.0 AS intensity,
       coalesce(total_payment > 10000, false) AS above_cap
FROM p
"""
)


DENSITY_SCHEMA = StructType(
    [
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("density", DoubleType()),
        StructField("level", IntegerType()),
    ]
)


def _kernel_sums(
    cells: pa.RecordBatch, total: np.ndarray, width: tuple[float, float], step: tuple[float, float], cov: np.ndarray
) -> None:
    """Add each cell's weighted kernel to the grid nodes within five deviations, where all but 4e-6 of its height ends."""
    grid = len(total)
    inverse = np.linalg.inv(cov)
    norm = 1.0 / (2 * math.pi * math.sqrt(np.linalg.det(cov)))
    reach = [math.ceil(5 * math.sqrt(cov[k, k]) / step[k]) for k in (0, 1)]
    x, y = cells["i"].to_numpy() * width[0], cells["j"].to_numpy() * width[1]
    weight = cells["w"].to_numpy() * norm
    nearest = np.rint(x / step[0]).astype(np.int64), np.rint(y / step[1]).astype(np.int64)
    rows = nearest[1][:, None] + np.arange(-reach[1], reach[1] + 1)
    dy = rows * step[1] - y[:, None]
    for offset in range(-reach[0], reach[0] + 1):
        column = nearest[0] + offset
        dx = (column * step[0] - x)[:, None]
        value = weight[:, None] * np.exp(
            -0.5 * (inverse[0, 0] * dx * dx + 2 * inverse[0, 1] * dx * dy + inverse[1, 1] * dy * dy)
        )
        inside = ((column >= 0) & (column < grid))[:, None] & (rows >= 0) & (rows < grid)
        node = (column[:, None] * grid + rows)[inside]
        total += np.bincount(node, value[inside], grid * grid).reshape(grid, grid)


def point_density_grid(
    t: T, grid: int = 200, levels: int = 25, thresh: float = 0.05, kernel_points: int | None = None
) -> DataFrame:
    """Gaussian kernel density of payment points on a ``grid`` x ``grid`` lattice.

    Points are the rows of :func:`payments_by_coordinate` (x = longitude,
    y = latitude), unweighted.  The kernel covariance is the points' sample
    covariance scaled by n^(-1/3) (Scott's rule); the grid reaches three
    kernel deviations past the data.  Points are added up in cells an eighth of the kernel's smallest deviation wide,
    with linear binning, which keeps the error under half a percent of the peak at any number of points.  Each task adds
    its cells' kernels to the nodes they reach, and Spark sums the nodes.  ``level`` bands nodes by the share of mass held
    by denser nodes; the sparsest ``thresh`` of the mass gets no level.  ``kernel_points`` sets the kernel's width as for
    that many points.
    """
    spark = t["order_headers"].sparkSession
    shared_dir(spark)
    # The points feed two passes (moments, then binning); checkpointing them to
    # the shared folder computes the four-table join once.
    pts = (
        payment_totals_by_coordinate(t)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y"))
        .checkpoint(eager=True)
    )
    stats = pts.agg(
        F.count("*").alias("n"),
        F.var_samp("x").alias("vx"),
        F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("cxy"),
        F.min("x").alias("minx"),
        F.max("x").alias("maxx"),
        F.min("y").alias("miny"),
        F.max("y").alias("maxy"),
    ).first()
    empty = spark.createDataFrame([], DENSITY_SCHEMA)
    # Rows of payments_by_coordinate are distinct points already.
    if stats is None or stats["n"] < 3:
        return empty
    n = stats["n"]
    factor = (kernel_points or n) ** (-1.0 / 3.0)
    cov = np.array([[stats["vx"], stats["cxy"]], [stats["cxy"], stats["vy"]]]) * factor
    if not np.all(np.isfinite(cov)) or np.linalg.det(cov) <= 0:
        return empty
    sx, sy = math.sqrt(cov[0, 0]), math.sqrt(cov[1, 1])
    x0, x1 = stats["minx"] - 3 * sx, stats["maxx"] + 3 * sx
    y0, y1 = stats["miny"] - 3 * sy, stats["maxy"] + 3 * sy
    hx, hy = (x1 - x0) / (grid - 1), (y1 - y0) / (grid - 1)
    fx = fy = math.sqrt(np.linalg.eigvalsh(cov)[0]) / 8
    u = (F.col("x") - F.lit(x0)) / F.lit(fx)
    v = (F.col("y") - F.lit(y0)) / F.lit(fy)
    cells = pts.select(
        F.floor(u).alias("i"),
        F.floor(v).alias("j"),
        (u - F.floor(u)).alias("fu"),
        (v - F.floor(v)).alias("fv"),
    )
    corners = cells.select(
        F.explode(
            F.array(
                F.struct(F.col("i").alias("i"), F.col("j").alias("j"), ((1 - F.col("fu")) * (1 - F.col("fv"))).alias("w")),
                F.struct((F.col("i") + 1).alias("i"), F.col("j").alias("j"), (F.col("fu") * (1 - F.col("fv"))).alias("w")),
                F.struct(F.col("i").alias("i"), (F.col("j") + 1).alias("j"), ((1 - F.col("fu")) * F.col("fv")).alias("w")),
                F.struct((F.col("i") + 1).alias("i"), (F.col("j") + 1).alias("j"), (F.col("fu") * F.col("fv")).alias("w")),
            )
        ).alias("c")
    ).select("c.*")
    bins = corners.groupBy("i", "j").agg(F.sum("w").alias("w"))

    ship_by_value(__name__)

    def add_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((grid, grid))
        for batch in batches:
            for start in range(0, len(batch), 2000):
                _kernel_sums(batch.slice(start, 2000), total, (fx, fy), (hx, hy), cov)
        node = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(total.reshape(-1)[node] / n)], ["node", "part"])

    sums = bins.mapInArrow(add_kernels, "node long, part double").groupBy("node").agg(F.sum("part").alias("part"))
    nodes = spark.range(grid * grid).withColumnRenamed("id", "node").join(sums, "node", "left")
    # The grid has a fixed number of nodes, so ordering all of them is one small task at any input size.
    denser = Window.orderBy(F.desc("density"), "node").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("density").over(denser), F.lit(0.0)) / F.sum("density").over(Window.partitionBy())
    keep = 1.0 - thresh
    band = F.greatest(F.lit(0), F.least(F.lit(levels - 1), F.floor((keep - F.col("before")) / keep * (levels - 1) + 1e-9)))
    return (
        nodes.withColumn("density", F.coalesce("part", F.lit(0.0)))
        .withColumn("before", before)
        .select(
            (F.floor(F.col("node") / grid) * hx + x0).alias("longitude"),
            (F.col("node") % grid * hy + y0).alias("latitude"),
            "density",
            F.when(F.col("before") < keep, band).cast("int").alias("level"),
        )
    )


def exact_density(points: np.ndarray, nodes: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """Direct Gaussian kernel sum at ``nodes`` (for checking the binned surface on small inputs)."""
    inv = np.linalg.inv(cov)
    norm = 1.0 / (2 * math.pi * math.sqrt(np.linalg.det(cov)))
    d = nodes[:, None, :] - points[None, :, :]
    q = inv[0, 0] * d[..., 0] ** 2 + 2 * inv[0, 1] * d[..., 0] * d[..., 1] + inv[1, 1] * d[..., 1] ** 2
    return norm * np.exp(-0.5 * q).mean(axis=1)


def inside_ring(lng: np.ndarray, lat: np.ndarray, ring: np.ndarray) -> np.ndarray:
    """Whether each point is inside a closed ring of (longitude, latitude) corners: a line eastwards crosses it oddly often."""
    inside = np.zeros(len(lng), bool)
    for (x0, y0), (x1, y1) in zip(ring, np.roll(ring, -1, axis=0)):
        if y0 != y1:
            inside ^= ((y0 > lat) != (y1 > lat)) & (lng < x0 + (lat - y0) * (x1 - x0) / (y1 - y0))
    return inside


def inside_outline(lng: np.ndarray, lat: np.ndarray, polygons: list[list[np.ndarray]]) -> np.ndarray:
    """Whether each point is inside the first ring of one of the polygons and none of its further rings."""
    inside = np.zeros(len(lng), bool)
    for outer, *holes in polygons:
        one = inside_ring(lng, lat, outer)
        for hole in holes:
            one &= ~inside_ring(lng, lat, hole)
        inside |= one
    return inside


def check_point_locations(t: T) -> DataFrame:
    """Per state of the geolocation samples: how many lie in that state's outline, in another, in none, or nowhere.

    Repeated samples are counted before their place is looked up.  The outlines, one per state of the country, are
    sent to every task.
    """
    outlines = [
        (row.code, [[np.array(ring, float) for ring in polygon] for polygon in row.polygons if polygon])
        for row in state_outlines(t["state_shapes"]).select("code", "polygons").where("polygons is not null").collect()
    ]
    ship_by_value(__name__)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lng, lat = (batch[c].to_numpy(zero_copy_only=False).astype(float) for c in ("geolocation_lng", "geolocation_lat"))
            state = np.array(batch["geolocation_state"].to_pylist(), object)
            own, other = np.zeros(len(lng), bool), np.zeros(len(lng), bool)
            for code, polygons in outlines:
                inside = inside_outline(lng, lat, polygons)
                same = np.array([code is not None and s == code for s in state], bool)
                own |= inside & same
                other |= inside & ~same
            yield pa.RecordBatch.from_arrays(
                [batch["geolocation_state"], batch["n"], pa.array(own), pa.array(other & ~own)], ["geolocation_state", "n", "own", "other"]
            )

    samples = t["geolocation"].groupBy("geolocation_state", "geolocation_lat", "geolocation_lng").agg(F.count("*").alias("n"))
    known = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    missing = samples.where(~known).select("geolocation_state", "n", F.lit(None).cast("boolean").alias("own"), F.lit(None).cast("boolean").alias("other"))
    schema = "geolocation_state string, n long, own boolean, other boolean"
    placed = samples.where(known).mapInArrow(place, schema).union(missing)

    def points(condition: str):
        return F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))

    return placed.groupBy("geolocation_state").agg(
        F.sum("n").alias("points"),
        points("own").alias("inside_own_state"),
        points("other").alias("inside_other_state"),
        points("not own and not other").alias("outside_all"),
        points("own is null").alias("without_coordinates"),
    )
