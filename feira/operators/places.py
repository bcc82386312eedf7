"""Places on the map: the sellers nearest to every customer zip prefix, and dense delivery areas.

Zip prefixes lie at the mean of their samples.  Places are compared within a grid, never all with all.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from math import radians

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feira.functions.stored import stored
from feira.operators.freight import EARTH_RADIUS_KM, distance_km, zip_places

T = Mapping[str, DataFrame]

# Degrees of the cells in which sellers are looked for, round by round; the last ones reach across the country.
SEARCH_CELLS = (0.125, 0.5, 2.0, 8.0, 64.0)

NEAR_KM = 100
# Any two places in a cell of so many degrees are near; near places are at most two cells apart anywhere in the country.
AREA_CELL = 0.6
AREA_REACH = 2


def _cell(size: float, prefix: str = "") -> list[Column]:
    """Row and column of a place in a grid of cells of ``size`` degrees."""
    return [F.floor(F.degrees(c) / size).alias(prefix + name) for c, name in (("lat", "row"), ("lng", "column"))]


def _in_cells_around(places: DataFrame, reach: int) -> DataFrame:
    """Each place once for every cell (row, column) at most ``reach`` away from its own one (own_row, own_column)."""
    for name in ("row", "column"):
        places = places.withColumn(name, F.explode(F.expr(f"sequence(own_{name} - {reach}, own_{name} + {reach})")))
    return places


def nearest_sellers(t: T, k: int = 3) -> DataFrame:
    """The ``k`` sellers nearest to every zip prefix of customers, equal distances (in hundredths of a km) by seller_id.

    Each round looks for sellers in a zip prefix's own cell and the eight around it.  Who finds ``k`` of them closer than
    the edge of these cells is done; the others go on with larger cells.
    """
    places = stored(zip_places(t["geolocation"]), "zip-places")
    first = F.row_number().over(Window.partitionBy("zip").orderBy("seller_id"))
    sellers = t["sellers"].select(F.col("seller_zip_code_prefix").alias("zip"), "seller_id").withColumn("at", first).where(F.col("at") <= k).drop("at")
    sellers = stored(sellers.join(places, "zip").select("seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"), "lat", "lng"), "seller-places")
    searching = t["customers"].select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(places, "zip")

    done = []
    nearest = Window.partitionBy("zip").orderBy("km", "seller_id")
    for size in SEARCH_CELLS:
        met = _in_cells_around(searching.select("*", *_cell(size, "own_")), 1).join(sellers.select("seller_id", "seller_lat", "seller_lng", *_cell(size)), ["row", "column"])
        km = F.round(distance_km(*[F.col(c) for c in ("lat", "lng", "seller_lat", "seller_lng")]), 2)
        ranked = met.select("zip", "lat", "lng", "seller_id", km.alias("km")).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if size == SEARCH_CELLS[-1]:
            done.append(ranked)
            break
        ranked = stored(ranked, "nearest-sellers")
        # How far the meridian is that bounds the cells; their upper and lower edges are farther.
        edge = F.asin(F.cos("lat") * F.sin(F.lit(radians(size)))) * EARTH_RADIUS_KM
        finished = ranked.where((F.col("rank") == k) & (F.col("km") + 0.01 < edge)).select("zip")
        done.append(ranked.join(finished, "zip", "left_semi"))
        searching = stored(searching.join(finished, "zip", "left_anti"), "searching")
        if searching.isEmpty():
            break
    found = reduce(DataFrame.union, [rows.select("zip", "rank", "seller_id", "km") for rows in done])
    return found.select(F.col("zip").alias("customer_zip_code_prefix"), "rank", "seller_id", F.col("km").alias("distance_km"))


ZIP_PLACES_SQL = """z AS MATERIALIZED (
  SELECT geolocation_zip_code_prefix AS zip, radians(AVG(geolocation_lat)) AS lat, radians(AVG(geolocation_lng)) AS lng
  FROM geolocation WHERE geolocation_lng BETWEEN -75 AND -34 AND geolocation_lat BETWEEN -35 AND 5 GROUP BY 1
)"""

KM_SQL = "6371 * 2 * asin(sqrt(LEAST(1, sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ^ 2)))"

NEAREST_SELLERS_SQL = f"""
WITH {ZIP_PLACES_SQL}
SELECT c.zip AS customer_zip_code_prefix, CAST(ROW_NUMBER() OVER n AS INTEGER) AS rank, s.seller_id, ROUND({KM_SQL}, 2) AS distance_km
FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM customers) c JOIN z a ON a.zip = c.zip
CROSS JOIN sellers s JOIN z b ON b.zip = s.seller_zip_code_prefix
WINDOW n AS (PARTITION BY c.zip ORDER BY ROUND({KM_SQL}, 2), s.seller_id)
QUALIFY ROW_NUMBER() OVER n <= 3
"""


def _joined_cells(links: DataFrame) -> dict[tuple[int, int], tuple[int, int]]:
    """A common name for all cells that are linked directly or through others.

    The country has at most 5,000 cells, each linked to at most 24 around it, so the links fit the driver.
    """
    name: dict[tuple[int, int], tuple[int, int]] = {}

    def find(cell: tuple[int, int]) -> tuple[int, int]:
        while name.setdefault(cell, cell) != cell:
            name[cell] = cell = name[name[cell]]
        return cell

    for row in links.collect():
        a, b = find((row[0], row[1])), find((row[2], row[3]))
        name[max(a, b)] = min(a, b)
    return {cell: find(cell) for cell in name}


def delivery_clusters(t: T, least_percent: int = 1) -> DataFrame:
    """Zip prefixes with deliveries, grouped into dense areas; those outside all areas have no cluster.

    A zip prefix is core if the ones within 100 km, itself included, hold at least ``least_percent`` of all deliveries.
    Core ones near each other, directly or through others, form a cluster named after the smallest; any other joins the
    cluster of its nearest core one, if that is near.

    All places in a cell of the grid are near each other.  A cell's deliveries are therefore added up once for all of
    them, its core places are always in one cluster, and clusters are joined from links between cells.
    """
    delivered = t["order_headers"].where("order_delivered_customer_date is not null").select("customer_id")
    zips = delivered.join(t["customers"].select("customer_id", F.col("customer_zip_code_prefix").alias("zip")), "customer_id")
    places = zips.groupBy("zip").agg(F.count("*").alias("n")).join(zip_places(t["geolocation"]), "zip")
    places = stored(places.select("*", *_cell(AREA_CELL)), "delivery-places")
    cell = ["row", "column"]

    def with_distance(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("km", distance_km(*[F.col(c) for c in ("own_lat", "own_lng", "lat", "lng")]))

    def asking(some: DataFrame) -> DataFrame:
        return some.select(*[F.col(c).alias(f"own_{c}") for c in ("zip", "lat", "lng", *cell)])

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        """Every pair of near places in different cells; columns of the first one begin with 'own_'."""
        pairs = _in_cells_around(asking(some), AREA_REACH).where("own_row <> row or own_column <> column").join(others, cell)
        return with_distance(pairs).where(F.col("km") <= NEAR_KM)

    in_cell = places.groupBy(*cell).agg(F.sum("n").alias("in_cell"))
    beyond = near(places, places).groupBy(F.col("own_zip").alias("zip")).agg(F.sum("n").alias("beyond"))
    total = places.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    held = F.col("in_cell") + F.coalesce("beyond", F.lit(0))
    judged = places.join(in_cell, cell).join(beyond, "zip", "left").withColumn("is_core", held * 100 >= total * least_percent)
    judged = stored(judged.select(*places.columns, "is_core"), "judged-places")

    core = judged.where("is_core")
    joined = _joined_cells(near(core, core).select("own_row", "own_column", *cell).distinct())
    names = places.sparkSession.createDataFrame([(*a, *b) for a, b in joined.items()], "row long, column long, area_row long, area_column long")
    area = [F.coalesce(f"area_{c}", c).alias(f"area_{c}") for c in cell]
    core = core.join(names, cell, "left").select("zip", "lat", "lng", *cell, *area)
    clusters = core.groupBy("area_row", "area_column").agg(F.min("zip").alias("cluster"))
    core = stored(core.join(clusters, ["area_row", "area_column"]).select("zip", "lat", "lng", *cell, "cluster"), "core-places")

    others = judged.where("not is_core")
    same_cell = with_distance(asking(others).withColumns({c: F.col(f"own_{c}") for c in cell}).join(core, cell))
    columns = ["own_zip", "zip", "km", "cluster"]
    reached = near(others, core).select(*columns).union(same_cell.select(*columns))
    reached = reached.groupBy(F.col("own_zip").alias("zip")).agg(F.min_by("cluster", F.struct("km", "zip")).alias("cluster"))
    found = judged.join(core.select("zip", "cluster").union(reached), "zip", "left")
    return found.select(F.col("zip").alias("zip_code_prefix"), F.col("n").alias("deliveries"), "is_core", "cluster")


DELIVERY_CLUSTERS_SQL = f"""
WITH RECURSIVE {ZIP_PLACES_SQL}, p AS MATERIALIZED (
  SELECT z.zip, z.lat, z.lng, COUNT(*) AS n
  FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id JOIN z ON z.zip = c.customer_zip_code_prefix
  WHERE o.order_delivered_customer_date IS NOT NULL GROUP BY ALL
), near AS MATERIALIZED (
  SELECT a.zip AS a, b.zip AS b, b.n, {KM_SQL} AS km FROM p a JOIN p b ON {KM_SQL} <= 100
), core AS MATERIALIZED (SELECT a AS zip FROM near GROUP BY 1 HAVING SUM(n) * 100 >= (SELECT SUM(n) FROM p)),
links AS MATERIALIZED (SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reach AS (SELECT zip AS a, zip AS b FROM core UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a),
clusters AS (SELECT a AS zip, MIN(b) AS cluster FROM reach GROUP BY 1),
nearest AS (SELECT near.a AS zip, arg_min(c.cluster, (near.km, near.b)) AS cluster FROM near JOIN clusters c ON c.zip = near.b GROUP BY 1)
SELECT p.zip AS zip_code_prefix, p.n AS deliveries, c.zip IS NOT NULL AS is_core, COALESCE(c.cluster, nearest.cluster) AS cluster
FROM p LEFT JOIN clusters c ON c.zip = p.zip LEFT JOIN nearest ON nearest.zip = p.zip
"""
