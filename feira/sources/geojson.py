"""Region outlines: GeoJSON coordinate text to state codes and nested coordinate arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The 27 Brazilian federative units: Portuguese name (with accents) and code.
STATE_CODES = {
    "Acre": "AC",
    "Alagoas": "AL",
    "Amapá": "AP",
    "Amazonas": "AM",
    "Bahia": "BA",
    "Ceará": "CE",
    "Distrito Federal": "DF",
    "Espírito Santo": "ES",
    "Goiás": "GO",
    "Maranhão": "MA",
    "Mato Grosso": "MT",
    "Mato Grosso do Sul": "MS",
    "Minas Gerais": "MG",
    "Pará": "PA",
    "Paraíba": "PB",
    "Paraná": "PR",
    "Pernambuco": "PE",
    "Piauí": "PI",
    "Rio de Janeiro": "RJ",
    "Rio Grande do Norte": "RN",
    "Rio Grande do Sul": "RS",
    "Rondônia": "RO",
    "Roraima": "RR",
    "Santa Catarina": "SC",
    "São Paulo": "SP",
    "Sergipe": "SE",
    "Tocantins": "TO",
}

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"


def state_code(name) -> F.Column:
    """Two-letter code of a state's Portuguese name; any other name gives null."""
    mapping = F.create_map(*[F.lit(x) for kv in STATE_CODES.items() for x in kv])
    return F.try_element_at(mapping, name)


def state_outlines(shapes: DataFrame) -> DataFrame:
    """One row per outline: name, code, geometry type and polygons -> rings -> points -> [lng, lat].

    A Polygon becomes a list of one polygon; a MultiPolygon keeps its polygons.
    """
    polygons = (
        F.when(F.col("geometry_type") == "Polygon", F.array(F.from_json("coordinates", POLYGON)))
        .when(F.col("geometry_type") == "MultiPolygon", F.from_json("coordinates", MULTI_POLYGON))
    )
    return shapes.select(
        "name",
        state_code(F.col("name")).alias("code"),
        "geometry_type",
        polygons.alias("polygons"),
    )


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a GeoJSON FeatureCollection file into (name, geometry_type, coordinates text) rows."""
    schema = (
        "features array<struct<properties: struct<name: string>, "
        "geometry: struct<type: string, coordinates: string>>>"
    )
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return doc.select(F.inline("features")).select(
        F.col("properties.name").alias("name"),
        F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coordinates"),
    )
