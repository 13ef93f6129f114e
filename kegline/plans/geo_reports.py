"""Proximity reports over the current breweries with usable coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegline.functions import geo, text
from kegline.operators import spatial
from kegline.operators.crawls import current_breweries
from kegline.runtime import cut_lineage
from kegline.sources import tables


def _located(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    cols = ["latitude", "longitude", *extra]
    cur = current_breweries(tables.records(spark, data_dir), tables.crawl_runs(spark, data_dir), cols)
    return cur.where(geo.usable())


def nearest_breweries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest other current breweries of each current brewery."""
    pts = cut_lineage(_located(spark, data_dir).select("id", "latitude", "longitude"))
    return spatial.nearest_neighbours(pts, k)


def close_brewery_pairs(spark: SparkSession, data_dir: str, km: float = 0.5) -> DataFrame:
    """Every unordered pair of current breweries at most ``km`` apart."""
    pts = _located(spark, data_dir).select("id", "latitude", "longitude")
    return spatial.pairs_within(pts, km)


def duplicate_clusters(spark: SparkSession, data_dir: str, km: float = 2.0) -> DataFrame:
    """Groups of current breweries with the same normalised name within ``km``, linked transitively.

    Breweries with the same name key at identical coordinates are linked by
    definition and collapse to one node first; only distinct locations are
    paired through the spatial grid.
    """
    pts = cut_lineage(_located(spark, data_dir, "name").select(
        "id", "latitude", "longitude", text.name_key(F.col("name")).alias("name_key")
    ).where(F.col("name_key").isNotNull()))
    loc = ["name_key", "latitude", "longitude"]
    nodes = pts.groupBy(*loc).agg(F.min("id").alias("node"), F.count("*").alias("m"))
    edges = cut_lineage(spatial.pairs_within(
        nodes.select(F.col("node").alias("id"), "latitude", "longitude", "name_key"), km, key=["name_key"]
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    touched = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    linked_nodes = nodes.where(F.col("m") > 1).select("node").unionByName(touched).distinct()
    labels = spatial.connected_components(edges, linked_nodes)
    members = pts.join(nodes.select(*loc, "node"), loc).join(labels, "node")
    sizes = members.groupBy("label").agg(F.count("*").alias("size"))
    out = members.join(sizes, "label").where(F.col("size") >= 2)
    return out.select("id", F.col("label").alias("cluster_id"), F.col("size").cast("long"))


def location_clusters(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    """Partition current brewery locations into ``k`` k-means clusters (a fixed point of Lloyd's algorithm)."""
    pts = cut_lineage(_located(spark, data_dir).select("id", "latitude", "longitude"))
    n_distinct = pts.select("latitude", "longitude").distinct().limit(k).count()
    if n_distinct == 0:
        return spark.createDataFrame([], "id STRING, cluster INT, centroid_latitude DOUBLE, centroid_longitude DOUBLE")
    assigned, centres = spatial.kmeans_fixed_point(pts, min(k, n_distinct), seed=seed)
    table = spark.createDataFrame(
        [(i, la, lo) for i, (la, lo) in enumerate(centres)], "cluster INT, centroid_latitude DOUBLE, centroid_longitude DOUBLE"
    )
    return assigned.join(F.broadcast(table), "cluster").select(
        "id", F.col("cluster").cast("int"), "centroid_latitude", "centroid_longitude"
    )


# DuckDB: usable current breweries as ``pts``, and the same haversine formula.
POINTS_SQL = """
WITH crawls AS (
  SELECT r.crawl_id,
         row_number() OVER (PARTITION BY c.endpoint ORDER BY c.started_at DESC, r.crawl_id DESC) AS rn
  FROM (SELECT DISTINCT crawl_id FROM brewery_records) r JOIN crawl_runs c USING (crawl_id)
), cur AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT b.*, row_number() OVER (PARTITION BY b.id ORDER BY b.page, b.pos, b.landed_at, b.crawl_id) AS rk
    FROM brewery_records b WHERE b.crawl_id IN (SELECT crawl_id FROM crawls WHERE rn = 1)
  ) WHERE rk = 1
), pts AS (
  SELECT id, latitude, longitude FROM cur
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90
    AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
), d AS (
  SELECT a.id AS id, b.id AS other,
         2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))))) AS distance_km
  FROM pts a JOIN pts b ON a.id <> b.id
)
"""

NEAREST_BREWERIES_SQL = POINTS_SQL + """
SELECT id, CAST(rank AS INTEGER) AS rank, other AS neighbor_id, distance_km FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, other) AS rank FROM d
) WHERE rank <= 3
"""

CLOSE_BREWERY_PAIRS_SQL = POINTS_SQL + """
SELECT id AS id_a, other AS id_b, distance_km FROM d WHERE id < other AND distance_km <= 0.5
"""
