"""Proximity search over brewery locations.

Points are mapped to unit vectors on the sphere and bucketed in a 3-D grid.
Each point looks into the cells that its search radius touches, so candidate
pairs come from an equi-join on cell keys - no cross join, no pole or
antimeridian special cases. Distances are then the exact haversine distance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.functions import nearest
from kegline.functions.geo import EARTH_RADIUS_KM, haversine_km
from kegline.operators.topk import top_k_per_group
from kegline.runtime import cut_lineage

# Ship this module's code with each task, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def chord(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(min(km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))


def with_unit_vector(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    p, l = F.radians(F.col(lat)), F.radians(F.col(lon))
    return df.withColumn("_x", F.cos(p) * F.cos(l)).withColumn("_y", F.cos(p) * F.sin(l)).withColumn("_z", F.sin(p))


def cell_of(edge: float) -> Column:
    e = F.lit(edge)
    return F.struct(
        F.floor(F.col("_x") / e).alias("cx"), F.floor(F.col("_y") / e).alias("cy"), F.floor(F.col("_z") / e).alias("cz")
    )


def probe_cells(edge: float, reach: float) -> Column:
    """The cells that hold any place within ``reach`` (a chord) of a point."""
    x, y, z = (F.sequence(F.floor((F.col(c) - reach) / edge), F.floor((F.col(c) + reach) / edge)) for c in ("_x", "_y", "_z"))
    return F.explode(F.flatten(F.transform(x, lambda cx: F.flatten(F.transform(y, lambda cy: F.transform(
        z, lambda cz: F.struct(cx.alias("cx"), cy.alias("cy"), cz.alias("cz"))))))))


# Cell edge in radii where pairs also share a key. Few points of a cell then share it,
# so larger cells cost little, and most points touch only one or two of them.
KEYED_CELL_RADII = 4


def pairs_within(points: DataFrame, km: float, key: list[str] | None = None) -> DataFrame:
    """All ordered pairs (a, b), a != b, within ``km`` of each other.

    ``points`` has columns id, latitude, longitude (plus ``key`` columns that
    must also be equal). Returns id_a, id_b, distance_km (each unordered pair
    once, with id_a < id_b).
    """
    key = key or []
    reach = chord(km) * (1 + 1e-9)
    edge = reach * (KEYED_CELL_RADII if key else 1)
    pts = with_unit_vector(points)
    indexed = pts.select(*key, F.col("id").alias("id_b"), F.col("latitude").alias("lat_b"),
                         F.col("longitude").alias("lon_b"), cell_of(edge).alias("cell"))
    probes = pts.select(*key, F.col("id").alias("id_a"), F.col("latitude").alias("lat_a"),
                        F.col("longitude").alias("lon_a"), probe_cells(edge, reach).alias("cell"))
    j = probes.join(indexed, [*key, "cell"]).where(F.col("id_a") < F.col("id_b"))
    d = haversine_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return j.select(*key, "id_a", "id_b", d.alias("distance_km")).where(F.col("distance_km") <= km)


# Locations that one task searches at a time, and bits of each coordinate in a tile's order.
TILE_LOCATIONS = 32_000
ORDER_BITS = 24


def _along_curve() -> Column:
    """Number that interleaves the bits of both coordinates, so that near numbers mean near places."""
    steps = float((1 << ORDER_BITS) - 1)
    y = F.floor((F.col("latitude") + 90.0) / 180.0 * steps).cast("long")
    x = F.floor((F.col("longitude") + 180.0) / 360.0 * steps).cast("long")
    bit = lambda v, i, to: F.shiftleft(F.shiftright(v, i).bitwiseAND(F.lit(1).cast("long")), to)
    return sum((bit(x, i, 2 * i) + bit(y, i, 2 * i + 1) for i in range(1, ORDER_BITS)), bit(x, 0, 0) + bit(y, 0, 1))


PLACE = "STRUCT<latitude: DOUBLE, longitude: DOUBLE, ids: ARRAY<STRING>>"
PLACE_TYPES = {"latitude": pa.float64(), "longitude": pa.float64(), "ids": pa.list_(pa.string())}


def _places(table: pa.Table) -> np.ndarray:
    return nearest.unit_vectors(table["latitude"].to_numpy(), table["longitude"].to_numpy())


def _found(points: pa.Table, of: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` queries the list of its found places."""
    taken = points.select(["latitude", "longitude", "ids"]).take(pa.array(rows)).combine_chunks()
    columns = [taken[c].cast(t).combine_chunks() for c, t in PLACE_TYPES.items()]
    values = pa.StructArray.from_arrays(columns, list(PLACE_TYPES))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), values)


def nearest_neighbours(points: DataFrame, k: int = 3) -> DataFrame:
    """For each point id, its ``k`` nearest other ids by haversine distance.

    Ties are broken by neighbour id. Points sharing exact coordinates are first
    collapsed to one location keeping only its ``k + 1`` smallest ids, since no
    query needs more from one location.

    Locations are dealt into tiles of neighbours. Each is first searched in its
    own tile, which tells how far its ``k + 1`` nearest locations, itself
    included, can be away. Only tiles that begin within that distance are asked
    as well, so most locations are looked up once, however dense they lie.
    """
    loc_key = ["latitude", "longitude"]
    points = points.where(F.col("id").isNotNull())
    smallest = top_k_per_group(points.select("id", *loc_key), loc_key, [F.asc("id")], k + 1, rank_col="_r")
    places = cut_lineage(smallest.groupBy(*loc_key).agg(F.collect_list("id").alias("ids")))
    n_tiles = math.ceil(places.count() / TILE_LOCATIONS) or 1
    tiled = cut_lineage(places.withColumn("_at", _along_curve()).repartitionByRange(n_tiles, "_at").select(
        *loc_key, "ids", F.spark_partition_id().alias("tile")))
    sides = [f(c).alias(f"{f.__name__}{c}") for f in (F.min, F.max) for c in ("_x", "_y", "_z")]
    boxes = np.array([list(r) for r in with_unit_vector(tiled).groupBy("tile").agg(*sides).collect()]).reshape(-1, 7)
    tiles, low, high = boxes[:, 0].astype(np.int32), boxes[:, 1:4], boxes[:, 4:]

    def search_own(table: pa.Table) -> pa.Table:
        xyz, own = _places(table), table["tile"][0].as_py()
        of, rows, reach = nearest.nearest(xyz, xyz, k + 1, np.full(len(xyz), np.inf))
        asked = []
        for at in range(0, len(xyz), 4096):
            near = nearest.gaps(xyz[at:at + 4096], low, high) <= nearest.with_slack(reach[at:at + 4096])[:, None]
            asked += [tiles[row & (tiles != own)] for row in near]
        return pa.table({"latitude": table["latitude"], "longitude": table["longitude"], "reach": reach,
                         "found": _found(table, of, rows, len(xyz)), "tiles": pa.array(asked, pa.list_(pa.int32()))})

    def search_other(asking: pa.Table, table: pa.Table) -> pa.Table:
        of, rows, _ = nearest.nearest(_places(asking), _places(table), k + 1, asking["reach"].to_numpy())
        return pa.table({"latitude": asking["latitude"], "longitude": asking["longitude"], "found": _found(table, of, rows, len(asking))})

    answer = f"latitude DOUBLE, longitude DOUBLE, found ARRAY<{PLACE}>"
    own = cut_lineage(tiled.groupBy("tile").applyInArrow(
        search_own, f"latitude DOUBLE, longitude DOUBLE, reach DOUBLE, found ARRAY<{PLACE}>, tiles ARRAY<INT>"))
    asking = own.select(*loc_key, "reach", F.explode("tiles").alias("tile"))
    others = asking.groupBy("tile").cogroup(tiled.groupBy("tile")).applyInArrow(search_other, answer)
    found = own.select(*loc_key, "found").unionByName(others.where(F.size("found") > 0)).groupBy(*loc_key).agg(
        F.flatten(F.collect_list("found")).alias("found"))

    near = F.flatten(F.transform("found", lambda p: F.transform(p["ids"], lambda i: F.struct(
        haversine_km(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"]).alias("distance_km"), i.alias("neighbor_id")))))
    ranked = points.select("id", *loc_key).join(found.select(*loc_key, F.array_sort(near).alias("near")), loc_key)
    others_only = F.slice(F.filter("near", lambda n: n["neighbor_id"] != F.col("id")), 1, k)
    return ranked.select("id", F.posexplode(others_only).alias("_at", "_n")).select(
        "id", (F.col("_at") + 1).cast("int").alias("rank"), "_n.neighbor_id", "_n.distance_km")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Smallest node of each node's connected component.

    ``nodes`` has column ``node``; ``edges`` has ``a`` and ``b``. Labels
    propagate to neighbours (min) and then jump along labels (the label of
    the label), so long chains converge in few rounds. The rounds go on until
    no label changes. Each is checkpointed in the shared folder, which keeps
    the plan short and survives lost executors.
    """
    both = cut_lineage(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        via = both.join(labels.select(F.col("node").alias("b"), "label"), "b").select(
            F.col("a").alias("node"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("old"))
        new = labels.select("node", "label", F.col("label").alias("old")).unionByName(via).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old"))
        further = new.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = cut_lineage(new.join(further, "label", "left").select(
            "node", F.least("label", "next").alias("label"), "old"))
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


# Parts of a degree in which coordinates are summed. Sums are kept in two halves, which cannot overflow.
UNITS = 10**15
LOW_BITS = 30
SUM_COLUMNS = ["cluster", "n", "la_high", "la_low", "lo_high", "lo_low"]


def _cluster_sums(centres: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per batch and nearest centre, the number of points and the sums of their coordinates."""
    at = np.array(centres)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            latitude, longitude, la, lo = (c.to_numpy() for c in batch.columns)
            nearest_centre = ((latitude[:, None] - at[:, 0]) ** 2 + (longitude[:, None] - at[:, 1]) ** 2).argmin(axis=1)
            per = lambda v: np.bincount(nearest_centre, v, len(at)).astype(np.int64)
            low = (1 << LOW_BITS) - 1
            sums = [np.arange(len(at)), per(None), per(la >> LOW_BITS), per(la & low), per(lo >> LOW_BITS), per(lo & low)]
            used = sums[1] > 0
            yield pa.record_batch([pa.array(v[used]) for v in sums], names=SUM_COLUMNS)

    return add


def kmeans_fixed_point(points: DataFrame, k: int, seed: int = 7) -> tuple[DataFrame, list]:
    """Lloyd's algorithm on (latitude, longitude) as plane coordinates, run to a fixed point.

    Starts from Spark ML's k-means|| centres, then repeats assignment and
    re-centring until the centroids repeat. Coordinates are summed as whole
    numbers, so the means do not depend on the order in which tasks finish. Each
    round is one pass that adds up the points of each centroid.
    Empty clusters are re-seeded with the point farthest from its centroid.
    Returns (points with ``cluster``, centroids list of (lat, lon)).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = cut_lineage(points)
    feats = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, initMode="k-means||").fit(feats)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    units = lambda c: (F.col(c).cast("decimal(28,15)") * F.lit(UNITS).cast("decimal(16,0)")).cast("long")
    flat = cut_lineage(pts.select("latitude", "longitude", units("latitude").alias("la"), units("longitude").alias("lo")))
    total = lambda r, c: float(Decimal((r[f"{c}_high"] << LOW_BITS) + r[f"{c}_low"]) / UNITS)
    seen = set()
    while True:
        assigned = assign_nearest(pts, centres)
        sums = flat.mapInArrow(_cluster_sums(centres), ", ".join(f"{c} BIGINT" for c in SUM_COLUMNS))
        stats = sums.groupBy("cluster").agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS[1:]]).collect()
        means = {r["cluster"]: (total(r, "la") / r["n"], total(r, "lo") / r["n"]) for r in stats}
        new = [means.get(i) for i in range(len(centres))]
        empty = [i for i, c in enumerate(new) if c is None]
        if empty:
            d = F.pow(F.col("latitude") - F.col("_cla"), 2) + F.pow(F.col("longitude") - F.col("_clo"), 2)
            far = assigned.select("latitude", "longitude", d.alias("d")).distinct().orderBy(F.desc("d")).limit(len(empty)).collect()
            for i, r in zip(empty, far):
                new[i] = (r["latitude"], r["longitude"])
        if new == centres or tuple(new) in seen:
            return assigned.drop("_cla", "_clo"), centres
        seen.add(tuple(new))
        centres = new


def assign_nearest(points: DataFrame, centres: list) -> DataFrame:
    """Adds ``cluster`` (index of the nearest centre, Euclidean in degrees) and its coordinates."""
    arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(la).alias("la"), F.lit(lo).alias("lo")) for i, (la, lo) in enumerate(centres)])
    dist = F.transform(arr, lambda c: F.struct(
        (F.pow(F.col("latitude") - c["la"], 2) + F.pow(F.col("longitude") - c["lo"], 2)).alias("d"), c["i"].alias("i"),
        c["la"].alias("la"), c["lo"].alias("lo"),
    ))
    best = F.array_min(dist)
    return points.withColumn("_best", best).select(
        *points.columns, F.col("_best.i").alias("cluster"), F.col("_best.la").alias("_cla"), F.col("_best.lo").alias("_clo")
    )
