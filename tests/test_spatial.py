"""Spatial jobs against brute-force all-pairs versions on the current snapshot."""

from __future__ import annotations

import numpy as np
import pytest

from kegline.functions.geo import EARTH_RADIUS_KM
from kegline.plans import geo_reports, snapshot_reports
from tests.conftest import data_root, duck

DIRS = ["sf0.01", "odd"]


def _points(data_dir):
    sql = snapshot_reports.CURRENT_SQL + f"""
    SELECT id, latitude, longitude, name FROM cur WHERE {snapshot_reports.USABLE_SQL} ORDER BY id"""
    return duck(data_dir).execute(sql).df()


def _dist_matrix(df):
    la = np.radians(df["latitude"].to_numpy())
    lo = np.radians(df["longitude"].to_numpy())
    dla = la[:, None] - la[None, :]
    dlo = lo[:, None] - lo[None, :]
    a = np.sin(dla / 2) ** 2 + np.cos(la)[:, None] * np.cos(la)[None, :] * np.sin(dlo / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(a, 0, 1)))


@pytest.mark.parametrize("folder", DIRS)
def test_nearest_breweries_brute_force(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    pts = _points(data_dir)
    d = _dist_matrix(pts)
    ids = pts["id"].tolist()
    expected = {}
    for i, a in enumerate(ids):
        order = sorted((d[i, j], ids[j]) for j in range(len(ids)) if ids[j] != a)[:3]
        expected[a] = [b for _, b in order]
    got = {}
    rows = geo_reports.nearest_breweries(spark, data_dir).collect()
    for r in sorted(rows, key=lambda r: (r["id"], r["rank"])):
        got.setdefault(r["id"], []).append(r["neighbor_id"])
    assert set(got) == set(expected)
    mismatched = [a for a in expected if got[a] != expected[a]]
    # equal distances may order differently only through float noise
    for a in mismatched:
        i = ids.index(a)
        gd = [d[i, ids.index(b)] for b in got[a]]
        ed = [d[i, ids.index(b)] for b in expected[a]]
        assert np.allclose(gd, ed, rtol=1e-9, atol=1e-9), (a, got[a], expected[a])


@pytest.mark.parametrize("folder", DIRS)
def test_close_pairs_brute_force(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    pts = _points(data_dir)
    d = _dist_matrix(pts)
    ids = pts["id"].tolist()
    expected = {
        (min(ids[i], ids[j]), max(ids[i], ids[j]))
        for i in range(len(ids)) for j in range(i + 1, len(ids)) if d[i, j] <= 0.5
    }
    got = {(r["id_a"], r["id_b"]) for r in geo_reports.close_brewery_pairs(spark, data_dir).collect()}
    assert got == expected


def test_close_pairs_finds_planted_neighbours(spark):
    # Made-up points: two pairs about 300 m apart, one across the antimeridian.
    df = spark.createDataFrame(
        [("a", 10.0, 20.0), ("b", 10.0027, 20.0), ("c", 0.0, 179.9990), ("d", 0.0, -179.9990), ("e", 50.0, 5.0)],
        "id STRING, latitude DOUBLE, longitude DOUBLE",
    )
    from kegline.operators.spatial import pairs_within

    got = {(r["id_a"], r["id_b"]) for r in pairs_within(df, 0.5).collect()}
    assert got == {("a", "b"), ("c", "d")}


def test_location_clusters_is_fixed_point(spark, data_dir):
    out = geo_reports.location_clusters(spark, data_dir).toPandas()
    pts = _points(data_dir).set_index("id")
    out = out.join(pts, on="id")
    k = out["cluster"].nunique()
    assert k == min(50, len(pts[["latitude", "longitude"]].drop_duplicates()))
    means = out.groupby("cluster")[["latitude", "longitude"]].mean()
    cent = out.groupby("cluster")[["centroid_latitude", "centroid_longitude"]].first()
    assert np.allclose(means.to_numpy(), cent.to_numpy(), rtol=0, atol=1e-9)
    c = cent.to_numpy()
    p = out[["latitude", "longitude"]].to_numpy()
    d2 = ((p[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    own = d2[np.arange(len(p)), out["cluster"].map({cl: i for i, cl in enumerate(cent.index)}).to_numpy()]
    assert np.all(own <= d2.min(axis=1) + 1e-9)


@pytest.mark.parametrize("folder", DIRS)
def test_duplicate_clusters_brute_force(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    import unicodedata

    import regex

    pts = _points(data_dir)
    keys = [
        regex.sub(r"[^\p{L}\p{Nd}]", "", unicodedata.normalize("NFKC", n).casefold()) if isinstance(n, str) else ""
        for n in pts["name"]
    ]
    d = _dist_matrix(pts)
    ids = pts["id"].tolist()
    parent = list(range(len(ids)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            if keys[i] and keys[i] == keys[j] and d[i, j] <= 2.0:
                parent[find(i)] = find(j)
    groups = {}
    for i in range(len(ids)):
        groups.setdefault(find(i), []).append(ids[i])
    expected = {(m, min(g), len(g)) for g in groups.values() if len(g) >= 2 for m in g}
    got = {(r["id"], r["cluster_id"], r["size"]) for r in geo_reports.duplicate_clusters(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("tile", [40, 32_000])
def test_nearest_neighbours_across_tiles(spark, monkeypatch, tile):
    # Made-up points: a dense town, a thin spread over the globe, shared places, both sides of the antimeridian.
    from kegline.operators import spatial

    monkeypatch.setattr(spatial, "TILE_LOCATIONS", tile)
    rng = np.random.default_rng(5)
    town = np.round(rng.normal([48.1, 11.5], 0.001, (200, 2)), 6)
    globe = np.stack([rng.uniform(-90, 90, 150), rng.uniform(-180, 180, 150)], axis=1)
    line = np.stack([rng.uniform(-1, 1, 40), np.where(rng.random(40) < 0.5, 179.99, -179.99)], axis=1)
    places = np.concatenate([town, globe, line, np.repeat(town[:2], 7, axis=0)])
    rows = [(f"p{i:04d}", float(a), float(b)) for i, (a, b) in enumerate(places)]
    df = spark.createDataFrame(rows, "id STRING, latitude DOUBLE, longitude DOUBLE")
    got = {}
    for r in spatial.nearest_neighbours(df, 3).orderBy("id", "rank").collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbor_id"], r["distance_km"]))
    d = _dist_matrix(df.toPandas())
    for i, (name, _, _) in enumerate(rows):
        expected = sorted((d[i, j], rows[j][0]) for j in range(len(rows)) if j != i)[:3]
        assert [r for r, _, _ in got[name]] == [1, 2, 3]
        assert np.allclose([x for _, _, x in got[name]], [x for x, _ in expected], rtol=1e-6, atol=1e-6)
        if expected[-1][0] == 0:
            assert [n for _, n, _ in got[name]] == [n for _, n in expected]


def test_keyed_points_look_into_few_cells(spark):
    # Made-up points: pairs of the same name about 1.5 km apart all over the globe.
    from kegline.operators import spatial

    rows = [(f"{side}{i}", -80.0 + i * 1.6 + side * 0.0135, -170.0 + i * 3.4, f"name {i % 7}") for i in range(100) for side in (0, 1)]
    df = spark.createDataFrame(rows, "id STRING, latitude DOUBLE, longitude DOUBLE, name STRING")
    got = {(r["id_a"], r["id_b"]) for r in spatial.pairs_within(df, 2.0, key=["name"]).collect()}
    assert got == {(f"0{i}", f"1{i}") for i in range(100)}
    reach = spatial.chord(2.0)
    cells = spatial.with_unit_vector(df).select(spatial.probe_cells(spatial.KEYED_CELL_RADII * reach, reach)).count()
    assert cells < 5 * len(rows)


def test_cluster_sums_are_exact():
    # Made-up coordinates whose sums in floating point would depend on their order.
    import pyarrow as pa

    from kegline.operators import spatial

    rng = np.random.default_rng(3)
    places = rng.uniform(-90, 90, (1000, 2))
    whole = [[int(v * 10**7) * 10**8 for v in column] for column in places.T]
    batch = pa.record_batch([pa.array(places[:, 0]), pa.array(places[:, 1]), *map(pa.array, whole)], names=["latitude", "longitude", "la", "lo"])
    (sums,) = spatial._cluster_sums([(-50.0, 0.0), (50.0, 0.0), (500.0, 500.0)])([batch])
    rows = sums.to_pylist()
    assert [r["cluster"] for r in rows] == [0, 1] and sum(r["n"] for r in rows) == 1000
    for name, column in zip(("la", "lo"), whole):
        assert sum((r[f"{name}_high"] << spatial.LOW_BITS) + r[f"{name}_low"] for r in rows) == sum(column)
