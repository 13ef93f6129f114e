"""Layer rules on small made-up inputs: JSON reading, renames, formats, replacement."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kegline.plans import layers
from kegline.sources.files import exists, read_json, read_table, rename_columns

# Made-up records covering a duplicate, padding, non-ASCII text, a slash,
# nested values, and null, empty and missing keys.
GOLDEN = [
    {"id": "1", "name": "Alder", "brewery_type": "micro", "country": "Ireland"},
    {"id": "1", "name": "Alder", "brewery_type": "micro", "country": "Ireland"},
    {"id": "2", "name": "Birch", "brewery_type": "large", "country": "Ireland", "geo": {"lat": 53.3}},
    {"id": "3", "name": "Cedar", "brewery_type": None, "country": "Ireland", "tags": ["a", "b"]},
    {"id": "4", "name": "Dogwood", "brewery_type": "micro", "country": " Ireland"},
    {"id": "5", "name": "Föhre", "brewery_type": "micro", "country": "Österreich", "note": None},
    {"id": "6", "name": "Ginkgo", "brewery_type": "micro", "country": "A/B"},
    {"id": "7", "name": "Hazel", "brewery_type": "micro", "country": None},
    {"id": "8", "name": "Ivy", "brewery_type": "micro", "country": ""},
    {"id": "9", "name": "Juniper", "brewery_type": "micro"},
]


def _array_file(tmp_path, records, name="raw.json"):
    path = tmp_path / name
    path.write_text(json.dumps(records, ensure_ascii=False, indent=4), encoding="utf-8")
    return str(path)


def test_golden_array_file_to_silver_and_gold(spark, tmp_path):
    bronze = read_json(spark, _array_file(tmp_path, GOLDEN), layout="array")
    schema = layers.write_silver(bronze, str(tmp_path / "silver"))
    silver = layers.read_silver(spark, str(tmp_path / "silver"), schema)
    assert silver.columns == ["brewery_type", "geo", "brewery_id", "brewery_name", "note", "tags", "country"]
    assert silver.count() == 10
    layers.write_gold(layers.gold_counts(silver), str(tmp_path / "gold"))
    gold = [tuple(r) for r in layers.read_gold(spark, str(tmp_path / "gold")).collect()]
    assert gold == [
        ("micro", None, 3), ("micro", " Ireland", 1), ("micro", "A/B", 1), (None, "Ireland", 1),
        ("large", "Ireland", 1), ("micro", "Ireland", 2), ("micro", "Österreich", 1),
    ]


def test_empty_collection_without_schema_is_a_clear_error(spark, tmp_path):
    bronze = read_json(spark, _array_file(tmp_path, []), layout="array")
    with pytest.raises(ValueError, match="country"):
        layers.write_silver(bronze, str(tmp_path / "silver"))


def test_empty_collection_with_schema_gives_empty_layers(spark, tmp_path):
    bronze = read_json(spark, _array_file(tmp_path, []), layout="array",
                       schema="id STRING, name STRING, brewery_type STRING, country STRING")
    schema = layers.write_silver(bronze, str(tmp_path / "silver"))
    silver = layers.read_silver(spark, str(tmp_path / "silver"), schema)
    assert silver.count() == 0
    layers.write_gold(layers.gold_counts(silver), str(tmp_path / "gold"))
    assert layers.read_gold(spark, str(tmp_path / "gold")).count() == 0


@pytest.mark.parametrize("text", ['[{"id": "1"}, {"id": "2"', '[{"id": "1"}, "x"]'])
def test_broken_array_file_is_an_error(spark, tmp_path, text):
    path = tmp_path / "bad.json"
    path.write_text(text, encoding="utf-8")
    with pytest.raises(Exception):
        read_json(spark, str(path), layout="array", schema="id STRING").collect()


def test_json_lines_file_reads_every_line(spark, tmp_path):
    path = tmp_path / "lines.json"
    path.write_text('{"id": "1"}\n{"id": "2"}\n{"id": "3"}\n', encoding="utf-8")
    assert read_json(spark, str(path), layout="lines").count() == 3
    with pytest.raises(ValueError):
        read_json(spark, str(path), layout="guess")


def test_null_column_and_string_partitions_survive(spark, tmp_path):
    df = spark.createDataFrame(
        [("1", "A", None, "01"), ("2", "B", None, "1"), ("3", "C", None, None)],
        "id STRING, name STRING, note STRING, country STRING",
    )
    schema = layers.write_silver(df, str(tmp_path / "silver"))
    silver = layers.read_silver(spark, str(tmp_path / "silver"), schema)
    assert "note" in silver.columns
    assert dict(silver.dtypes)["country"] == "string"
    assert sorted((r["country"] or "-") for r in silver.collect()) == ["-", "01", "1"]


def test_all_null_partition_column_stays_string(spark, tmp_path):
    df = spark.createDataFrame([("1", None), ("2", None)], "id STRING, country STRING")
    schema = layers.write_silver(df, str(tmp_path / "silver"))
    silver = layers.read_silver(spark, str(tmp_path / "silver"), schema)
    assert dict(silver.dtypes)["country"] == "string"
    assert silver.where(F.col("country").isNull()).count() == 2


def test_second_write_drops_stale_partition(spark, tmp_path):
    root = str(tmp_path / "silver")
    first = spark.createDataFrame([("1", "Ireland"), ("2", "Wales")], "id STRING, country STRING")
    schema = layers.write_silver(first, root)
    second = spark.createDataFrame([("1", "Ireland")], "id STRING, country STRING")
    layers.write_silver(second, root)
    assert [r["country"] for r in layers.read_silver(spark, root, schema).collect()] == ["Ireland"]


def test_rename_rules(spark):
    df = spark.createDataFrame([("1", "x")], "id STRING, other STRING")
    assert rename_columns(df, {"id": "brewery_id", "name": "brewery_name"}).columns == ["brewery_id", "other"]
    swapped = rename_columns(spark.createDataFrame([("1", "x")], "a STRING, b STRING"), {"a": "b", "b": "a"})
    assert swapped.columns == ["b", "a"] and swapped.first()["b"] == "1"
    clash = spark.createDataFrame([("1", "x")], "id STRING, brewery_id STRING")
    with pytest.raises(ValueError, match="duplicate"):
        rename_columns(clash, {"id": "brewery_id"})


def test_rename_clash_writes_nothing(spark, tmp_path):
    clash = spark.createDataFrame([("1", "x", "Ireland")], "id STRING, brewery_id STRING, country STRING")
    with pytest.raises(ValueError):
        layers.write_silver(clash, str(tmp_path / "silver"))
    assert not exists(spark, str(tmp_path / "silver"))


def test_unsupported_format_leaves_old_output(spark, tmp_path):
    root = str(tmp_path / "gold")
    counts = spark.createDataFrame([("micro", "Ireland", 2)], layers.GOLD_DDL)
    layers.write_gold(counts, root)
    with pytest.raises(ValueError, match="unsupported"):
        layers.write_gold(counts.limit(0), root, fmt="delta")
    assert layers.read_gold(spark, root).count() == 1


def test_gold_per_crawl_replaces_only_recomputed_crawls(spark, tmp_path):
    root = str(tmp_path / "per_crawl")
    # Made-up landed rows for two crawls.
    rows = [("a", "micro", "Wales", 1), ("b", "micro", "Wales", 1), ("a", "micro", "Wales", 2), ("c", "bar", "", 2)]
    df = spark.createDataFrame(rows, "id STRING, brewery_type STRING, country STRING, crawl_id BIGINT")
    layers.write_gold_per_crawl(df, root)
    changed = spark.createDataFrame([("a", "large", "Wales", 2)], "id STRING, brewery_type STRING, country STRING, crawl_id BIGINT")
    layers.write_gold_per_crawl(changed, root, crawl_ids=[2])
    got = sorted(tuple(r) for r in read_table(spark, root, layers.GOLD_PER_CRAWL_DDL)
                 .select("crawl_id", "brewery_type", "country", "n_breweries").collect())
    assert got == [(1, "micro", "Wales", 2), (2, "large", "Wales", 1)]


def test_silver_gets_a_typed_column_for_every_key(spark):
    # Made-up records: new keys, mixed and nested values, and a key that needs quoting.
    records = ['{"id": "1", "lon": 1.5, "updated_at": "2026-01-01", "n": 3, "geo": {"lat": [1, 2]}, "od d`VOID": true}',
               '{"id": "2", "lon": 2, "n": "x", "page": 7, "none": null, "big": 123456789012345678901}']
    lines = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "page BIGINT, r STRING").select("page", F.parse_json("r").alias("record"))
    got = layers.with_all_fields(lines, needed=("country", "id"))
    assert dict(got.dtypes) == {
        "page": "bigint", "id": "string", "lon": "double", "updated_at": "string", "n": "string", "geo": "struct<lat:array<bigint>>",
        "od d`VOID": "boolean", "none": "string", "big": "decimal(21,0)", "country": "string",
    }
    assert [(r["page"], r["lon"], r["n"], r["updated_at"]) for r in sorted(got.collect())] == [(0, 1.5, "3", "2026-01-01"), (1, 2.0, "x", None)]
    assert layers.with_all_fields(lines.limit(0), needed=("country",)).dtypes == [("page", "bigint"), ("country", "string")]
