"""JSON and Parquet readers and writers with the safety rules of the layers.

* JSON is written as JSON Lines (one object per line, splittable) with null
  fields kept and timestamps to the microsecond, and read back in FAILFAST
  mode so a malformed line is an error rather than a row of nulls.
* Array-layout JSON (one top-level array per file) can be read, but not
  split; ``layout`` must be given because multi-line parsing of a JSON Lines
  file silently returns only its first record.
* Tables are replaced with Spark's own writers. A write that fails leaves the
  earlier rows in place, and partitions that have no rows any more are emptied.
* The format and renames are checked before anything is written.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kegline.runtime import cut_lineage

SUPPORTED_FORMATS = ("parquet", "json")

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def json_read_options(layout: str) -> dict:
    if layout not in ("lines", "array"):
        raise ValueError("layout must be 'lines' or 'array'")
    return {
        "mode": "FAILFAST",
        "multiLine": "true" if layout == "array" else "false",
        "timestampFormat": JSON_WRITE_OPTIONS["timestampFormat"],
        "timestampNTZFormat": JSON_WRITE_OPTIONS["timestampNTZFormat"],
        "encoding": "UTF-8",
    }


def read_json(spark: SparkSession, path: str, *, layout: str, schema: StructType | str | None = None) -> DataFrame:
    """Read JSON records; without ``schema`` the types are inferred (an extra pass)."""
    reader = spark.read.options(**json_read_options(layout))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, keeping null fields."""
    df.write.mode("errorifexists").options(**JSON_WRITE_OPTIONS).json(path)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns, leaving absent ones alone; refuse duplicate results.

    Names match case-insensitively, as Spark resolves them. A mapping whose
    result would hold two columns of the same name (including a swap applied
    in sequence) raises ``ValueError`` before any work is planned.
    """
    lower = {k.lower(): v for k, v in mapping.items()}
    result = [lower.get(c.lower(), c) for c in df.columns]
    seen: set[str] = set()
    for name in result:
        if name.lower() in seen:
            raise ValueError(f"renaming would create duplicate column {name!r}")
        seen.add(name.lower())
    # One projection renames all columns at once, so a swap stays a swap.
    return df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, result)])


def check_format(fmt: str) -> None:
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported table format {fmt!r}; use one of {SUPPORTED_FORMATS}")


def _files(spark: SparkSession, path: str) -> set[str]:
    """The data files under ``path``, none if it doesn't exist."""
    try:
        return set(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles())
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_files(spark, path))


def write_table(df: DataFrame, path: str, *, partition_by: str | None = None, fmt: str = "parquet",
                values: list | None = None) -> None:
    """Replace the table at ``path`` with the rows of ``df``, which may read that table.

    With ``partition_by``, rows are staged and each partition is replaced as a whole when
    all have been written. Partitions without new rows are emptied afterwards. ``values``
    limits that to the partitions of these values, so the rest of the table stays. Files
    that are still there after the write belong to partitions that it did not touch.

    Without ``partition_by``, the rows are computed and stored in the checkpoint folder
    before the old ones go. Use it for small tables.
    """
    check_format(fmt)
    options = JSON_WRITE_OPTIONS if fmt == "json" else {}
    if partition_by is None:
        cut_lineage(df).write.mode("overwrite").options(**options).format(fmt).save(path)
        return
    spark = df.sparkSession
    before = _files(spark, path)
    if any(not f.rsplit("/", 2)[1].startswith(f"{partition_by}=") for f in before):
        raise ValueError(f"{path} holds files that are not partitioned by {partition_by!r}; name another folder")
    df.write.mode("overwrite").options(**options, partitionOverwriteMode="dynamic").partitionBy(partition_by).format(fmt).save(path)
    if not before:
        return
    untouched = {unquote(f).rsplit("/", 1)[0] for f in before & _files(spark, path)}
    if values is not None:
        named = {"__HIVE_DEFAULT_PARTITION__" if v is None else str(v) for v in values}
        untouched = {f for f in untouched if unquote(f.rsplit("=", 1)[-1]) in named}
    nothing = df.drop(partition_by).limit(0)
    for folder in sorted(untouched):
        spark.createDataFrame([], nothing.schema).write.mode("overwrite").format(fmt).save(folder)


def read_table(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``.

    The schema keeps partition columns typed as written: a value like ``"01"`` must not
    turn into the integer 1, nor a column of nulls lose its type.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Like ``read_table``, but without rows when nothing was written yet."""
    return read_table(spark, path, schema) if exists(spark, path) else spark.createDataFrame([], schema)
