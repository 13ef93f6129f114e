"""Classification of HTTP response bodies.

One parser judges bodies and extracts their records: Spark's VARIANT parser,
which accepts standard JSON only. It ignores text after the first value
(``[1] x`` parses as ``[1]``), so a body is parsed as the first item of an
array that ends with a hash of the body. Only a body that is exactly one JSON
value leaves an array of two items with that hash at its end.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JSON_TYPES = {"[": "array", "{": "object", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}

# The first item of a wrapped body as VARIANT, null if the body is not exactly one JSON value.
_VALUE = """transform(
    array(cast(try_parse_json(concat('[', body, ',', xxhash64(body), ']')) as array<variant>)),
    a -> case when size(a) = 2 and try_variant_get(a[1], '$', 'bigint') = xxhash64(body) then a[0] end)"""
_IS_OBJECT = "try_variant_get(e, '$', 'struct<_: variant>') is not null"


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let objects that repeat a key parse, with the key's last value.

    By default the VARIANT parser rejects the whole body of such an object.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def profile() -> Column:
    """Facts about the column ``body``: a struct of json_type (null if it is not
    JSON), n_elements (of an array) and all_objects (are all elements objects?).
    """
    first = F.regexp_extract("body", r"^[ \t\n\r]*(.)", 1)
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    facts = F.expr(f"""transform({_VALUE}, v -> transform(array(try_variant_get(v, '$', 'array<variant>')), a ->
        struct(v is not null as is_json, if(a is null, null, size(a)) as n_elements,
               forall(a, e -> {_IS_OBJECT}) as all_objects))[0])[0]""")
    return F.transform(F.array(facts), lambda f: F.struct(
        F.when(f["is_json"], F.coalesce(F.try_element_at(names, first), F.lit("number"))).alias("json_type"),
        f["n_elements"].alias("n_elements"), f["all_objects"].alias("all_objects"),
    ))[0]


def records() -> Column:
    """Elements of the column ``body`` as ARRAY<VARIANT>; null unless it is an array of objects."""
    return F.expr(f"""transform({_VALUE}, v -> transform(array(try_variant_get(v, '$', 'array<variant>')), a ->
        case when forall(a, e -> {_IS_OBJECT}) then a end)[0])[0]""")


def is_error(status: Column) -> Column:
    """Transport failure (null status) or an HTTP 4xx/5xx status."""
    return status.isNull() | status.between(400, 599)


def status_class(status: Column) -> Column:
    """'2xx' .. '5xx' from the status code, 'transport' when there is none."""
    return F.when(status.isNull(), F.lit("transport")).otherwise(
        F.concat((F.floor(status / 100)).cast("string"), F.lit("xx"))
    )


def is_blank_body(body: Column) -> Column:
    return body.isNull() | (F.length(F.regexp_replace(body, r"^\s+|\s+$", "")) == 0)
