"""Schema inference and typed column extraction for telemetry records with arbitrary field names."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    is_variant_null,
    lit,
    map_filter,
    map_keys,
    mode,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from ridgecast.functions.text import (
    json_boolean,
    json_integer,
    json_number,
    json_string,
)
from ridgecast.functions.times import parse_iso_time
from ridgecast.operators.telemetry import explode_record_fields

MAX_FIELDS = 1_000

_PULL_COLUMNS = ["request_id", "position", "station_id", "end_time"]
_SCALAR_READERS = {
    StringType(): json_string,
    DoubleType(): json_number,
    LongType(): json_integer,
    IntegerType(): lambda value: json_integer(value).try_cast("int"),
    BooleanType(): json_boolean,
    TimestampNTZType(): lambda value: parse_iso_time(json_string(value)),
    VariantType(): lambda value: when(~is_variant_null(value), value),
}
_INFERRED_TYPES = {
    "string": StringType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
}


def extract_typed_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Explode the output of ``parse_responses`` into one row per record, with a column for each schema field.

    A missing or mistyped value becomes null without affecting other values, including inside arrays and structs.
    ``unread`` lists the record's non-null fields that no column captured. Columns are named after their fields,
    with a numeric suffix to resolve case-insensitive name collisions.
    """
    column_names = dict(zip(schema.names, _to_column_names(schema.names), strict=True))
    records = parsed.select(
        "request_id",
        "station_id",
        "end_time",
        posexplode("records").alias("index", "record"),
    )
    exprs = {
        f"value_{index}": _read_field(F.col("record"), field)
        for index, field in enumerate(schema)
    }
    extracted = array(
        *(
            when(F.col(col).isNotNull(), name)
            for name, col in zip(column_names, exprs, strict=True)
        )
    )
    non_null_fields = map_keys(
        map_filter("record", lambda _, value: ~is_variant_null(value))
    )
    return records.withColumns(exprs | {"position": F.col("index") + 1}).select(
        *_PULL_COLUMNS,
        *(
            F.col(col).alias(column_names[name], metadata={"member": name})
            for name, col in zip(column_names, exprs, strict=True)
        ),
        sort_array(array_except(non_null_fields, extracted)).alias("unread"),
    )


def get_record_schema(table_schema: StructType) -> StructType:
    """Recover the record schema from the column metadata set by ``extract_typed_records``."""
    fields = (field for field in table_schema if "member" in field.metadata)
    return StructType(
        [StructField(field.metadata["member"], field.dataType) for field in fields]
    )


def infer_record_schema(parsed: DataFrame, schema: StructType) -> StructType:
    """Extend ``schema`` with any new fields in the records, using each field's most frequent JSON type.

    Arrays and objects become variants. Raises ``ValueError`` if there are more than ``MAX_FIELDS`` distinct fields.
    """
    modal_type = mode(nullif("json_type", lit("null")), deterministic=True)
    fields = (
        explode_record_fields(parsed)
        .groupBy("field")
        .agg(modal_type)
        .orderBy("field")
        .limit(MAX_FIELDS + 1)
        .collect()
    )
    if len(fields) > MAX_FIELDS:
        raise ValueError(
            f"the records have over {MAX_FIELDS} different members; give a record schema"
        )
    added = (
        (name, _INFERRED_TYPES.get(dtype, VariantType()))
        for name, dtype in fields
        if name not in schema.names
    )
    return StructType([*schema, *(StructField(*field) for field in added)])


def _read_field(record: Column, field: StructField) -> Column:
    return _read(try_element_at(record, lit(field.name)), field.dataType)


def _read(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return transform(
            value.try_cast("array<variant>"),
            lambda item: _read(item, dtype.elementType),
        )
    if isinstance(dtype, StructType):
        record = value.try_cast("map<string,variant>")
        return when(
            record.isNotNull(),
            struct(*(_read_field(record, field).alias(field.name) for field in dtype)),
        )
    if dtype not in _SCALAR_READERS:
        raise ValueError(f"a JSON member cannot be read as {dtype.simpleString()}")
    return _SCALAR_READERS[dtype](value)


def _to_column_names(field_names: list[str]) -> list[str]:
    used_names = {"", "part", "unread", *_PULL_COLUMNS}
    column_names = []
    for field_name in field_names:
        candidates = (
            field_name if suffix == 1 else f"{field_name}_{suffix}"
            for suffix in count(1)
        )
        column_names.append(
            next(name for name in candidates if name.lower() not in used_names)
        )
        used_names.add(column_names[-1].lower())
    return column_names
