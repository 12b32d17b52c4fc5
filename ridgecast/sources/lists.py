"""Read and write the manually maintained CSV lists that configure the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number, struct
from pyspark.sql.types import StructType

from ridgecast.catalogue import Catalogue
from ridgecast.schemas import TABLE_SCHEMAS

STATION_LIST_SCHEMA = "name string, x double, y double, wind_in string, wind_out string"

# Follow spreadsheet conventions: escape quotes by doubling them and preserve whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read forecast stations from a CSV file or folder, adding a ``line_no`` that sorts by file path, then row."""
    stations_df = _read_list(spark, path, STATION_LIST_SCHEMA)
    indexed_df = stations_df.select(
        "*", "_metadata.file_path", monotonically_increasing_id().alias("place")
    )
    line_number = row_number().over(Window.partitionBy("file_path").orderBy("place"))
    return indexed_df.select(
        struct("file_path", line_number.alias("line")).alias("line_no"),
        *stations_df.columns,
    )


def write_station_list(stations_df: DataFrame, path: str) -> None:
    """Export a stored station list to a new folder of CSV files, ordered by ``line_no``."""
    sorted_df = stations_df.orderBy("line_no").select(
        StructType.fromDDL(STATION_LIST_SCHEMA).names
    )
    sorted_df.write.options(**CSV_DIALECT).csv(path, header=True, quoteAll=True)


def read_catalogue(spark: SparkSession, path: str) -> Catalogue:
    """Read the catalogue of layers to fetch: layer, ordinal, description, daily_rule."""
    return Catalogue.from_table(_read_list(spark, path, TABLE_SCHEMAS["model_layers"]))


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Read observation station metadata: station_number, name, has_temp, has_precip, has_wind, has_snowpack."""
    return _read_list(spark, path, TABLE_SCHEMAS["station_meta"])


def read_loggers(spark: SparkSession, path: str) -> DataFrame:
    """Read the telemetry loggers to poll: station_id, agency_id."""
    return _read_list(spark, path, TABLE_SCHEMAS["telemetry_stations"])


def _read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV list, failing if the header does not match the schema. Unparseable values become null."""
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, header=True, enforceSchema=False, multiLine=True)
