"""Access to a weather network's recorded tables, stored in a folder with one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.catalogue import Catalogue
from ridgecast.operators.forecast.stations import validate_stations
from ridgecast.schemas import TABLE_SCHEMAS
from ridgecast.sources.lists import write_station_list
from ridgecast.sources.map_service import RecordedMapService
from ridgecast.sources.workspace import scratch_folder


@dataclass(frozen=True)
class Dataset:
    """``Dataset(spark, folder)["observations"]`` reads ``folder/observations.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def catalogue(self) -> Catalogue:
        return Catalogue.from_table(self["model_layers"])

    def stations(self) -> DataFrame:
        """Return the validated forecast stations."""
        return validate_stations(self["forecast_stations"])

    def export_station_list(self) -> str:
        """Write the station list as CSV input for the forecast job and return its path."""
        path = scratch_folder(self.spark, "station-list")
        write_station_list(self["forecast_stations"], path)
        return path

    def map_service(self, run_date: date, layers: Sequence[str]) -> RecordedMapService:
        """Return a map service that replays one run, reading only the responses for the given layers."""
        response_filter = (col("run_date") == run_date) & col("layer").isin(
            list(layers)
        )
        return RecordedMapService(
            self["capability_docs"], self["point_responses"].filter(response_filter)
        )
