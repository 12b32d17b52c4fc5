"""Column names, keys and table schemas shared across jobs."""

# Station upload columns, in archive order, mapped to their CSV headers.
OBSERVATION_HEADERS = {
    "station_number": "X.Station.Number.",
    "station_name": "X.Station.Name.",
    "date_text": "X.Date.",
    "time_text": "X.Time.",
    "temp_max": "X.Max.Air.Temp.",
    "temp": "X.Present.Air.Temp.",
    "temp_min": "X.Min.Air.Temp.",
    "wind_speed": "X.Wind.Speed.",
    "wind_max": "X.Maximum.Wind.Speed.",
    "wind_dir": "X.Wind.Direction.",
    "wind_dir_sd": "X.SD.Wind.Direction.",
    "snowpack": "X.Snowpack.Height.",
    "new_snow": "X.New.Snow.",
    "hourly_precip": "X.Hourly.Precip.",
    "new_precip": "X.New.Precip.",
    "dew_point": "X.Dew.Point.Temp.",
    "humidity": "X.Relative.Humidity.",
    "precip_detector_ratio": "X.Precip.Detector.Ratio.",
    "precip_gauge_total": "X.Precip.Gauge.Total.",
    "pressure": "X.Atm..Pressure.",
    "pavement_temp_1": "X.Pavement.Temperature.1.",
    "pavement_temp_2": "X.Pavement.Temperature.2.",
    "alt_pavement_temp_1": "X.Alternate.Pavement.Temp.1.",
    "alt_pavement_temp_2": "X.Alternate.Pavement.Temp.2.",
    "sub_temp": "X.Sub.Temperature.",
    "freezing_point_1": "X.Freezing.Point.Temperature.1.",
    "freezing_point_2": "X.Freezing.Point.Temperature.2.",
    "road_status": "X.Road.Status.",
}
OBSERVATION_COLUMNS = list(OBSERVATION_HEADERS)
TEXT_COLUMNS = [
    "station_number",
    "station_name",
    "date_text",
    "time_text",
    "road_status",
]
NUMERIC_COLUMNS = [name for name in OBSERVATION_COLUMNS if name not in TEXT_COLUMNS]

# Readings that are cleaned and analysed; the remaining numeric columns are archived unchanged.
READINGS = NUMERIC_COLUMNS[: NUMERIC_COLUMNS.index("new_precip") + 1]
SENSOR_FLAGS = ["has_temp", "has_precip", "has_wind", "has_snowpack"]

OBSERVATION_KEY = ["station_number", "date_text", "time_text"]
SERIES_KEY = ["run_date", "station", "layer"]
REQUEST_KEY = [*SERIES_KEY, "valid_time"]
RECORD_KEY = ["station_id", "sensor", "record_time"]

OBSERVATION_FIELDS = ", ".join(
    f"{name} {'string' if name in TEXT_COLUMNS else 'double'}"
    for name in OBSERVATION_COLUMNS
)
REQUEST_FIELDS = "run_date date, station string, layer string, valid_time timestamp_ntz"

TABLE_SCHEMAS = {
    "forecast_stations": "line_no bigint, name string, x double, y double, wind_in string, wind_out string",
    "model_layers": "layer string, ordinal int, description string, daily_rule string",
    "capability_docs": "doc_id bigint, run_date date, fetched_at timestamp_ntz, body string",
    "point_responses": (
        f"response_id bigint, {REQUEST_FIELDS}, "
        "sent_at timestamp_ntz, seconds double, status int, body binary, error string"
    ),
    "forecast_samples": f"sample_id bigint, {REQUEST_FIELDS}, value double",
    "observations": f"ingest_seq bigint, received_at timestamp_ntz, {OBSERVATION_FIELDS}",
    "observation_files": "file_path string, modified_at timestamp_ntz, content string",
    "station_meta": (
        "station_number string, name string, "
        "has_temp boolean, has_precip boolean, has_wind boolean, has_snowpack boolean"
    ),
    "telemetry_stations": "station_id string, agency_id bigint",
    "telemetry_responses": (
        "request_id bigint, agency_id bigint, station_id string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, status int, body string"
    ),
    "telemetry_records": (
        "record_id bigint, station_id string, sensor string, "
        "record_time timestamp_ntz, received_at timestamp_ntz, value double"
    ),
}
