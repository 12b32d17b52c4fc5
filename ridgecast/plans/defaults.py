"""Default dates and layer names for the predefined queries."""

from datetime import date, datetime, timedelta

RUN_DATE = date(2025, 1, 20)
STOPPED_RUN_DATE = date(2025, 1, 21)
OBSERVATIONS_AS_OF = datetime(2025, 1, 19, 6)
BRIEFING_DAY = OBSERVATIONS_AS_OF.date()
TELEMETRY_AS_OF = datetime(2025, 1, 20)
BACKFILL_START = datetime(2025, 1, 20, 2)
LAST_PULL = datetime(2025, 1, 20, 17)
# Models are trained on data before this cutoff and applied to the rest.
CUTOFF = datetime(2025, 1, 12)
UTC_OFFSET = timedelta(hours=-8)

# Schema of the telemetry service's records.
RECORD_SCHEMA = (
    "time timestamp_ntz, sensor string, value double, checked boolean, flags array<string>, "
    "link struct<tries bigint, via string>"
)

TEMPERATURE = "det.temp"
RAIN = "det.rain"
SNOW = "det.snow"
WIND_DIRECTION = "det.wind_dir"
WIND_SPEED = "det.wind_speed"
CUMULATIVE_PRECIP = "det.precip_accum"
ENSEMBLE_TEMPERATURE = "ens.temp.mean"
TEMPERATURE_QUARTILES = ("ens.temp.p25", "ens.temp.p75")
WET_DAY_PROBABILITY = "ens.precip.ge1"

# Pairs of ensemble layers in which the first must not exceed the second.
ORDERED_LAYERS = [
    *(
        (f"ens.{variable}.p25", f"ens.{variable}.p75")
        for variable in ("temp", "rain", "snow")
    ),
    *(
        (f"ens.{variable}.ge25", f"ens.{variable}.ge10")
        for variable in ("rain", "snow")
    ),
    *((f"ens.{variable}.ge10", f"ens.{variable}.ge1") for variable in ("rain", "snow")),
    *((f"ens.{variable}.ge1", WET_DAY_PROBABILITY) for variable in ("rain", "snow")),
]

# The by-day report has a fixed schema: snow is a plain total, and wind is not classified.
BY_DAY_RULES = {
    TEMPERATURE: "min_max",
    "det.pressure": "mean",
    "det.humidity": "mean",
    RAIN: "total",
    SNOW: "total",
    WIND_DIRECTION: "raw_mode",
    WIND_SPEED: "raw_mode",
    **dict.fromkeys(
        [ENSEMBLE_TEMPERATURE, *TEMPERATURE_QUARTILES, "ens.chill.mean"], "min_max"
    ),
    WET_DAY_PROBABILITY: "snapshot",
    **{
        f"ens.{variable}.{stat}": "snapshot"
        for variable in ("rain", "snow")
        for stat in ("ge1", "ge10", "ge25", "mean", "p25", "p75")
    },
}

# Maps each forecast column of the morning briefing to its layer and daily statistic.
BRIEFING_FIGURES = {
    "low": (TEMPERATURE, "min"),
    "high": (TEMPERATURE, "max"),
    "rain": (RAIN, "total"),
    "snow": ("ens.snow.mean", "snapshot"),
    "wind_label": (WIND_DIRECTION, "mode"),
    "wind_class": (WIND_SPEED, "mode"),
}
