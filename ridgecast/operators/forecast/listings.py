"""Parse the map service's XML listings into available layers and their time extents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from ridgecast.catalogue import Catalogue
from ridgecast.functions.times import MINUTE, parse_iso_time, periods_between
from ridgecast.operators.keyed import top_n_per_key, with_expensive_column

AXIS_COLUMNS = ["start_time", "end_time", "step_minutes", "steps"]

_PERIOD_PATTERN = r"\AP(?:([0-9]+)D)?(?:T(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?)?\z"
_MINUTES_PER_FIELD = (1440, 60, 1)
_LISTED_LAYER_TYPE = pa.struct([("layer", pa.string()), ("extent", pa.string())])
_LISTING_TYPE = pa.struct(
    [("problem", pa.string()), ("layers", pa.list_(_LISTED_LAYER_TYPE))]
)


def parse_listings(documents: DataFrame) -> DataFrame:
    """Extract each document's ``layers`` that have a time dimension, setting ``problem`` if there are none.

    Uses a Python UDF because Spark's ``xpath`` fails the job on malformed XML, and ``from_xml`` cannot handle
    arbitrarily nested layers.
    """

    @arrow_udf(from_arrow_type(_LISTING_TYPE))
    def parse_bodies(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_listing(body.as_py()) for body in bodies], _LISTING_TYPE
        )

    return with_expensive_column(documents, "listing", parse_bodies("body")).select(
        "doc_id", "run_date", "listing.*"
    )


def _parse_listing(body: str | None) -> dict:
    if body is None:
        return {"problem": "no_body", "layers": []}
    try:
        document = ElementTree.Element("document")
        document.append(ElementTree.fromstring(body))
    except ElementTree.ParseError as error:
        return {"problem": f"ill_formed: {error}", "layers": []}
    extents = {}
    for layer in document.iterfind(".//{*}Layer"):
        name, dimension = layer.findtext("{*}Name"), layer.findtext(
            "{*}Dimension[@name='time']"
        )
        if name is not None and dimension is not None:
            extents.setdefault(name.strip(), dimension.partition(",")[0].strip())
    return {
        "problem": None if extents else "no_timed_layers",
        "layers": list(extents.items()),
    }


def parse_layer_extents(listings: DataFrame) -> DataFrame:
    """Parse start/end/period extents into one row per document and layer, with null axis columns if invalid.

    ``steps`` is the number of timestamps from the start up to and including the first one at or after the end.
    """
    parts = split("extent", "/")
    fields = struct(
        parse_iso_time(get(parts, 0), "Z").alias("start_time"),
        parse_iso_time(get(parts, 1), "Z").alias("end_time"),
        when(size(parts) == 3, _parse_period_minutes(get(parts, 2))).alias(
            "step_minutes"
        ),
    )
    parsed = with_expensive_column(
        listings.select("doc_id", "run_date", inline("layers")), "axis", fields
    )
    start, end, step = (col("axis")[name] for name in AXIS_COLUMNS[:3])
    steps = greatest(ceil(periods_between(start, end, MINUTE) / step), lit(0)) + 1
    is_valid = start.isNotNull() & end.isNotNull() & (step > 0)
    axis_columns = (
        when(is_valid, value).alias(name)
        for name, value in zip(AXIS_COLUMNS, (start, end, step, steps))
    )
    return parsed.select("doc_id", "layer", "run_date", "extent", *axis_columns)


def _parse_period_minutes(period: Column) -> Column:
    """Convert an ISO 8601 day/hour/minute duration to minutes. Any other input returns 0 or null."""
    total = lit(0)
    for group, minutes in enumerate(_MINUTES_PER_FIELD, start=1):
        amount = concat(
            lit("0"), regexp_extract(period, _PERIOD_PATTERN, group)
        ).try_cast("bigint")
        total = try_add(total, try_multiply(amount, lit(minutes)))
    return total


def resolve_time_axes(
    listings: DataFrame, catalogue: Catalogue, run_dates: Sequence[date]
) -> DataFrame:
    """Return the time axis for each run and catalogue layer, using the run's latest valid listing.

    If a layer cannot be planned, ``reason`` is set to not_listed or invalid_extent.
    """
    valid_listings = listings.where(
        col("run_date").isin(list(run_dates)) & col("problem").isNull()
    )
    extents = parse_layer_extents(
        top_n_per_key(valid_listings, ["run_date"], [desc("doc_id")], 1)
    )
    run_layers = cross_join_runs_and_layers(
        listings.sparkSession.range(0, 1, 1, 1), catalogue, run_dates
    )
    reason = when(col("doc_id").isNull(), "not_listed").when(
        col("steps").isNull(), "invalid_extent"
    )
    return run_layers.join(
        extents.where(col("layer").isin(catalogue.names)), ["run_date", "layer"], "left"
    ).select("run_date", "layer", "extent", *AXIS_COLUMNS, reason.alias("reason"))


def check_listings(
    listings: DataFrame, catalogue: Catalogue, num_stations: int
) -> DataFrame:
    """Check whether a run can start from each document, and report its missing layers and request count.

    ``verdict`` is the first that applies of no_reply, ill_formed, no_layers, no_match and go. ``missing_layers``
    lists the catalogue layers without a valid extent. ``requests`` is the total step count of the remaining
    catalogue layers multiplied by ``num_stations``.
    """
    extents = parse_layer_extents(listings).where(
        col("steps").isNotNull() & col("layer").isin(catalogue.names)
    )
    available = extents.groupBy("doc_id").agg(
        collect_list("layer").alias("offered"), F.sum("steps").alias("steps")
    )
    problem = col("problem")
    verdict = (
        when(problem == "no_body", "no_reply")
        .when(problem.startswith("ill_formed"), "ill_formed")
        .when(problem.isNotNull(), "no_layers")
        .when(col("offered").isNull(), "no_match")
        .otherwise("go")
    )
    missing_layers = array_except(
        lit(catalogue.names).cast("array<string>"), coalesce("offered", array())
    )
    return listings.join(available, "doc_id", "left").select(
        "doc_id",
        "run_date",
        verdict.alias("verdict"),
        sort_array(missing_layers).alias("missing_layers"),
        (zeroifnull("steps") * num_stations).alias("requests"),
    )


def cross_join_runs_and_layers(
    df: DataFrame, catalogue: Catalogue, run_dates: Sequence[date]
) -> DataFrame:
    """Repeat each row for every ``run_date`` and catalogue ``layer``."""
    with_run_dates = df.withColumn(
        "run_date", explode(lit(list(run_dates)).cast("array<date>"))
    )
    return with_run_dates.withColumn(
        "layer", explode(lit(catalogue.names).cast("array<string>"))
    )
