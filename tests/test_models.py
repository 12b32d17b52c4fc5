"""Test the models against reference fits, held-out data and injected sensor faults."""

from __future__ import annotations

import math
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql.functions import col, when

from ridgecast.functions.times import HOUR, parse_obs_date, timestamp_ntz_lit
from ridgecast.models import road_status, sensor_anomalies
from ridgecast.models.day_types import FEATURES, DayTypes
from ridgecast.models.precip_calibration import Calibration
from ridgecast.plans import models
from ridgecast.plans.defaults import CUTOFF
from ridgecast.plans.sql import build_statement
from ridgecast.session import temporary_settings
from ridgecast.sources.dataset import Dataset
from ridgecast.sources.stored_table import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_sorted,
    count_operator_output_rows,
    run_sql,
)


def design_matrix(table):
    rows = table.to_pylist()
    return np.array(
        [
            [1, row["chance"], (row["valid_time"].date() - row["run_date"]).days]
            for row in rows
        ]
    )


def test_calibration_matches_newtons_method_and_can_be_loaded(
    spark, recorded, tmp_path
):
    cases = run_sql(
        f"FROM ({build_statement('wet_day_cases')}) WHERE greatest(run_date, valid_time) < '{CUTOFF}'",
        recorded,
    )
    features = design_matrix(cases)
    labels = cases["wet"].to_numpy()
    weights = np.zeros(3)
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        weights += np.linalg.solve(
            features.T * (probs * (1 - probs)) @ features, features.T @ (labels - probs)
        )

    actual = models.precip_calibration(
        spark, recorded, model_path=str(tmp_path)
    ).toArrow()
    assert actual["calibrated"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-design_matrix(actual) @ weights)), abs=1e-4
    )
    assert Calibration.load(spark, str(tmp_path)).cases == cases.num_rows
    holdout_sql = f"""
        SELECT run_date, station, valid_time, value / 100 AS chance FROM ({build_statement("current_samples")})
        WHERE layer = 'ens.precip.ge1' AND value BETWEEN 0 AND 100
            AND valid_time::time = '00:00' AND run_date >= '{CUTOFF}'
    """
    assert_same_rows(actual.drop_columns("calibrated"), run_sql(holdout_sql, recorded))


@pytest.mark.parametrize(
    "outcomes",
    [[], [1.0, 1.0], [0.0, 1.0]],
    ids=["no cases", "always wet", "separable"],
)
def test_calibration_without_finite_fit_returns_valid_probabilities(spark, outcomes):
    midnight = at("2025-01-02")
    forecasts_df = create_df(
        spark,
        "run_date date, station string, valid_time timestamp_ntz, chance double",
        [
            (date(2025, 1, 1), "0", midnight, 0.1),
            (date(2025, 1, 1), "1", midnight, 0.9),
        ],
    )
    label_rows = [(str(station), midnight, wet) for station, wet in enumerate(outcomes)]
    model = Calibration.fit(
        forecasts_df,
        create_df(
            spark, "station string, valid_time timestamp_ntz, wet double", label_rows
        ),
    )
    assert [
        0 <= row.calibrated <= 1 for row in model.apply(forecasts_df).collect()
    ] == [True, True]


def test_road_model_predicts_held_out_days_without_label_leakage(
    spark, recorded, tmp_path
):
    predictions_df = models.road_status_model(spark, recorded, model_path=str(tmp_path))
    labelled_pdf = predictions_df.dropna().toPandas()
    matches = labelled_pdf.reported == labelled_pdf.predicted
    assert len(labelled_pdf) > 1_000
    assert matches.mean() > 0.7
    assert matches.groupby(labelled_pdf.reported).mean().mean() > 0.45
    accuracy_df = StoredTable(spark, f"{tmp_path}/match_rates").read()
    assert accuracy_df.where("reported is null").first().match_rate == pytest.approx(
        matches.mean()
    )
    holdout_sql = f"""
        SELECT series.station_number, obs_time,
            nullif(regexp_extract(lower(trim(road_status)), '^(dry|wet|snow|ice|frost)$'), '') AS reported
        FROM ({build_statement("station_series")}) AS series JOIN observations USING (ingest_seq)
        WHERE isfinite(pavement_temp_1) AND obs_time >= '{CUTOFF}'
    """
    assert_same_rows(
        predictions_df.drop("predicted").toArrow(), run_sql(holdout_sql, recorded)
    )

    corrupted_status = when(
        parse_obs_date(col("date_text")) < CUTOFF.date(), col("road_status")
    ).otherwise("ice")
    examples_df = road_status.build_road_examples(
        Dataset(spark, recorded)["observations"].withColumn(
            "road_status", corrupted_status
        )
    )
    is_training = col("obs_time") < timestamp_ntz_lit(CUTOFF)
    loaded_tree = DecisionTreeClassificationModel.load(f"{tmp_path}/tree")
    for tree in (
        road_status.fit_road_model(examples_df.where(is_training)),
        loaded_tree,
    ):
        actual_df = road_status.predict_road_states(
            examples_df.where(~is_training), tree
        )
        assert collect_sorted(actual_df.drop("reported")) == collect_sorted(
            predictions_df.drop("reported")
        )


def test_day_type_clusters_are_compact_and_converged(spark, recorded, tmp_path):
    clustered_df = models.weather_day_types(spark, recorded, model_path=str(tmp_path))
    days_pdf = clustered_df.toPandas()
    points = (
        (days_pdf[FEATURES] - days_pdf[FEATURES].mean())
        / days_pdf[FEATURES].std(ddof=0)
    ).to_numpy()
    centroids = np.array(
        [
            points[days_pdf.day_type == cluster_id].mean(axis=0)
            for cluster_id in range(6)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), days_pdf.day_type]
    assert set(days_pdf.day_type) == set(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()
    assert collect_sorted(
        DayTypes.load(spark, str(tmp_path)).apply(clustered_df.drop("day_type"))
    ) == collect_sorted(clustered_df)
    complete_days_sql = f"""
        SELECT station_number, day, {", ".join(FEATURES)} FROM ({build_statement("observation_daily")})
        WHERE {" + ".join(FEATURES)} IS NOT NULL
    """
    assert_same_rows(
        clustered_df.drop("day_type").toArrow(), run_sql(complete_days_sql, recorded)
    )


@pytest.mark.parametrize("distinct", [1, 6])
def test_distinct_days_get_separate_clusters_up_to_k(spark, distinct):
    amounts = [0.0] * 500 + [1e-6, 1e-3, 1.0, 1e3, 1e6][: distinct - 1]
    rows = [(0.1, 0.1, amount, 3.0) for amount in amounts]
    days_df = create_df(spark, ", ".join(f"{name} double" for name in FEATURES), rows)
    assert collect_sorted(
        DayTypes.fit(days_df).apply(days_df).distinct(), "day_type"
    ) == [(i,) for i in range(distinct)]


def test_only_injected_faults_are_flagged_as_anomalies(spark):
    # Synthetic weather shared by four neighbouring stations, with an injected spike and a stuck temperature sensor.
    rng, start, rows = Random(2), at("2025-01-01"), []
    for hour in range(30 * 24):
        time = start + hour * HOUR
        for station in range(4):
            air_temp = (
                8 * math.sin(hour * 2 * math.pi / 24) - 2 * station + rng.gauss(0, 0.3)
            )
            is_stuck = station == 1 and 400 <= hour < 405
            key = {
                "station_number": str(station),
                "date_text": f"{time:%m/%d/%Y}",
                "time_text": f"{time:%H:%M}",
            }
            readings = {
                "temp": 6.0 if is_stuck else air_temp,
                "dew_point": air_temp - 3 + rng.gauss(0, 0.3),
                "humidity": 70
                - air_temp
                + rng.gauss(0, 1)
                - 45 * ((station, hour) == (0, 100)),
            }
            rows.append({"ingest_seq": len(rows)} | key | readings)
    rows.append(
        {
            "ingest_seq": -1,
            "station_number": "new",
            "date_text": "1/1/2025",
            "time_text": "0:00",
            "temp": 1.0,
        }
    )
    locations_df = create_df(
        spark,
        "station_number string, x double, y double",
        [(str(n), n / 10, 0.0) for n in range(4)],
    )

    features_df = sensor_anomalies.build_sensor_features(
        create_df(spark, "observations", rows), locations_df
    )
    scores = sensor_anomalies.score_readings(
        features_df, sensor_anomalies.fit_sensor_models(features_df)
    ).collect()
    flagged = {
        (row.station_number, (row.obs_time - start) // HOUR, row.suspect)
        for row in scores
        if row.anomalous
    }
    injected_faults = {
        ("0", 100, "humidity"),
        *(("1", hour, "temp") for hour in range(400, 405)),
    }
    assert len(scores) == len(rows)
    assert flagged == injected_faults
    assert [row.score for row in scores if row.station_number == "new"] == [None]


def test_flags_temperature_stuck_at_last_value_but_not_calm_weather(spark):
    # Synthetic weather that changes too slowly for the stuck value to be detected from residuals.
    rng, start, rows = Random(4), at("2025-01-01"), []
    for hour in range(20 * 24):
        time = start + hour * HOUR
        air_temp = math.sin(hour / 4) + rng.gauss(0, 0.3)
        key = {
            "station_number": "1",
            "date_text": f"{time:%m/%d/%Y}",
            "time_text": f"{time:%H:%M}",
        }
        readings = {
            "temp": round(air_temp, 2),
            "dew_point": air_temp - 3,
            "wind_speed": rng.uniform(1, 3) * (hour % 90 > 20),
        }
        if 200 < hour <= 212:
            readings["temp"] = rows[-1]["temp"]
        if 300 < hour <= 312:
            readings |= {"temp": 0.0, "dew_point": -3.0}
        rows.append({"ingest_seq": hour} | key | readings)

    locations_df = create_df(spark, "station_number string, x double, y double", [])
    features_df = sensor_anomalies.build_sensor_features(
        create_df(spark, "observations", rows), locations_df
    )
    flagged_df = sensor_anomalies.score_readings(
        features_df, sensor_anomalies.fit_sensor_models(features_df)
    ).where("anomalous")
    assert collect_sorted(flagged_df, "obs_time", "suspect") == [
        (start + hour * HOUR, "temp") for hour in range(204, 213)
    ]


def test_fitting_and_scoring_do_not_shuffle_sensor_features(spark):
    # Synthetic weather at three neighbouring stations.
    rng, start, rows = Random(5), at("2025-01-01"), []
    for time, station in (
        (start + hour * HOUR, str(n)) for hour in range(200) for n in range(3)
    ):
        key = {
            "station_number": station,
            "date_text": f"{time:%m/%d/%Y}",
            "time_text": f"{time:%H:%M}",
        }
        rows.append({"ingest_seq": len(rows), "temp": rng.gauss(0, 3)} | key)
    locations_df = create_df(
        spark,
        "station_number string, x double, y double",
        [(str(n), n / 10, 0.0) for n in range(3)],
    )

    with temporary_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        features_df = sensor_anomalies.build_sensor_features(
            create_df(spark, "observations", rows), locations_df
        )
        scores_df = sensor_anomalies.score_readings(
            features_df, sensor_anomalies.fit_sensor_models(features_df)
        )
        assert count_operator_output_rows(scores_df, "Exchange") < len(rows) / 10
    assert features_df.where("nearby_temp IS NOT NULL").count() == len(rows)
    assert not spark.catalog.listTables(pattern="working_copy_*")


def test_detects_recorded_spikes_and_stuck_sensors_with_low_anomaly_rate(
    spark, recorded
):
    spikes_sql = f"""
        SELECT station_number, obs_time FROM ({build_statement("station_series")}) WHERE temp IS NOT NULL
        WINDOW series AS (PARTITION BY station_number ORDER BY obs_time)
        QUALIFY abs(temp - lag(temp) OVER series) > 10 AND abs(temp - lead(temp) OVER series) > 10
    """
    scores_pdf = models.sensor_anomaly_scores(spark, recorded).toPandas()
    assert (
        run_sql(spikes_sql, recorded).to_pandas().merge(scores_pdf).anomalous.mean()
        > 0.85
    )

    joined_pdf = (
        run_sql(build_statement("stuck_sensors"), recorded)
        .to_pandas()
        .merge(scores_pdf, on="station_number")
    )
    stuck_pdf = joined_pdf[
        joined_pdf.obs_time.between(joined_pdf.start_time, joined_pdf.end_time)
    ]
    assert (
        stuck_pdf[stuck_pdf.reading == "temp"]
        .groupby(["station_number", "start_time"])
        .anomalous.any()
        .mean()
        > 0.85
    )
    assert scores_pdf.anomalous.mean() < 0.01
