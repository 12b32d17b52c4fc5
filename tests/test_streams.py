"""Streaming results match batch results despite out-of-order rows, log compaction and mid-batch failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridgecast.plans import streams
from ridgecast.plans.sql import build_statement
from ridgecast.sources.replay import TableFeed, split_into_batches, replay
from ridgecast.sources.uploads import UploadFolder
from ridgecast.streaming.observations import ArchiveStream
from ridgecast.streaming.telemetry import LatestValueStream
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted,
    run_sql,
    fail_before_publish,
    count_written_rows,
)

# The last table that each job writes in a micro-batch.
FINAL_TABLE_BY_STREAM = {
    "stream_archive": "consumed_files",
    "stream_station_summary": "summary",
    "stream_daily_forecast": "forecast",
    "stream_series_completion": "series",
    "stream_fetch_health": "health",
    "stream_forecast_busts": "alerts",
    "stream_look_back": "windows",
    "stream_telemetry_latest": "latest",
    "stream_telemetry_sessions": "spells",
}


@pytest.mark.parametrize("name", FINAL_TABLE_BY_STREAM)
def test_stream_matches_batch_sql_after_out_of_order_input_and_restart(
    spark, awkward, monkeypatch, name
):
    def replay_with_failure(feeds, catch_up):
        arrival_cols = [
            F.hash(feed.arrival) if isinstance(feed, TableFeed) else feed.arrival
            for feed in feeds
        ]
        batches = [
            split_into_batches(feed.rows, arrival_col, 2)
            for feed, arrival_col in zip(feeds, arrival_cols, strict=True)
        ]
        for feed, (first_batch, _) in zip(feeds, batches, strict=True):
            feed.deliver(first_batch)
        catch_up()
        for feed, (_, second_batch) in zip(feeds, batches, strict=True):
            feed.deliver(second_batch)
        with fail_before_publish(FINAL_TABLE_BY_STREAM[name]), pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            catch_up()
        catch_up()

    monkeypatch.setattr(streams, "replay", replay_with_failure)
    monkeypatch.setattr("ridgecast.sources.stored_table._FOLDERS_PER_GENERATION", 1)
    assert_same_rows(
        getattr(streams, name)(spark, awkward).toArrow(),
        run_sql(build_statement(name), awkward),
    )


@pytest.mark.parametrize(
    "name", [name for name in FINAL_TABLE_BY_STREAM if name != "stream_archive"]
)
def test_single_row_update_writes_few_rows_regardless_of_state_size(
    spark, recorded, tmp_path, monkeypatch, name
):
    written_counts = []

    def replay_last_row_separately(feeds, catch_up):
        max_arrivals = [feed.rows.agg(F.max(feed.arrival)).first()[0] for feed in feeds]
        for is_last in (False, True):
            for feed, max_arrival in zip(feeds, max_arrivals, strict=True):
                feed.deliver(feed.rows.filter((feed.arrival == max_arrival) == is_last))
            catch_up()
            written_counts.append(count_written_rows(tmp_path))

    monkeypatch.setattr(streams, "replay", replay_last_row_separately)
    monkeypatch.setattr(streams, "scratch_folder", lambda *_: str(tmp_path))
    getattr(streams, name)(spark, recorded)
    rows_per_sheet = 30 * 16
    assert (
        written_counts[1] - written_counts[0]
        <= (rows_per_sheet + 1 if name == "stream_daily_forecast" else 8)
        < written_counts[0] / 5
    )


def test_files_are_ingested_in_arrival_order_regardless_of_age(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    job = ArchiveStream(spark, str(tmp_path / "archive"))

    def upload_and_ingest(*files):
        for name, mtime, station_numbers in files:
            (upload_dir / name).write_text(
                "\n".join(["X.Station.Number.", *station_numbers])
            )
            os.utime(upload_dir / name, (mtime, mtime))
        job.catch_up(UploadFolder(spark, str(upload_dir)).watch())

    upload_and_ingest(("z.csv", 1_700_000_000, "1"), ("a.csv", 1_700_000_001, "12"))
    upload_and_ingest(("years late.csv", 1_000_000_000, "123"))
    sources = collect_sorted(job.read(), "station_number", "source_file")
    assert sources == [("1", "z.csv"), ("2", "a.csv"), ("3", "years late.csv")]
    assert job.archive.consumed_files().count() == 3


def test_running_stream_picks_up_new_file(spark, tmp_path):
    (tmp_path / "uploads").mkdir()
    job = ArchiveStream(spark, str(tmp_path / "archive"))
    query = job.start(
        UploadFolder(spark, str(tmp_path / "uploads")).watch(),
        processingTime="1 second",
    )
    try:
        (tmp_path / "uploads/late.csv").write_text("X.Station.Number.\n7")
        assert any(
            query.awaitTermination(1) or not job.archive.consumed_files().isEmpty()
            for _ in range(120)
        )
    finally:
        query.stop()
    assert collect_sorted(job.read(), "station_number") == [("7",)]


def test_micro_batches_parse_responses_consistently_and_quarantine_rejects(
    spark, tmp_path
):
    session = spark.newSession()
    body_template = (
        '[{"sensor": "wind", "time": "2025-01-20T0%d:00:00", "value": 0, "value": %d}]'
    )
    responses = [
        {
            "request_id": hour,
            "station_id": "a",
            "status": 200,
            "body": body_template % (hour, hour),
        }
        for hour in (1, 2, 3)
    ]
    responses.append({"request_id": 4, "station_id": "a"})
    feed = TableFeed(create_df(session, "telemetry_responses", responses), "request_id")
    job = LatestValueStream(
        session, str(tmp_path), create_df(session, "telemetry_stations", [("a", 1)])
    )
    replay([feed], lambda: job.catch_up(feed.stream()), waves=2)
    assert collect_sorted(job.read(), "value", "previous_value") == [(3, 2)]
    assert collect_sorted(job.rejected.read(), "request_id", "reason") == [
        (4, "no_reply")
    ]
