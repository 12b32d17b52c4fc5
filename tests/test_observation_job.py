"""Test the observation job with synthetic upload files written to disk."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from ridgecast.jobs.daily_weather import DailyWeather
from ridgecast.jobs.observations import (
    ObservationArchive,
    archive_uploads,
    run_observations,
)
from ridgecast.operators.observations.cleaning import (
    DEFAULT_LIMITS,
    Limit,
    mask_implausible_readings,
)
from ridgecast.operators.observations.parsing import (
    MissingColumnsError,
    audit_files,
    split_records,
)
from ridgecast.operators.observations.quality import count_cleaning_losses
from ridgecast.schemas import OBSERVATION_COLUMNS, OBSERVATION_HEADERS, OBSERVATION_KEY
from ridgecast.session import temporary_settings
from ridgecast.sources.uploads import UploadFolder
from ridgecast.streaming.observations import ArchiveStream
from tests.support import (
    create_df,
    collect_sorted,
    fail_before_publish,
    count_written_rows,
)


def build_csv_header(*columns):
    return ",".join(OBSERVATION_HEADERS.get(name, name) for name in columns)


@pytest.fixture
def upload(spark, tmp_path):
    """Return a function that writes files to an upload folder seeded with a header-only CSV of all columns."""
    folder = tmp_path / "up loads"

    def write_files(files):
        for name, text in files.items():
            (folder / name).parent.mkdir(exist_ok=True)
            (folder / name).write_bytes(text.encode())
        return UploadFolder(spark, str(folder))

    write_files({"full.csv": build_csv_header(*OBSERVATION_COLUMNS)})
    return write_files


def create_observations_df(spark, *rows):
    """Create observations for 5 January 2025 from (ingest_seq, station number, time, extra columns) tuples."""
    records = [
        {
            "ingest_seq": seq,
            "station_number": station_number,
            "date_text": "1/5/2025",
            "time_text": time,
        }
        | readings
        for seq, station_number, time, readings in rows
    ]
    return create_df(spark, "observations", records)


def test_each_file_is_parsed_with_its_own_header(upload):
    duplicate_temp_header = build_csv_header("temp", "station_number", "Note", "temp")
    uploads = upload(
        {
            "a+b %41.csv": f'\ufeff{duplicate_temp_header}\r\n1.5,007,x,9\r\n\r\n ERR ," 7 "',
            "b.csv": f'\n{build_csv_header("station_number", "temp")}\nNA, 1e1 ,surplus\n"unclosed, 3\n',
            "year=2024/c.csv": f"{build_csv_header('temp')}\n1",
            "d.CSV": f"{build_csv_header('temp')}\n1",
        }
    )
    assert collect_sorted(
        uploads.scan(), "file_path", "row_no", "station_number", "temp", "snowpack"
    ) == [
        ("a+b %41.csv", 1, "007", 1.5, None),
        ("a+b %41.csv", 2, " 7 ", None, None),
        ("b.csv", 1, None, 10, None),
        ("b.csv", 2, "unclosed, 3", None, None),
    ]


def test_large_file_split_across_partitions_is_numbered_in_order(spark, upload):
    uploads = upload(
        {
            "large.csv": "\n" * 3_000
            + build_csv_header("temp")
            + "".join(f"\n{row}\n" for row in range(1, 3_001))
        }
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        assert uploads.lines().select("block").distinct().count() > 10
        assert collect_sorted(uploads.scan(), "row_no", "temp") == [
            (row, row) for row in range(1, 3_001)
        ]


def test_audit_covers_every_file_in_folder(upload):
    drifted_csv = (
        build_csv_header(*reversed(OBSERVATION_COLUMNS[:-1]), "Note") + "\nERR,NA,--\n"
    )
    uploads = upload(
        {
            "drifted.csv": drifted_csv,
            "keyless.csv": "a\n1",
            "empty.csv": "",
            "old/x.csv": "a",
        }
    )
    audit = {
        row.file_path: row
        for row in audit_files(
            uploads.files(), split_records(uploads.lines())
        ).collect()
    }
    assert audit["drifted.csv"][1:] == ("ok", ["road_status"], ["Note"], True, 1, 1, 2)
    assert audit["full.csv"][1:] == ("ok", [], [], False, 0, 0, 0)
    assert [
        audit[name].state for name in ("keyless.csv", "empty.csv", "old/x.csv")
    ] == ["no_key", "empty", "ignored"]


def test_scan_audit_archive_and_stream_handle_special_file_names(
    spark, upload, tmp_path
):
    names = sorted(
        [
            "_b.csv",
            ".c.csv",
            "wx 2025-01-20T04:15.csv",
            "{a,b}[1]*.csv",
            "ж" * 123 + ".csv",
        ]
    )
    uploads = upload(
        {
            name: f"{build_csv_header('station_number')}\n{i}"
            for i, name in enumerate(names)
        }
    )
    expected = [(name, str(i)) for i, name in enumerate(names)]
    stream = ArchiveStream(spark, str(tmp_path / "streamed"))
    stream.catch_up(uploads.watch())

    assert collect_sorted(uploads.scan(), "file_path", "station_number") == expected
    audit_df = audit_files(uploads.files(), split_records(uploads.lines())).filter(
        "data_rows = 1"
    )
    assert collect_sorted(audit_df, "file_path") == [(name,) for name in names]
    for archive in (archive_uploads(uploads, str(tmp_path / "archive")), stream):
        assert (
            collect_sorted(archive.read(), "source_file", "station_number") == expected
        )


def test_rerun_reads_only_new_or_modified_uploads_and_updates_summary(
    spark, upload, tmp_path
):
    header = build_csv_header(*OBSERVATION_KEY, "snowpack")
    archive_path = tmp_path / "archive"
    station_meta_df = create_df(
        spark, "station_meta", [{"station_number": "1", "name": "Pass"}]
    )
    uploads = upload({"a.csv": f"{header}\n1,1/5/2025,7:00,10\n"})

    def run_and_collect_summary():
        return collect_sorted(
            run_observations(uploads, str(archive_path), station_meta_df).summary,
            "hs",
            "hsdelta",
        )

    assert run_and_collect_summary() == [(10, 0)]
    # Change the content but keep the mtime and size, so the summary changes only if the file is re-read.
    csv_path = Path(uploads.path, "a.csv")
    rows_written = count_written_rows(archive_path)
    initial_scratch_dirs = set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*upload*")
    )
    file_times_ns = (csv_path.stat().st_atime_ns, csv_path.stat().st_mtime_ns)
    upload({"a.csv": f"{header}\n1,1/5/2025,8:00,25\n"})
    os.utime(csv_path, ns=file_times_ns)
    assert (run_and_collect_summary(), count_written_rows(archive_path)) == (
        [(10, 0)],
        rows_written,
    )

    os.utime(csv_path, ns=(file_times_ns[0], file_times_ns[1] + 10**9))
    assert run_and_collect_summary() == [(25, 15)]
    assert ObservationArchive(spark, str(archive_path)).consumed_files().count() == 3
    assert (
        set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*upload*"))
        == initial_scratch_dirs
    )


def test_unspecified_limits_use_defaults(spark):
    df = create_observations_df(
        spark, (1, "1", "7:00", {"temp": -45.0, "snowpack": -6999.0})
    )
    limit_overrides = {"temp": Limit(low=-50)}
    assert collect_sorted(
        mask_implausible_readings(df, limit_overrides), "temp", "snowpack"
    ) == [(-45, None)]
    non_missing_df = count_cleaning_losses(df, limit_overrides).filter("missing = 0")
    assert collect_sorted(non_missing_df, "reading", "kept") == [
        ("snowpack", 0),
        ("temp", 1),
    ]


def test_column_missing_from_all_inputs_raises(spark, upload, tmp_path):
    uploads = upload({"full.csv": build_csv_header(*OBSERVATION_COLUMNS[:-1])})
    with pytest.raises(MissingColumnsError, match=r"X\.Road\.Status\."):
        uploads.scan()
    with pytest.raises(MissingColumnsError):
        archive_uploads(
            uploads,
            str(tmp_path / "archive"),
            history=create_observations_df(spark).drop("road_status"),
        )
    assert not ObservationArchive(spark, str(tmp_path / "archive")).exists


def test_interrupted_merge_leaves_archive_readable_and_completes_on_rerun(
    spark, upload, tmp_path
):
    header = build_csv_header(*OBSERVATION_KEY, "temp")
    upload({"a.csv": f"{header}\n1,1/5/2025,7:00,2\n,,,3\n"})
    uploads = upload({"B.csv": f"{header}\n,,,4\n1,01/05/2025,7:00,5\n"})
    archive_path = str(tmp_path / "archive")
    archive = ObservationArchive(spark, archive_path)
    archive.import_history(
        create_observations_df(
            spark,
            (9, "1", "7:00", {"temp": 1.0}),
            (4, "1", "7:00", {"temp": float("nan")}),
        )
    )

    with fail_before_publish("observations"), pytest.raises(InterruptedError):
        archive_uploads(uploads, archive_path)
    assert collect_sorted(archive.read(), "temp", "source_file") == [(None, None)]
    assert archive.consumed_files().isEmpty()

    for _ in range(2):
        archive_uploads(uploads, archive_path)
        assert collect_sorted(archive.read(), "temp", "source_file") == [
            (None, None),
            (4, "B.csv"),
            (5, "B.csv"),
        ]
    assert collect_sorted(archive.consumed_files(), "file_path") == collect_sorted(
        uploads.files()
    )


def test_summary_follows_input_order_and_cleaning_does_not_modify_archive(
    spark, upload, tmp_path
):
    header = build_csv_header(
        *OBSERVATION_KEY, "temp", "temp_min", "snowpack", "hourly_precip", "wind_dir"
    )
    lines = [
        "1,1/5/2025,8:00,0,0,90,2,",
        "1,1/5/2025,10:00,-41,-35,115,3,180",
        "2,1/5/2025,10:00,7,7,7,-1,",
        "3,1/5/2025,11:00",
    ]
    station_meta_df = create_df(
        spark,
        "station_meta",
        [("1", "Pass", None, None, True, None), ("2", "Pass", *[None] * 4)],
    )
    report = run_observations(
        upload({"a.csv": "\n".join([header, *lines])}),
        str(tmp_path / "archive"),
        station_meta_df,
        limits={**DEFAULT_LIMITS, "temp_min": Limit(low=-40)},
        history=create_observations_df(spark, (1, "1", "9:00", {"snowpack": 100.0})),
    )
    assert collect_sorted(report.summary) == [
        ("Pass", None, None, -35, 3, None, None, 115, 15, None, None, None)
    ]
    assert collect_sorted(report.wind_points, "theta") == [
        (None,),
        (None,),
        (pytest.approx(3.14159265),),
    ]
    assert (-41,) in collect_sorted(
        ObservationArchive(spark, str(tmp_path / "archive")).read(), "temp"
    )


def test_plausible_range_bounds_are_inclusive(spark):
    rows = [
        (-30.0, 150.0, 400.0, 0.0),
        (-30.1, 150.1, -1.0, -0.1),
        (float("inf"), float("nan"), None, None),
    ]
    masked_df = mask_implausible_readings(
        create_df(
            spark,
            "temp double, wind_max double, wind_dir double, hourly_precip double",
            rows,
        )
    )
    assert masked_df.collect() == [
        (-30, 150, 400, 0),
        (None, None, None, 0),
        (None, None, None, None),
    ]


def test_late_upload_updates_daily_aggregate_idempotently(spark, tmp_path):
    daily_weather = DailyWeather(spark, str(tmp_path))
    daily_weather.load(
        create_observations_df(
            spark,
            (5, "1", "7:00", {"hourly_precip": 1.0}),
            (6, "2", "7:00", {"hourly_precip": 9.0}),
        )
    )
    late_df = create_observations_df(
        spark,
        (1, "1", "07:00", {"hourly_precip": 2.0}),
        (7, "1", "8:00", {"hourly_precip": 4.0}),
    )
    for _ in range(2):
        daily_weather.load(late_df)
        assert collect_sorted(
            daily_weather.read(), "station_number", "readings", "precip"
        ) == [("1", 2, 6.0), ("2", 1, 9.0)]
