"""Round trips and malformed input for the file and upload readers."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from viewlens.session import run_dir
from viewlens.sources import files
from viewlens.sources.tables import EVENT_DOCUMENTS_SCHEMA, SCAN_BYTES, SCAN_SETTING, TUNE_EVENTS_SCHEMA, read_table

EVENT = {
    "mac": "m1", "eventdate": "2024-01-01", "eventtime": "10:00:00", "chname": "News",
    "program_id": "P00001", "geo_location": "1,2", "code": "TUNE", "sat": "ORB-1",
    "ts": "1704103200", "indextime": "000000000001",
}


def _uploads(spark, bodies):
    rows = [(i, f"uploads/2024-01-01/collector-01/events_{i}.json", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, EVENT_DOCUMENTS_SCHEMA)


def test_tsv_round_trip_keeps_nulls_blanks_and_spaces(spark):
    # Made-up rows with the text shapes that usually break text files.
    rows = [
        ("m1", None, "", " lead", "trail ", "two  spaces", "tab\there", "line\nbreak", 'quote"d', "Ünïcødé", "f"),
        (None, "", None, "", "\\", ",", "'", "#", " ", "  ", "f"),
        ("\\N", "\\\\N", "N", "a\\N", "\\n", "\\N\n", "\\N ", None, "NULL", "null", "f"),
    ]
    df = spark.createDataFrame(rows, TUNE_EVENTS_SCHEMA)
    path = run_dir(spark, "tsv-test")
    files.write_tsv(df, path)
    files.write_tsv(df, path)  # overwrite, not append
    back = files.read_tsv(spark, path, TUNE_EVENTS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_missing_metric_folder_reads_empty(spark):
    schema = "channel string, date date, total_viewership_hours double"
    from pyspark.sql.types import _parse_datatype_string

    df = files.read_tsv(spark, run_dir(spark, "absent") + "/nothing-here", _parse_datatype_string(schema))
    assert df.count() == 0 and df.columns == ["channel", "date", "total_viewership_hours"]


def test_daily_drop_names():
    import datetime as dt

    names = files.daily_drop_names(dt.date(2024, 1, 30), dt.date(2024, 2, 2))
    assert names == ["events_20240130.json", "events_20240131.json", "events_20240201.json", "events_20240202.json"]


def test_each_date_gets_few_grid_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 16).select((F.col("id") % 7).cast("string").alias("MAC_ID"), F.timestamp_seconds(F.col("id") % 4 * 86400).alias("datetime"))
    files.write_grid_parquet(rows, str(tmp_path / "grid"))
    dates = list((tmp_path / "grid").glob("date=*"))
    assert len(dates) == 4 and all(len(list(d.glob("*.parquet"))) == 1 for d in dates)
    assert spark.read.parquet(str(tmp_path / "grid")).count() == 4000


def test_scans_are_cut_to_fit_a_tasks_memory(spark, data_dir):
    usual, own = spark.newSession(), spark.newSession()
    own.conf.set(SCAN_SETTING, "64m")
    for session, expected in ((usual, str(SCAN_BYTES)), (own, "64m")):
        assert read_table(session, f"{data_dir}/sf0.001", "tune_events").columns
        assert session.conf.get(SCAN_SETTING).removesuffix("b") == expected


def test_tsv_files_are_compressed_and_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(files.TSV_WRITE_OPTIONS, "maxRecordsPerFile", "10")
    files.write_tsv(spark.range(0, 25, 1, 1), str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.csv.gz"))) == 3
    assert files.read_tsv(spark, str(tmp_path / "rows")).count() == 25
