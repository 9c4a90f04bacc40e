"""Test result files, output directories and text file inputs."""

import os
import random
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest

from closecast.execution import get_checkpoint_dir
from closecast.plans import ingest, monitoring, preparation
from closecast.sources import folders
from closecast.sources.files import read_csv, save_csv
from tests.odd_tables import EDGE_CASE_SYMBOLS
from tests.support import add_rows, to_arrow_table, make_bar, index_by_key


def test_csv_round_trip_is_lossless(spark, out_dir):
    rng = random.Random(0)
    special_strings = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in product('a \t\r\n",\\#\0\ufeff', repeat=n)
    ]
    rows = [
        {
            "name": name,
            "price": rng.choice(
                [None, 5e-324, rng.random() * 10.0 ** rng.randint(-300, 300)]
            ),
            "volume": rng.choice([None, -(2**63), 2**63 - 1]),
            "day": rng.choice([date.min, date(1582, 10, 10), date.max]),
            "moment": rng.choice(
                [datetime.min, datetime(2024, 3, 10, 2, 30), datetime.max]
            ),
        }
        for name in EDGE_CASE_SYMBOLS + special_strings
    ]
    schema = "name string, price double, volume bigint, day date, moment timestamp_ntz"
    df = spark.createDataFrame(to_arrow_table(rows, schema), schema)
    assert index_by_key(save_csv(df, out_dir), "name") == index_by_key(rows, "name")


def test_read_csv_rejects_mismatched_header(spark, out_dir):
    save_csv(spark.range(1).toDF("one"), out_dir)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, out_dir, "other bigint").collect()


def test_missing_features_raise_descriptive_error(spark, in_dir, out_dir):
    with pytest.raises(FileNotFoundError, match="run the job that writes them"):
        preparation.store_windows(spark, in_dir, out_dir)


def test_collect_bars_overwrites_previous_output(spark, in_dir, out_dir):
    add_rows(
        in_dir,
        "daily_bars",
        [make_bar("A", date(2024, 1, day), 1.0) for day in (2, 3, 4)],
    )
    assert ingest.collect_bars(spark, in_dir, out_dir).count() == 3
    rerun_df = ingest.collect_bars(
        spark, in_dir, out_dir, start=date(2024, 1, 3), run_date=date(2024, 1, 4)
    )
    assert [row.trade_date for row in rerun_df.collect()] == [date(2024, 1, 3)]


def test_imports_vendor_files_from_directory(spark, tmp_path, out_dir):
    (tmp_path / "BRK.B_raw.csv").write_text("Date,Close,Volume\n2024-01-02,1.5,7\n")
    (tmp_path / "^INDEX.csv").write_text("Date,Close\n2024-01-02,3\n")
    (tmp_path / "batch.csv").write_text("Price,Close\nTicker,A\nDate,\n2024-01-02,2\n")
    (tmp_path / "notes.txt").write_text("Date,Close\n2024-01-02,9\n")
    bars = index_by_key(
        ingest.import_vendor_files(spark, "unused", out_dir, files_dir=str(tmp_path)),
        "symbol",
    )
    assert {symbol: row["close_price"] for symbol, row in bars.items()} == {
        "BRK.B": 1.5,
        "A": 2.0,
        "^INDEX": 3.0,
    }


def test_probe_report_reads_raw_log_files(spark, tmp_path):
    for service, status in (("front", "up"), ("café + 1", "down")):
        (tmp_path / service).mkdir()
        (tmp_path / service / "log.csv").write_text(
            f"timestamp,x\r\n2024-01-02T03:04:05,{status},1,error,0,2,3,4\r\n"
        )
    report = index_by_key(
        monitoring.probe_report(spark, "unused", log_path=str(tmp_path)), "service"
    )
    assert {service: row["uptime_pct"] for service, row in report.items()} == {
        "front": 100,
        "café + 1": 0,
    }


def test_probe_report_is_empty_when_log_is_missing(spark, in_dir):
    assert monitoring.probe_report(spark, in_dir).collect() == []


def make_mock_session(master: str, conf: dict):
    """Return a mock SparkSession and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_each_run_gets_unique_output_dir_under_checkpoint_dir():
    session, checkpoint_dirs = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared"}
    )
    first_dir, second_dir = (
        folders.resolve_output_folder(session, None, "job") for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.startswith("hdfs://shared/")
        and set(checkpoint_dirs) == {"hdfs://shared"}
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert os.path.isdir(get_checkpoint_dir(make_mock_session("local[2]", {})[0]))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session("yarn", {})[0])
