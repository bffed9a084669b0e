"""End-to-end tests that run the CLI commands in the order an operator would."""

import pandas as pd
import pytest

from isopleth.cli import main
from isopleth.schema import DAILY_SCHEMA
from isopleth.sources.tables import read_table
from tests.awkward import make_seasonal_days
from tests.support import day, write_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        main([*map(str, args), "--out", str(output_path)])
        return pd.read_parquet(output_path)

    return run_command


def test_import_train_and_forecast_workflow(run, tmp_path):
    csv_path = tmp_path / "daily.csv"
    data_dir = tmp_path / "data"
    models_dir = tmp_path / "models"
    pd.DataFrame(make_seasonal_days(1, 300, 27), columns=DAILY_SCHEMA.names).assign(
        address="Hill"
    ).to_csv(csv_path, index=False)
    for _ in range(2):
        assert run(
            "import-csv", "--data", data_dir, "--station-id", 8, "--daily", csv_path
        ).address.tolist() == ["Hill"]
    assert run("run", "history_range", "--data", data_dir).n_rows.tolist() == [300]

    assert not run("status", "--models", models_dir).is_loaded.any()
    assert set(run("forecast", "--data", data_dir, "--models", models_dir).source) == {
        "seasonal"
    }
    assert (
        len(run("train", "--data", csv_path, "--models", models_dir, "--trials", 0))
        == 12
    )
    forecasts = run(
        "forecast", "--data", data_dir, "--models", models_dir, "--explain"
    ).sort_values("horizon")
    assert forecasts.target_date.tolist() == [*map(day, range(300, 305))]
    assert set(forecasts.source) == {"model"}
    assert forecasts.analogues.map(len).tolist() == [2] * 5


def test_archive_update_workflow(spark, run, tmp_path):
    rows = make_seasonal_days(1, 40, 27)
    data_dir = write_tables(
        tmp_path / "data", stations=[{}], obs_daily=rows[:10], daily_updates=rows[5:]
    )
    partition_dir = tmp_path / "landing" / "grain=days" / "station_id=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "fetch.csv").write_text(f"datetime,temp\n{day(10)},20\n")

    assert run(
        "append", "--data", data_dir, "--landing", tmp_path / "landing"
    ).rows_after.tolist() == [11]
    assert run(
        "refresh", "--data", data_dir, "--as-of", day(19)
    ).days_added.tolist() == [9]
    assert run(
        "retrain", "--data", data_dir, "--as-of", day(40), "--trials", 0
    ).status.tolist() == ["skipped"]
    assert (
        len(run("stream", "days", "--data", data_dir, "--folder", tmp_path / "stream"))
        == 40
    )
    assert run("merge", "--data", data_dir).origin.value_counts().to_dict() == {
        "update": 35,
        "archive": 5,
    }
    assert read_table(spark, data_dir, "obs_daily").count() == 40


def test_extract_returns_selected_measures(run, learnable_dir, tmp_path):
    options = ("--as-of", day(9), "--days-back", 1, "--measures", "dew")
    extract = run(
        "extract", "--data", learnable_dir, "--csv", tmp_path / "csv", *options
    )
    assert (len(extract), extract.columns[-1]) == (4 * 2 * 4, "dew")
