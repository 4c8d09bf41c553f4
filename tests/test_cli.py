"""End-to-end CLI tests, from warehouse initialisation to request scoring."""

import json

import pytest

from forecourt import cli
from forecourt.sources.inputs import Inputs
from tests.support import assert_same_rows, make_listing, table_rows, write_table


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"forecourt {command}" in capsys.readouterr().out


def test_pipeline_runs_from_ingestion_to_scoring(small_dir, warehouse, capsys):
    def run(*args):
        cli.main([*args, "--warehouse", warehouse.root])
        return capsys.readouterr().out

    assert run("init") == "created: new_car, used_car, coe_price\n"
    assert run("load-landed", "--data", small_dir) == run(
        "load-landed", "--data", small_dir
    )
    run("build-cleaned", "--data", small_dir, "--as-of-year", "2030")
    assert warehouse.versions("cleaned").read().where("car_age < 5").isEmpty()
    run("build-features")
    run("train", "--trees", "1")
    assert "rmse" in run("evaluate")
    assert "scored_requests" in run("score", "--data", small_dir)


def test_stream_ingests_from_landing_directory(tmp_path, warehouse):
    write_table(
        tmp_path / "used_car.parquet" / "0.parquet", "used_car", [make_listing(1)] * 2
    )
    cli.main(
        [
            "stream",
            "first-sightings",
            "--data",
            str(tmp_path),
            "--warehouse",
            warehouse.root,
        ]
    )
    assert warehouse.table("first_sightings").read().count() == 1


def test_command_reports_missing_prerequisite(warehouse):
    with pytest.raises(SystemExit, match="train needs an earlier step first"):
        cli.main(["train", "--warehouse", warehouse.root])


@pytest.fixture
def gather(tmp_path):
    """Provide a helper that writes raw files, runs ``gather`` twice and returns the data path."""

    def write_and_gather(table, files):
        raw_dir = tmp_path / "loose" / "week 1"
        raw_dir.mkdir(parents=True)
        for name, text in {**files, "notes.txt": "not data"}.items():
            (raw_dir / name).write_bytes((text or "").encode())
        for _ in range(2):
            cli.main(["gather", table, str(raw_dir.parent), "--data", str(tmp_path)])
        return str(tmp_path)

    return write_and_gather


@pytest.mark.parametrize("table", ["listing_pages", "price_requests"])
def test_gather_preserves_json_lines_values(spark, small_dir, gather, table):
    lines = "\n".join(
        json.dumps(row, default=str) for row in table_rows(small_dir, table)
    )
    output_dir = gather(table, {"log.jsonl": lines})
    dfs = (Inputs(spark, folder).read(table) for folder in (output_dir, small_dir))
    assert_same_rows(*(df.drop("page_id").distinct() for df in dfs))
