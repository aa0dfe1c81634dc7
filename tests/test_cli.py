"""Tests for the CLI and job scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from funnelwright import cli
from funnelwright.declarations import SIGNUPS, SPEND
from funnelwright.plans import catalog, marts
from funnelwright.plans.raw_layer import RawLayer
from funnelwright.session import run_concurrently
from funnelwright.sources.dataset import Dataset
from funnelwright.storage.scratch import ScratchDir
from funnelwright.storage.warehouse import Layer, Warehouse
from tests.made_up import make_arrow_table, raw


@pytest.fixture(autouse=True)
def _use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    assert cli.main(["list"]) == 0
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert "cac_by_channel" in job_names
    assert [name for name in job_names if f"`{name}`" not in readme] == []


def test_run_prints_or_writes_result(small_data, tmp_path, capsys):
    assert cli.main(["run", "channel_scorecard", "--data", small_data]) == 0
    assert "paid_search" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "run",
                "source_row_counts",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "counts").num_rows == 4


def test_job_accepts_only_its_own_parameters_as_options(
    small_data, tmp_path, target, capsys
):
    january_args = [
        "--period",
        "2025-01-01..2025-01-31",
        "--output",
        str(tmp_path / "january"),
    ]
    assert cli.main(["run", "trailing_cac", "--data", small_data, *january_args]) == 0
    assert pq.read_table(tmp_path / "january").num_rows == 5 * 4
    with pytest.raises(SystemExit):
        cli.main(["run", "trailing_cac", "--data", small_data, "--target", target])
    assert "unrecognized arguments: --target" in capsys.readouterr().err


def test_exit_code_reflects_source_test_results(awkward_data, empty_data):
    assert cli.main(["test", "--data", empty_data]) == 0
    assert cli.main(["test", "--data", awkward_data]) == 1


def test_streaming_job_processes_available_landing_files(spark, tmp_path, target):
    (tmp_path / SPEND.name).mkdir()
    spend_row = {"channel": "social", "spend_date": "2024-01-01", "spend_usd": "5"}
    pq.write_table(
        make_arrow_table(SPEND, [spend_row]), tmp_path / SPEND.name / "load.parquet"
    )
    assert (
        cli.main(["follow", "live_cac", "--landing", str(tmp_path), "--target", target])
        == 0
    )
    live_cac_df = Warehouse(spark, target).read(Layer.MARTS, "live_cac")
    assert live_cac_df.select("total_spend_usd", "therapists_acquired").collect() == [
        (5, 0)
    ]


def test_warehouse_tables_are_queryable_by_name_after_catalog_loss(
    spark, small_data, target, tmp_path, capsys
):
    assert (
        cli.main(["run", "load_source_files", "--data", small_data, "--target", target])
        == 0
    )
    models = marts.build_all_models(spark, f"{target}/raw", target).collect()
    for layer in (Layer.STAGING, Layer.MARTS):
        for view in spark.catalog.listTables(f"main_{layer}"):
            spark.sql(f"DROP VIEW main_{layer}.{view.name}")
    moved_dir = Path(target).rename(tmp_path / "moved")
    files_before = sorted(moved_dir.rglob("*"))

    assert (
        cli.main(
            [
                "sql",
                "SELECT DISTINCT channel FROM main_marts.mart_cac_by_channel",
                "--target",
                str(moved_dir),
            ]
        )
        == 0
    )
    assert "paid_search" in capsys.readouterr().out.rpartition("|channel")[2]
    assert [spark.table(f"main_{row.layer}.{row.model}").count() for row in models] == [
        row.row_count for row in models
    ]
    assert sorted(moved_dir.rglob("*")) == files_before


def test_warehouse_report_includes_rows_loaded_after_build(spark, tables, target):
    signups = {SIGNUPS: raw(spark, SIGNUPS, [{"referral_source": "social"}])}
    raw_layer = RawLayer(Warehouse(spark, target))
    raw_layer.add_rows(Dataset(spark, tables()).raw_sources() | signups)
    marts.build_all_models(spark, f"{target}/raw", target)
    raw_layer.add_rows(signups | {SPEND: raw(spark, SPEND, [{"spend_usd": "5"}])})
    assert spark.table("main_staging.stg_signups").count() == 2
    assert set(catalog.warehouse_report(spark, target).collect()) == {
        ("social", 1, 2, 0, 0, 0, 0, 0, 0),
        (None, 0, 0, 0, 5, 0, 0, 0, 0),
    }


def test_scratch_dir_uses_shared_storage_and_cleans_up_only_its_own_files(spark):
    other_df = ScratchDir(spark, "trial").materialize(spark.range(3))
    with ScratchDir(spark, "trial") as scratch:
        assert scratch.materialize(spark.range(2)).count() == 2
        assert Path(scratch.path).is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
    assert other_df.count() == 3


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchDir(fake_spark, "trial")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
