"""End-to-end test of the CLI commands in the order an operator would run them."""

from __future__ import annotations

from pathlib import Path

from cardsift.cli import main
from cardsift.sources import landing_folder
from tests.building import (
    make_csv_content,
    make_csv_line,
    append_stream_file,
    write_landing_file,
    make_upload,
    values,
)


def test_cli_ingests_validates_and_resumes_bronze_only_load(
    warehouse, tmp_path, capsys, monkeypatch
):
    def run_cli(*args, code=0):
        assert main([*args, "--warehouse", warehouse.root]) == code
        return capsys.readouterr().out

    content = make_csv_content(make_csv_line(1, 812.5), "2,3")
    landing_args = ["--landing", f"{tmp_path}/landing"]
    write_landing_file(tmp_path / "landing", "a.csv", content)
    append_stream_file(
        tmp_path,
        "landing_files",
        [make_upload(0, "landing/a.csv", content) | {"etag": None}],
    )
    assert "OK" in run_cli("fingerprint", *landing_args)
    with monkeypatch.context() as patch:
        patch.setattr(landing_folder, "walk", None)
        inventory_args = ["--inventory", f"{tmp_path}/landing_files.parquet"]
        assert "OK" in run_cli("fingerprint", *landing_args, *inventory_args)
    assert "TOO_FEW_CELLS" in run_cli("quarantine", *landing_args)
    feed_args = [
        "--notices",
        f"{tmp_path}/landing_files.parquet",
        "--poll-seconds",
        "0",
    ]
    run_cli("watch", *landing_args, *feed_args, "--bronze-only")
    assert "STRANDED" in run_cli("validate-landing", *landing_args, code=1)
    assert "SUCCESS" in run_cli("run", *landing_args)
    assert "UNMOVED" in run_cli("validate-landing", *landing_args)
    [batch_id] = values(warehouse.bronze.committed(), "batch_id")
    assert "812.50" in run_cli("show-batch", "--batch", batch_id, "a.csv")
    run_cli("refresh-gold", "--restate", "2026-08-01")
    assert values(warehouse.gold.daily_summary.read(), "transaction_count") == [1]
