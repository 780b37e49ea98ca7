"""End-to-end CLI tests: initialize, load, stream from and query a warehouse."""

import os

import pytest

from barloom.cli import main
from barloom.operators.quote_rollups import board
from barloom.operators.screens import signals
from barloom.queries import runs_sql
from barloom.sources.warehouse import Warehouse
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows, run_sql


def test_warehouse_lifecycle(spark, awkward, tmp_path):
    output_paths = (f"{tmp_path}/result-{i}" for i in range(100))
    warehouse_args = ["--warehouse", f"{tmp_path}/store", "--prefix", "cli_"]

    def run_cli(*args):
        output_path = next(output_paths)
        main([*args, *warehouse_args, "--output", output_path])
        return spark.read.parquet(output_path)

    for _ in range(2):
        catalog_df = run_cli("init", "--snapshot", awkward.folder, "--buckets", "2")
        assert_same_rows(catalog_df, run_sql(runs_sql.LAYER_CATALOG, awkward.folder))
    main(["refresh", *warehouse_args])

    history_args = ["--history", awkward.path("bar_history")]
    sample_df = run_cli(
        *("run", "--watchlists", awkward.path("watchlists"), *history_args),
        *("--quotes", awkward.path("quote_payloads"), "--quotes-format", "parquet"),
        *("--start", "2024-01-01", "--end", "2024-12-31"),
    )
    assert_same_rows(sample_df, run_sql(runs_sql.MARKET_RUN, awkward.folder))
    with pytest.raises(SystemExit, match="not from this snapshot"):
        main(["init", "--snapshot", awkward.folder, *warehouse_args])
    assert_same_rows(
        run_cli("follow", "board"), board(spark.table("cli_bronze.quotes"))
    )
    assert_same_rows(
        run_cli("follow", "signals"), signals(spark.table("cli_gold.features"))
    )

    assert not run_cli("merge", "rebuild", *history_args).isEmpty()
    main(["compact", *warehouse_args])
    gold_df = run_cli("sql", "SELECT * FROM cli_gold.features")
    assert_same_rows(
        Warehouse(spark, f"{tmp_path}/store").stored_features.read(), gold_df
    )
    assert_same_rows(run_cli("follow", "signals"), signals(gold_df))


def test_named_query_prints_results(awkward, capsys):
    main(["query", "latest_sample", "--snapshot", awkward.folder])
    assert "rsi_14" in capsys.readouterr().out


def test_load_files_ingests_oldest_file_first(spark, awkward, tmp_path):
    for age, (name, close) in enumerate(
        [("new/A.B.csv", 1), ("old/A.B.csv", 2), ("^X +%.CSV", 3)]
    ):
        csv_path = tmp_path / "saved" / name
        csv_path.parent.mkdir(parents=True, exist_ok=True)
        csv_path.write_text(
            f"Date,Open,High,Low,Close,Volume\n2024-01-02,1,1,1,{close},1\n"
        )
        os.utime(csv_path, (1e9 - age, 1e9 - age))
    warehouse_args = ["--warehouse", f"{tmp_path}/store", "--prefix", "saved_"]
    main(["load-files", f"{tmp_path}/saved", *warehouse_args])
    bronze_df = spark.table("saved_bronze.ohlcv")
    assert collect_sorted_tuples(bronze_df, "ticker", "close") == [
        ("A.B", 2),
        ("^X +%", 3),
    ]
    with pytest.raises(SystemExit, match="--table"):
        main(["load-files", awkward.path("history_files"), *warehouse_args])
