"""Publish the warehouse's SQL views and describe its tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from barloom.functions.windows import build_indicator_query
from barloom.operators.clean_quotes import classify_quotes
from barloom.operators.contracts import BAR_CONTRACT, QUOTE_CONTRACT, Contract
from barloom.operators.features import (
    GOLD_INDICATORS,
    GOLD_INPUTS,
    USABLE_BAR,
    is_last_bar,
)
from barloom.operators.selection import Tickers, keep_tickers, ticker_table
from barloom.schemas import BAR_COLUMNS, TEXT, build_schema
from barloom.sources.commits import CommitLog
from barloom.sources.tables import register_external_table
from barloom.sources.warehouse import Warehouse


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the silver and gold views.

    As SQL views, they always reflect the contents of bronze at query time. The SQL is generated
    from the same expressions as the DataFrame functions, so the two stay in sync.
    """
    silver_query = f"SELECT {', '.join(BAR_COLUMNS)} FROM {warehouse.bar_table.view} WHERE {USABLE_BAR}"
    gold_query = build_indicator_query(
        warehouse.silver_view, GOLD_INPUTS, GOLD_INDICATORS
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.silver_view} AS {silver_query}"
    )
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {warehouse.gold_view} AS {gold_query}")
    if warehouse.stored_features.exists():
        publish_stored_features(warehouse)
    _register_clean_quotes_table(warehouse)


def publish_stored_features(warehouse: Warehouse) -> None:
    """Point the stored features view at the current files. Called on every refresh."""
    query = warehouse.stored_features.as_query()
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.stored_features_view} AS {query}"
    )


def publish_clean_quotes(warehouse: Warehouse) -> DataFrame:
    """Classify the full quote log, publish the clean quotes as a table, and return all results.

    Each call writes a new directory partitioned by verdict. The ``verdict=spike`` and
    ``verdict=unusable`` partitions act as the quarantine for the published ``verdict=clean``.
    """
    spark = warehouse.spark
    classified = classify_quotes(warehouse.quotes())
    commit_log = CommitLog(spark, f"{warehouse.root}/silver/quotes")
    version = commit_log.begin()
    path = f"{commit_log.folder(version)}/rows"
    classified.write.parquet(path, partitionBy="verdict")
    commit_log.seal(
        version, {"columns": classified.drop("verdict").schema.toNullable().toDDL()}
    )
    _register_clean_quotes_table(warehouse)
    return spark.read.schema(classified.schema).parquet(path)


def _register_clean_quotes_table(warehouse: Warehouse) -> None:
    commit_log = CommitLog(warehouse.spark, f"{warehouse.root}/silver/quotes")
    if commit := commit_log.latest():
        path = f"{commit_log.folder(commit['number'])}/rows/verdict=clean"
        name = warehouse.clean_quotes_table
        register_external_table(
            warehouse.spark, name, commit["columns"], path, commit_log.path
        )


def describe_bronze(warehouse: Warehouse) -> DataFrame:
    """Return one row per bronze table column, with its data type, row count and null count."""
    quotes = _describe_table("bronze.quotes", warehouse.quotes(), QUOTE_CONTRACT)
    return quotes.unionByName(
        _describe_table("bronze.ohlcv", warehouse.bars(), BAR_CONTRACT)
    )


def _describe_table(table_name: str, df: DataFrame, contract: Contract) -> DataFrame:
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(data_type).alias("data_type"),
            lit(column in contract.fields).alias("required"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def layer_counts(warehouse: Warehouse) -> DataFrame:
    """Count rows per ticker in the quote log, bars table and gold view, with a close checksum."""
    row_count = count("*")
    layers = [
        warehouse.quotes().groupBy("ticker").agg(row_count.alias("quote_rows")),
        warehouse.bars()
        .groupBy("ticker")
        .agg(row_count.alias("bar_rows"), F.sum("close").alias("close_sum")),
        warehouse.spark.table(warehouse.gold_view)
        .groupBy("ticker")
        .agg(row_count.alias("gold_rows")),
    ]
    count_columns = ["quote_rows", "bar_rows", "gold_rows"]
    joined = reduce(lambda left, right: left.join(right, "ticker", "full"), layers)
    return joined.fillna(0, count_columns).select("ticker", *count_columns, "close_sum")


def ticker_states(warehouse: Warehouse, tickers: Tickers) -> DataFrame:
    """Return the stored and rejected row counts and the latest gold row for each given ticker."""
    rejected = warehouse.quarantined("quotes", build_schema(ticker=TEXT))
    layers = {
        "quote_rows": warehouse.quotes(),
        "bar_rows": warehouse.bars(),
        "rejected_quotes": rejected,
    }
    states = ticker_table(warehouse.spark, tickers)
    for name, df in layers.items():
        states = states.join(
            df.groupBy("ticker").agg(count("*").alias(name)), "ticker", "left"
        )
    gold = keep_tickers(warehouse.spark.table(warehouse.gold_view), tickers)
    latest = gold.withColumn("is_last", is_last_bar()).filter("is_last")
    latest = latest.select("ticker", col("dt").alias("last_dt"), "rsi_14", "vol_20d")
    return states.fillna(0, list(layers)).join(latest, "ticker", "left")
