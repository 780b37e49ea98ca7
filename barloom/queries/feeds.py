"""Individual ingestion steps from landing to bronze, for inspecting a delivery."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import bar_feed
from barloom.operators.contracts import Checked
from barloom.operators.quote_feed import check_quotes
from barloom.operators.selection import select_history
from barloom.plans.loads import write_checked
from barloom.queries.defaults import LOAD_END, LOAD_START
from barloom.queries.snapshot import Snapshot
from barloom.schemas import BAR_COLUMNS, BAR_VALUES
from barloom.sources.scratch import make_scratch_folder


def quotes_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed payloads and return the valid quotes, cast to bronze types."""
    return check_quotes(Snapshot(spark, data_dir).quote_payloads()).valid


def quotes_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed quote payloads and return the rejected rows with their reasons.

    The reasons list the failed fields: ``ticker``, the ``payload`` as a whole, its ``price`` or
    ``volume``, and ``ts`` if the received timestamp is missing.
    """
    return _validate_and_read_rejected(
        spark, check_quotes(Snapshot(spark, data_dir).quote_payloads())
    )


def bars_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw landed bars for the watchlist tickers within the load date range."""
    snapshot = Snapshot(spark, data_dir)
    return select_history(
        snapshot.bar_history(), snapshot.watchlists(), LOAD_START, LOAD_END
    )


def bars_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust landed bar prices for splits and dividends, without rounding."""
    adjusted_df = bar_feed.adjust_prices(Snapshot(spark, data_dir).bar_history())
    return adjusted_df.select("arrival_seq", "ticker", "bar_ts", *BAR_VALUES)


def bronze_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the landed bars to bronze types, leaving prices unadjusted."""
    typed_df = bar_feed.to_bronze_types(Snapshot(spark, data_dir).bar_history())
    return typed_df.select("arrival_seq", *BAR_COLUMNS)


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the landed bars and cast them to bronze types, with null for failed casts."""
    normalized_df = bar_feed.normalize_bars(Snapshot(spark, data_dir).bar_history())
    return normalized_df.select("arrival_seq", *BAR_COLUMNS)


def bars_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed bars and return the rejection reasons for each invalid one.

    The reasons list every field that is missing, is not finite or overflows its bronze type.
    """
    rejected_df = _validate_and_read_rejected(
        spark, bar_feed.check_bars(Snapshot(spark, data_dir).bar_history())
    )
    return rejected_df.select("arrival_seq", "ticker", "reasons")


def bars_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the valid bars by ticker and date, keeping the first to arrive."""
    valid_df = bar_feed.check_bars(Snapshot(spark, data_dir).bar_history()).valid
    return bar_feed.deduplicate_keep_first(valid_df).select(*BAR_COLUMNS)


def bars_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated landed bars whose keys are not yet in bronze."""
    return bar_feed.unseen_bars(
        bars_dedup_first(spark, data_dir), Snapshot(spark, data_dir).bars()
    )


def bars_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bars fetched for each watchlist ticker.

    Use this to check a download's price scale and start date before loading it.
    """
    return bar_feed.preview_bars(
        bar_feed.check_bars(bars_range_scan(spark, data_dir)).valid
    )


def _validate_and_read_rejected(spark: SparkSession, checked: Checked) -> DataFrame:
    scratch_dir = make_scratch_folder(spark, "vetted")
    write_checked(checked, f"{scratch_dir}/valid", f"{scratch_dir}/rejected")
    return spark.read.schema(checked.rejected.schema).parquet(f"{scratch_dir}/rejected")
