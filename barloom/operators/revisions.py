"""Analyze how late-arriving and corrected bars affect stored bars and published features."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    count,
    dense_rank,
    expr,
    get,
    inline_outer,
    lag,
    lit,
    pandas_udf,
    struct,
    when,
)

from barloom.functions.indicators import rolling_flag_count
from barloom.functions.series import collect_series
from barloom.functions.skew import salted_join
from barloom.functions.windows import (
    Indicator,
    compute_filtered_indicators,
    lookback,
    with_indicators,
)
from barloom.operators.bar_feed import deduplicate_keep_first, deduplicate_keep_last
from barloom.operators.features import (
    GOLD_INDICATORS,
    GOLD_INPUTS,
    USABLE_BAR,
    ticker_window,
)
from barloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES, GOLD_FEATURES


def _pack_bar_values(
    bars: DataFrame, struct_name: str, *extra_columns: str
) -> DataFrame:
    values = struct(*BAR_VALUES, expr(USABLE_BAR).alias("usable"))
    return bars.select(*BAR_KEY, values.alias(struct_name), *extra_columns)


def conflict_audit(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the stored bars that differ from the feed's latest valid delivery."""
    changed_columns = (
        when(col(f"feed.{c}") != col(f"stored.{c}"), c) for c in BAR_VALUES
    )
    return (
        _pack_bar_values(deduplicate_keep_last(landed), "feed", "deliveries")
        .join(_pack_bar_values(bronze, "stored"), BAR_KEY)
        .where("feed != stored")
        .select(
            *BAR_KEY,
            concat_ws(",", *changed_columns).alias("changed"),
            col("stored.close").alias("stored_close"),
            col("feed.close").alias("landed_close"),
            "deliveries",
            (col("feed.usable") & ~col("stored.usable")).alias("blocks_repair"),
        )
    )


def latest_changes(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the latest deliveries that are new or changed, with their upsert ``outcome``."""
    outcome = when(col("stored").isNull(), "inserted").otherwise("updated")
    return (
        _pack_bar_values(deduplicate_keep_last(landed), "feed")
        .join(_pack_bar_values(bronze, "stored"), BAR_KEY, "left")
        .where("feed IS DISTINCT FROM stored")
        .select(
            *BAR_KEY, *(f"feed.{name}" for name in BAR_VALUES), outcome.alias("outcome")
        )
    )


def complete_downloads(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each stored ticker's latest ``fetch_id`` that covers its full stored date range."""
    download_ranges = landed.groupBy("ticker", "fetch_id").agg(
        F.min("dt").alias("from_dt"), F.max("dt").alias("to_dt")
    )
    stored_ranges = bronze.groupBy("ticker").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )
    return (
        salted_join(download_ranges, stored_ranges, ["ticker"])
        .where("from_dt <= first_dt AND to_dt >= last_dt")
        .groupBy("ticker")
        .agg(F.max("fetch_id").alias("fetch_id"))
    )


def replacement_histories(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the bars from `complete_downloads`, so each ticker has a consistent price scale."""
    download_key = ["ticker", "fetch_id"]
    bars = deduplicate_keep_first(landed, [*download_key, "dt"])
    return bars.join(complete_downloads(landed, bronze), download_key).select(
        *BAR_COLUMNS
    )


def restated_features(
    silver: DataFrame,
    changed_keys: DataFrame,
    features: Mapping[str, Indicator] = GOLD_INDICATORS,
) -> DataFrame:
    """Recompute, from current silver, the feature rows whose widest window spans a changed key.

    A key may be absent from silver, because a deleted bar also affects later windows. The lookback
    is measured in rows, since no fixed number of days is guaranteed to cover it.
    """
    change_markers = changed_keys.select(*BAR_KEY, lit(1).alias("mark"))
    bars = (
        silver.select(*GOLD_INPUTS)
        .unionByName(change_markers, allowMissingColumns=True)
        .withColumn("marks", count("mark").over(ticker_window()))
        .where("mark IS NULL")
    )
    is_affected = col("marks") > lag("marks", lookback(features) + 1, 0).over(
        ticker_window()
    )
    return compute_filtered_indicators(bars, features, is_affected).drop(
        "mark", "marks"
    )


def backfill_impact(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare pre- and post-load values of published gold rows whose widest window gains a bar."""
    columns = [*GOLD_INPUTS, expr(USABLE_BAR).alias("usable")]
    stored = bronze.select(*columns, lit(False).alias("is_new"))
    incoming = deduplicate_keep_first(landed).select(
        *columns, lit(True).alias("is_new")
    )
    # A single shuffle by ticker is reused to detect new keys and compute both sets of windows.
    stored_first_window = Window.partitionBy("ticker").orderBy("dt", "is_new")
    full_window = stored_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_new_dt = F.min(when(col("is_new"), col("dt"))).over(full_window)
    last_stored_dt = F.max(when(~col("is_new"), col("dt"))).over(full_window)
    bars = (
        stored.unionByName(incoming)
        .withColumn(
            "repeats_key", lag("dt").over(stored_first_window).eqNullSafe(col("dt"))
        )
        .where("usable AND NOT repeats_key")
        .withColumn("backfilled", first_new_dt < last_stored_dt)
        .where("backfilled")
    )

    def prefix_indicators(prefix: str) -> dict[str, Indicator]:
        return {
            f"{prefix}_{name}": GOLD_INDICATORS[name] for name in ("ret_1d", "ma_200")
        }

    new_in_frame = rolling_flag_count("is_new", lookback(GOLD_INDICATORS) + 1)
    after_load = with_indicators(
        bars, {"new_in_frame": new_in_frame, **prefix_indicators("new")}
    )
    return (
        with_indicators(after_load.where("NOT is_new"), prefix_indicators("old"))
        .where("new_in_frame > 0")
        .select(
            *BAR_KEY,
            "new_in_frame",
            "old_ret_1d",
            "new_ret_1d",
            "old_ma_200",
            "new_ma_200",
        )
    )


def features_as_loaded(bronze: DataFrame) -> DataFrame:
    """Compute point-in-time gold rows as of each bar's load, ignoring later backfills.

    A bar's history changes only when a load adds a bar older than one already stored. These
    backfills split a ticker's loads into eras, within which all bars see the same history. Features
    are therefore computed once per era rather than per bar or load. Bars with a null ``loaded_at``
    are treated as always present.
    """
    lookback_rows = lookback(GOLD_INDICATORS)

    @pandas_udf("era array<int>, position array<int>, own array<boolean>")
    def build_era_histories(load_ranks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_era_histories(ranks, lookback_rows) for ranks in load_ranks]
        )

    load_order = dense_rank().over(Window.partitionBy("ticker").orderBy("loaded_at"))
    load_rank = when(col("loaded_at").isNull(), 0).otherwise(load_order)
    fields = ["close", "volume", "loaded_at"]
    era_bars = (
        collect_series(
            bronze.where(USABLE_BAR).withColumn("load", load_rank), "load", *fields
        )
        .withColumn("plan", build_era_histories("load"))
        .select("*", inline_outer(arrays_zip("plan.era", "plan.position", "plan.own")))
        .select(
            "ticker",
            "era",
            "own",
            *(get(c, "position").alias(c) for c in ["dt", *fields]),
        )
    )
    loaded_in_era = col("own") & col("loaded_at").isNotNull()
    features = compute_filtered_indicators(
        era_bars, GOLD_INDICATORS, loaded_in_era, ["ticker", "era"]
    )
    return features.select(*GOLD_FEATURES.names, "loaded_at")


def _era_histories(load_ranks: np.ndarray, lookback_rows: int) -> list[np.ndarray]:
    """Select one ticker's bars per era, plus the ``lookback_rows`` visible bars before each one.

    ``load_ranks`` holds each bar's rank in load order, or 0 if it has no load timestamp. Returns
    three parallel arrays: the era, the bar's position, and whether it was loaded in that era.
    """
    filled_ranks = np.where(load_ranks > 0, load_ranks, load_ranks.max())
    is_late = load_ranks > np.minimum.accumulate(filled_ranks[::-1])[::-1]
    eras = np.searchsorted(np.unique(load_ranks[is_late]), load_ranks, side="right")
    era_arrays = []
    for era in np.unique(eras):
        visible = np.flatnonzero(eras <= era)
        era_indices = np.searchsorted(visible, np.flatnonzero(eras == era))
        lengths = np.minimum(np.diff(era_indices, prepend=-1), lookback_rows + 1)
        positions = visible[
            np.repeat(era_indices + 1 - lengths.cumsum(), lengths)
            + np.arange(lengths.sum())
        ]
        era_arrays.append(
            (np.full(len(positions), era), positions, eras[positions] == era)
        )
    return list(map(np.concatenate, zip(*era_arrays)))
