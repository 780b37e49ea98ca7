"""Incrementally refresh stored features and signals so that they match a full recompute.

Each write is tagged with its source version of the bar table, which tracks all later changes.
A refresh therefore also catches up on changes from any job that stopped before its own refresh.
"""

from pyspark.sql import SparkSession

from barloom.concurrency import run_concurrently
from barloom.functions.periods import PERIOD_DAYS, collect_periods
from barloom.functions.windows import lookback
from barloom.operators.features import GOLD_INDICATORS, gold_features, silver_bars
from barloom.operators.revisions import restated_features
from barloom.operators.screens import SIGNALS_SCHEMA, signals
from barloom.plans.catalog import publish_stored_features
from barloom.plans.history import History, sync_lifespans, lifespan_table
from barloom.schemas import BAR_KEY
from barloom.sources.bar_table import BarChanges
from barloom.sources.keyed_table import KeyedTable, Tag
from barloom.sources.scratch import cached
from barloom.sources.warehouse import Warehouse

_SCREEN_INDICATORS = {name: GOLD_INDICATORS[name] for name in ("rsi_14", "vol_zscore")}


def store_features(warehouse: Warehouse) -> None:
    """Compute features for all stored bars and overwrite the feature table."""
    table = warehouse.stored_features
    bars = warehouse.bar_table
    version = bars.version()
    features = gold_features(silver_bars(bars.read()))
    run_concurrently(
        warehouse.spark,
        lambda: table.replace_all(features, version),
        lambda: sync_lifespans(lifespan_table(table), bars),
    )
    _republish_stored_features(warehouse)


def refresh_features(warehouse: Warehouse) -> None:
    """Recompute only the feature rows whose windows cover an inserted, updated or deleted bar."""
    table = warehouse.stored_features
    bars = warehouse.bar_table
    version = bars.version()
    synced_version = table.last_tag()
    changes = None if synced_version is None else bars.changes_since(synced_version)
    if changes is None:
        store_features(warehouse)
        return
    if changes.periods:
        history = History.of(bars, lifespan_table(table))
        silver = history.around(changes, lookback(GOLD_INDICATORS) + 1)
        deleted_keys = (
            changes.keys.join(silver, BAR_KEY, "left_anti") if changes.revised else None
        )
        table.upsert(restated_features(silver, changes.keys), version, deleted_keys)
    _republish_stored_features(warehouse)


def signal_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table of screen signals at ``path``."""
    return KeyedTable(spark, path, SIGNALS_SCHEMA, [*BAR_KEY, "signal"], PERIOD_DAYS)


def refresh_signals(warehouse: Warehouse, table: KeyedTable) -> None:
    """Sync a `signal_table` with the warehouse's bars, including corrections."""
    bars = warehouse.bar_table
    version = bars.version()
    synced_version = table.last_tag()
    changes = None if synced_version is None else bars.changes_since(synced_version)
    if changes is None:
        table.replace_all(signals(gold_features(silver_bars(bars.read()))), version)
    elif changes.periods:
        restate_signals(
            table, History.of(bars, lifespan_table(table)), changes, version
        )


def restate_signals(
    table: KeyedTable, history: History, changes: BarChanges, tag: Tag
) -> None:
    """Insert, update and delete the signals affected by the changed bars."""
    silver = history.around(changes, lookback(_SCREEN_INDICATORS) + 1)
    with cached(
        restated_features(silver, changes.keys, _SCREEN_INDICATORS)
    ) as restated:
        affected_keys = restated.select(*BAR_KEY)
        affected_keys = (
            affected_keys.union(changes.keys) if changes.revised else affected_keys
        )
        existing = table.read({*changes.periods, *collect_periods(restated)})
        table.replace(
            existing.join(affected_keys, BAR_KEY, "left_semi"), signals(restated), tag
        )


def _republish_stored_features(warehouse: Warehouse) -> None:
    if warehouse.spark.catalog.tableExists(warehouse.gold_view):
        publish_stored_features(warehouse)
