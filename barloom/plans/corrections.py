"""Maintenance jobs that update stored bars, which regular loads never modify.

Only periods that contain a changed bar are rewritten. The bars are committed first, together with
a record of the changed keys, so any refresh can complete a job interrupted after that commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, isnull, struct, when

from barloom.operators.contracts import Checked
from barloom.operators.corporate_actions import pending_rescales
from barloom.operators.revisions import latest_changes, replacement_histories
from barloom.operators.selection import filter_to_batch_tickers
from barloom.plans.loads import Load, begin_load
from barloom.plans.refresh import refresh_features
from barloom.schemas import BAR_COLUMNS, BAR_KEY, BAR_PRICES
from barloom.sources.scratch import cached, materialize
from barloom.sources.warehouse import Warehouse


def upsert_latest_bars(
    warehouse: Warehouse, bars: Checked, load: Load | None = None
) -> DataFrame:
    """Upsert the latest valid delivery for each key. Returns the inserted or updated bars."""
    with cached(bars.rows):
        summary = begin_load(warehouse, bars, load)
        changes = latest_changes(bars.valid, summary.stored_bars(warehouse))
        changes = materialize(changes, "bar-changes")
    _apply_corrections(warehouse, summary.load.stamped(changes))
    return changes


def rebuild_histories(
    warehouse: Warehouse, bars: Checked, load: Load | None = None
) -> DataFrame:
    """Replace full ticker histories with complete downloads. Returns the replacement bars."""
    with cached(bars.rows):
        summary = begin_load(warehouse, bars, load)
        stored = filter_to_batch_tickers(warehouse.bars(), bars.valid)
        histories = materialize(replacement_histories(bars.valid, stored), "histories")
    deletes = filter_to_batch_tickers(warehouse.bars(), histories)
    _apply_corrections(warehouse, summary.load.stamped(histories), deletes)
    return histories


def rescale_bars(
    warehouse: Warehouse, actions: DataFrame, load: Load | None = None
) -> DataFrame:
    """Adjust stored prices for splits and dividends that occurred after they were loaded.

    Returns `pending_rescales` with a ``rescaled`` flag. Rescaled bars get a ``loaded_at`` no earlier
    than their last corporate action, so it is never applied twice. A bar whose adjusted prices would
    violate the contract is left unchanged and reported in the ``rescales`` quarantine.
    """
    load = load or Load.now(warehouse.spark)
    actions = materialize(actions, "actions")
    pending = pending_rescales(
        filter_to_batch_tickers(warehouse.bars(), actions), actions
    )
    violations = concat_ws(
        ",", *(when(isnull(f"new.{name}"), name) for name in BAR_PRICES)
    )
    is_rescaled = (violations == "") & (col("new") != struct(*BAR_PRICES))
    pending = materialize(
        pending.withColumns({"reasons": violations, "rescaled": is_rescaled}),
        "rescales",
    )
    rejected = pending.filter("reasons != ''").select(*BAR_COLUMNS, "factor", "reasons")
    if not rejected.isEmpty():
        warehouse.quarantine("rescales", load.stamped(rejected))
    updates = load.stamped(
        pending.filter("rescaled").select(*BAR_KEY, "new.*", "volume", "last_ex_dt")
    )
    loaded_at = greatest("loaded_at", col("last_ex_dt").cast("timestamp_ntz"))
    _apply_corrections(warehouse, updates.withColumn("loaded_at", loaded_at))
    return pending


def _apply_corrections(
    warehouse: Warehouse, upserts: DataFrame, deletes: DataFrame | None = None
) -> None:
    if not upserts.isEmpty():
        warehouse.bar_table.revise(upserts, deletes)
    if warehouse.stored_features.exists():
        refresh_features(warehouse)
