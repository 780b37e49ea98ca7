"""Silver layer of the quote log: deduplicate quotes and flag price spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, count, explode, expr, lit, sort_array

from barloom.functions.ranking import with_positions
from barloom.functions.skew import ROWS_PER_TASK, find_skewed_keys
from barloom.operators.quote_log import quote_day
from barloom.schemas import BAR_KEY

QUOTE_KEY = ["ticker", "ts", "price", "volume", "source"]
USABLE_QUOTE = "price > 0 AND volume >= 0"
NEIGHBOURS_PER_SIDE = 5
SPIKE_FACTOR = 2

_ORDER_COLUMNS = QUOTE_KEY[1:]


def classify_quotes(quotes: DataFrame, chunk_size: int = ROWS_PER_TASK) -> DataFrame:
    """Deduplicate quotes and add ``copies``, ``local_median`` and ``verdict`` columns.

    The rolling median covers a usable quote and five neighbours on each side, within the same
    ticker and day. A quote with at least two neighbours is a ``spike`` if its price is more than
    twice or less than half that median.
    """
    deduped = quotes.groupBy(*QUOTE_KEY).agg(count("*").alias("copies"))
    usable = deduped.filter(USABLE_QUOTE).withColumn("dt", quote_day())
    skewed_keys = find_skewed_keys(
        quotes.select("ticker", quote_day()), BAR_KEY, chunk_size
    )
    chunks = usable.join(skewed_keys, BAR_KEY, "left_anti").selectExpr(
        "*", "0L AS chunk", "true AS own"
    )
    if not skewed_keys.isEmpty():
        chunks = chunks.unionByName(
            _assign_overlapping_chunks(
                usable.join(skewed_keys, BAR_KEY, "left_semi"), chunk_size
            )
        )

    window = Window.partitionBy(*BAR_KEY, "chunk").orderBy(*_ORDER_COLUMNS)
    prices = sort_array(
        collect_list("price").over(
            window.rowsBetween(-NEIGHBOURS_PER_SIDE, NEIGHBOURS_PER_SIDE)
        )
    )
    is_spike = f"price > {SPIKE_FACTOR} * local_median OR {SPIKE_FACTOR} * price < local_median"
    classified = (
        chunks.withColumn("prices", prices)
        .filter("own")
        .withColumn("local_median", expr("prices[int((size(prices) - 1) DIV 2)]"))
        .withColumn(
            "verdict", expr(f"IF(size(prices) >= 3 AND ({is_spike}), 'spike', 'clean')")
        )
        .select(*deduped.columns, "local_median", "verdict")
    )
    unusable = deduped.filter(f"NOT ({USABLE_QUOTE})").withColumn(
        "verdict", lit("unusable")
    )
    return classified.unionByName(unusable, allowMissingColumns=True)


def _assign_overlapping_chunks(quotes: DataFrame, chunk_size: int) -> DataFrame:
    """Split the quotes for each ticker and day into overlapping chunks.

    A quote is replicated to every chunk whose window frames need it. ``own`` marks the row in its
    primary chunk.
    """
    first_chunk = f"greatest(position - {NEIGHBOURS_PER_SIDE}, 0) DIV {chunk_size}"
    last_chunk = f"(position + {NEIGHBOURS_PER_SIDE}) DIV {chunk_size}"
    return (
        with_positions(quotes, BAR_KEY, _ORDER_COLUMNS, chunk_size)
        .withColumn("chunk", explode(expr(f"sequence({first_chunk}, {last_chunk})")))
        .withColumn("own", expr(f"chunk = position DIV {chunk_size}"))
        .drop("position", "peers")
    )
