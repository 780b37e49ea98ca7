"""Register external Parquet tables in the catalog and verify rewrites with checksums."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from barloom.sources import files


def register_external_table(
    spark: SparkSession,
    name: str,
    schema_ddl: str,
    path: str,
    base_path: str,
    layout_ddl: str = "",
) -> None:
    """Register ``path`` as the external table ``name``.

    An existing table is replaced only if it is external and under ``base_path``. Its files are kept.
    """
    if spark.catalog.tableExists(name):
        metadata = dict(
            row[:2] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        )
        location = files.qualify_path(spark, metadata["Location"])
        if metadata["Type"] != "EXTERNAL" or not f"{location}/".startswith(
            f"{base_path}/"
        ):
            raise ValueError(
                f"{name} already lies at {location}; give this warehouse a prefix"
            )
        if location == path:
            return
        spark.sql(f"DROP TABLE {name}")
    files.make_folder(spark, path)
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet {layout_ddl} LOCATION {quote_sql_string(path)}"
    )


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def compute_checksum(df: DataFrame) -> DataFrame:
    """Return one row with the row count (``rows``) and the sum of row hashes (``hashes``)."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(38,0)"))
    return df.agg(count("*").alias("rows"), hash_sum.alias("hashes"))


def require_matching_checksums(
    old_df: DataFrame, new_df: DataFrame, old_checksum: Row | None = None
) -> None:
    """Raise if the checksums differ. A precomputed ``old_checksum`` avoids scanning ``old_df``."""
    new_checksum_df = compute_checksum(new_df.select(*old_df.columns))
    expected, actual = (
        (old_checksum, new_checksum_df.first())
        if old_checksum
        else compute_checksum(old_df).union(new_checksum_df).collect()
    )
    if expected != actual:
        raise OSError("the rewritten files differ from the old ones, which stay in use")
