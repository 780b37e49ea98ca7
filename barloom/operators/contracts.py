"""Data contracts that quotes and bars must satisfy before they are written.

Parquet tables enforce neither required fields nor string lengths, so every loader checks them here.
Contracts only validate types. Zero and negative values pass and are handled in the silver layer.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline_outer,
    length,
    struct,
    when,
)
from pyspark.sql.types import StructType

from barloom.schemas import BRONZE_BARS, BRONZE_QUOTES, CORRUPT_RECORD_COLUMN, PRICE


class ContractViolation(ValueError):
    """Raised in strict mode, before anything is written, when an input row is invalid."""


@dataclass(frozen=True)
class Contract:
    """Bronze table schema and string length limits. Only ``loaded_at`` is optional."""

    table: StructType
    max_lengths: Mapping[str, int]

    @property
    def fields(self) -> list[str]:
        """The required columns, in table order."""
        return [name for name in self.table.names if name != "loaded_at"]

    def coerce(self, df: DataFrame) -> DataFrame:
        """Cast the fields to the table's types. Failed casts become null.

        Prices round half away from zero, volumes truncate, and timestamps truncate to dates.
        """
        return df.withColumns(
            {
                name: col(name).try_cast(self.table[name].dataType)
                for name in self.fields
            }
        )

    def failures(self) -> dict[str, Column]:
        """Map each coerced field to a condition that is true if it is null or too long."""
        conditions = {name: col(name).isNull() for name in self.fields}
        for name, max_length in self.max_lengths.items():
            conditions[name] |= length(name) > max_length
        return conditions


QUOTE_CONTRACT = Contract(BRONZE_QUOTES, {"ticker": 10, "source": 20})
BAR_CONTRACT = Contract(BRONZE_BARS, {"ticker": 10})


@dataclass(frozen=True)
class Checked:
    """Validation result for one ``feed``, containing both valid and invalid rows.

    ``rows`` has the bronze-typed fields plus ``reasons`` (the failed checks) and ``raw`` (the
    original record). Both are null for valid rows.
    """

    feed: str
    rows: DataFrame

    @classmethod
    def of(
        cls,
        feed: str,
        df: DataFrame,
        columns: Sequence[str],
        failures: Mapping[str, Column],
    ) -> "Checked":
        """Evaluate the named failure conditions on ``df``, which must have a ``raw`` struct."""
        reasons = concat_ws(
            ",", *(when(failed, name) for name, failed in failures.items())
        )
        if CORRUPT_RECORD_COLUMN in df.schema["raw"].dataType.names:
            reasons = when(
                col("raw")[CORRUPT_RECORD_COLUMN].isNull(), reasons
            ).otherwise("line")
        with_reasons = df.withColumn("reasons", reasons)
        is_invalid = col("reasons") != ""
        error_columns = (
            when(is_invalid, col(name)).alias(name) for name in ("reasons", "raw")
        )
        return cls(feed, with_reasons.select(*columns, *error_columns))

    @property
    def valid(self) -> DataFrame:
        """The rows that passed validation, cast to bronze types."""
        return self.rows.filter("reasons IS NULL").drop("reasons", "raw")

    @property
    def rejected(self) -> DataFrame:
        """The raw rows that failed validation, with their comma-separated ``reasons``."""
        return self.rows.filter("reasons IS NOT NULL").select("raw.*", "reasons")

    def require_valid(self) -> None:
        """Raise `ContractViolation` if any row is rejected."""
        invalid_row = (
            self.rows.filter("reasons IS NOT NULL").select("ticker", "reasons").first()
        )
        if invalid_row:
            raise ContractViolation(
                f"{self.feed}: a row of ticker {invalid_row.ticker!r} fails on {invalid_row.reasons}"
            )


def parse_price(text: Column) -> Column:
    """Parse a numeric string as an exactly rounded decimal price, or null on overflow.

    Decimal casts cannot handle every exponent, so extreme magnitudes are first detected as doubles.
    """
    magnitude = F.abs(text.try_cast("double"))
    no_exponent = ~(text.contains("e") | text.contains("E"))
    return (
        when(no_exponent, text)
        .when(magnitude < 1e-5, "0")
        .when(magnitude < 1e9, text)
        .try_cast(PRICE)
    )


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown so that expensive columns are not recomputed in every filter.

    Spark pushes filters below projections by inlining the expressions, but not below a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline_outer(array(struct(*columns)))).select(
        *df.columns
    )
