"""Small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Nulls, blank text, unusual whitespace, duplicate rows, and duplicate, null or extreme IDs.
EDGE_CASE_DOCS: list[Doc] = [
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-4, "one"),
    (-5, "Ünï\u00a0cödé \u2003 😀\x00 \x1c\x85 end\r\n"),
    (-6, "twice the very same row"),
    (-6, "twice the very same row"),
    (-6, "another text under a used id"),
    (None, "a text without any id"),
    (None, None),
    (2**63 - 1, "the largest id"),
]

# Names that collide with output or intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_id",
    "row_hash",
    "spans",
    "n_words",
    "clean_text",
    "count",
    "copy",
    "a.b",
]


def documents(
    spark: SparkSession, docs: Iterable[Doc], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Create a multi-partition DataFrame with each conflicting or extra column set to "mine"."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs]
    table = pa.Table.from_pylist(
        rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    sentinel_columns = (
        lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )
    return spark.createDataFrame(table).select("*", *sentinel_columns).repartition(3)


def generate_text(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random alphabetic words separated by spaces."""
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "w" + n.translate(str.maketrans("0123456789", "aeioubdklm")) for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_rows(actual: DataFrame | Iterable, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
