"""Pack tokenized documents into training sequences with little padding.

`barloom.llm.packing_plan` plans layouts from the histogram of piece lengths. Each piece is then
assigned a slot by its rank among pieces of the same length. A document that fits in one sequence
is only split if the padding limit cannot be met otherwise.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from barloom.llm.arrays import split_ranges
from barloom.llm.packing_plan import PieceSplit, Layout, plan_splits, plan_layouts
from barloom.llm.rows import flat_map_chunks, shuffle_partitions, text
from barloom.llm.texts import binary_array
from barloom.llm.tokens import TOKEN_DTYPE, Encoder, default_tokenizer_file
from barloom.sources.scratch import materialize

WINDOW = 2048
END_OF_DOCUMENT = 1
# Typical corpora stay below this padding fraction without additional splits.
MAX_PADDING = 0.01

_ENCODE_BYTES = 3 << 20
_PIECES_PER_GROUP = 50_000
_PLACEMENT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]
_SPLIT_COLUMNS = ["whole", "first_draw", "end_draw", "skip", "size"]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    max_padding: float | None = None,
) -> DataFrame:
    """Split documents with `tokenize_and_split` and assign sequence slots with `place_pieces`."""
    pieces = tokenize_and_split(docs, tokenizer_file, window, end_id)
    return place_pieces(pieces, window, max_padding=max_padding)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into full windows plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` as little-endian 32-bit integers, and
    ``doc_tokens``; other columns are ignored. The result is materialized to avoid re-tokenizing.
    A null or empty text yields only ``end_id``. Each row is a separate document, even if its id is
    null or duplicated. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("a window holds at least one token")
    encoder = Encoder(tokenizer_file or default_tokenizer_file())
    pieces = flat_map_chunks(
        docs.select(col("doc_id").cast("long"), text().alias("text")),
        partial(_tokenize_batch, encoder, window, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long",
        _ENCODE_BYTES,
    )
    return materialize(pieces, "pieces")


def place_pieces(
    pieces: DataFrame,
    window: int = WINDOW,
    depth: int = 3,
    max_padding: float | None = None,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both contiguous from 0.

    The least squares solver combines up to ``depth`` lengths per sequence; the remaining pieces are
    packed with no depth limit. Pieces of equal length are ordered by row hash, so the result does
    not depend on how the input is partitioned.

    Some lengths pack poorly, such as many pieces just over half a window long. If ``max_padding``
    is set, some of these pieces are split and the layouts replanned until the padding fraction is
    within the limit, rounded up to whole sequences. Duplicate rows are split identically.
    ``columns`` are selected after splitting and before the shuffle, and must include ``length``.
    """
    if max_padding is not None and not 0 <= max_padding < 1:
        raise ValueError("max_padding must be at least 0 and below 1")
    pieces, histogram, stalled_attempts = pieces.drop("sequence_id", "offset"), None, 0
    for attempt in count():
        prev_histogram, histogram = histogram, _length_histogram(pieces, window)
        layouts = plan_layouts(histogram, window, depth)
        if max_padding is None or not (
            splits := plan_splits(layouts, window, max_padding)
        ):
            break
        # Duplicate rows hash to the same bucket, so a split may miss all of them. Halve the bucket
        # count after each stalled attempt to double the selection probability.
        stalled_attempts = stalled_attempts + 1 if histogram == prev_histogram else 0
        bucket_counts = [
            max(histogram.get(length, 0) >> stalled_attempts, 1)
            for length in range(window + 1)
        ]
        pieces = _apply_splits(pieces, splits, bucket_counts, attempt)
    pieces, placements = pieces.select(*columns), _build_placement_table(
        pieces.sparkSession, layouts
    )
    joined = _rank_within_length(pieces, histogram, window).join(
        broadcast(placements), "length"
    )
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and piece ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        token_ids,
        window * TOKEN_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            padded.alias("ids"),
            "n_tokens",
            expr("pieces.offset AS offsets"),
        )
    )


def _tokenize_batch(
    encoder: Encoder, window: int, end_id: int, docs: pa.RecordBatch
) -> list:
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    doc_idx, starts, ends = split_ranges(offsets[:-1], offsets[1:], window)
    pieces = binary_array(ids, np.append(starts, len(ids)) * TOKEN_DTYPE.itemsize)
    doc_lengths = np.diff(offsets)
    return [
        docs["doc_id"].take(doc_idx),
        starts - offsets[doc_idx],
        ends - starts,
        pieces,
        doc_lengths[doc_idx],
    ]


def _length_histogram(pieces: DataFrame, window: int) -> dict[int, int]:
    histogram = dict(pieces.groupBy("length").count().limit(window + 1).collect())
    if not all(length and 0 < length <= window for length in histogram):
        raise ValueError(f"pieces must hold 1 to {window} tokens")
    return histogram


def _apply_splits(
    pieces: DataFrame, splits: list[PieceSplit], bucket_counts: list[int], seed: int
) -> DataFrame:
    """Apply each split to approximately the requested number of pieces, without a shuffle.

    Pieces are hashed into ``bucket_counts[length]`` buckets, and each split covers a bucket range.
    """
    rows, next_bucket = [], Counter()
    for sizes, n_pieces in splits:
        length = sum(sizes)
        first_bucket, next_bucket[length] = (
            next_bucket[length],
            next_bucket[length] + n_pieces,
        )
        offsets = accumulate(sizes, initial=0)
        rows += [
            (length, first_bucket, next_bucket[length], offset, size)
            for offset, size in zip(offsets, sizes)
        ]
    split_table = _integer_table(pieces.sparkSession, rows, _SPLIT_COLUMNS)
    bucket_counts_sql = ", ".join(map(str, bucket_counts))
    bucket_sql = f"pmod(xxhash64(doc_id, start, {seed}), array({bucket_counts_sql})[int(length)]) AS draw"
    condition = expr("piece.length = whole AND draw >= first_draw AND draw < end_draw")
    offset = coalesce("skip", lit(0))
    size = coalesce("size", "piece.length")
    first_byte = offset * TOKEN_DTYPE.itemsize
    n_bytes = size * TOKEN_DTYPE.itemsize
    split_piece = (
        col("piece")
        .withField("start", col("piece.start") + offset)
        .withField("length", size)
        .withField("ids", substring("piece.ids", first_byte + 1, n_bytes))
    )
    joined = pieces.selectExpr("struct(*) AS piece", bucket_sql).join(
        broadcast(split_table), condition, "left"
    )
    return joined.select(split_piece.alias("piece")).select("piece.*")


def _build_placement_table(spark: SparkSession, layouts: list[Layout]) -> DataFrame:
    """Map each length's rank ranges to layout slots. The window size bounds the row count."""
    rows, next_rank, sequence_id = [], {}, 0
    for parts, repeats in layouts:
        offset = 0
        for length, copies in parts:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + copies * repeats
            rows.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += length * copies
        sequence_id += repeats
    return _integer_table(spark, rows, _PLACEMENT_COLUMNS)


def _integer_table(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], window: int
) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths to avoid skew."""
    target_size = sum(histogram.values()) // (4 * shuffle_partitions(pieces))
    group_size = min(max(target_size, 1), _PIECES_PER_GROUP)
    salt_counts_sql = ", ".join(
        str(histogram.get(length, 0) // group_size + 1) for length in range(window + 1)
    )
    salted = pieces.select(
        "length", struct("*").alias("piece"), xxhash64("*").alias("draw")
    ).withColumn("salt", expr(f"pmod(draw, array({salt_counts_sql})[int(length)])"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_counts = salted.groupBy("length", "salt").count()
    group_offsets = group_counts.select(
        "length", "salt", (running_total - col("count")).alias("before")
    )
    rank_in_group = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("draw")) - 1
    )
    return (
        salted.withColumn("within", rank_in_group)
        .join(group_offsets, ["length", "salt"])
        .selectExpr("length", "piece", "before + within AS rank")
    )
