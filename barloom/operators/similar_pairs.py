"""Find ticker pairs with similar returns using locality-sensitive hashing (LSH).

Each signature bit records which side of a random hyperplane a series lies on. Two series differ on
a bit with probability equal to their angle divided by pi (Charikar, 2002). A band is a subset of
the bits. Only tickers that match on a whole band, and therefore share its bucket, are compared,
which avoids an all-pairs comparison.
"""

from itertools import count
from math import acos, ceil, comb, pi, sqrt
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    pandas_udf,
    pmod,
    when,
    xxhash64,
)

from barloom.functions.series import (
    build_calendar,
    align_to_calendar,
    series_per_block,
    row_slices,
    unit_series,
)
from barloom.functions.skew import split_into_tiles
from barloom.operators.comovement import MIN_SIMILARITY
from barloom.sources.scratch import materialize

_SIGNATURE_WORDS = 16
_WORD_BITS = 64
_SIGNATURE_BITS = _SIGNATURE_WORDS * _WORD_BITS

# Shuffling one extra copy of a signature costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 50
# Narrower bands would miss highly similar pairs almost as often as those at the threshold.
_MIN_BAND_BITS = 8
_EARLY_BANDS = 3
_BUCKET_PART_SIZE = 2048


def comoving_pairs(
    returns: DataFrame,
    threshold: float = MIN_SIMILARITY,
    miss_rate: float = 0.01,
    seed: int = 0,
    block_size: int | None = None,
) -> DataFrame:
    """Find ticker pairs whose `unit_series` have a dot product of at least ``threshold``.

    Similarity is computed exactly for every candidate pair. The false negative rate is about
    ``miss_rate`` for pairs at the threshold, and much lower for more similar pairs.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    series = unit_series(returns)
    signatures = materialize(_compute_signatures(series, seed), "signatures")
    groups = signatures.groupBy("id").count()
    num_tickers, max_group_size = (
        groups.agg(F.sum("count"), F.max("count")).fillna(1).first()
    )
    # Duplicate signatures are found or missed together, so larger groups need a lower miss rate.
    miss_rate /= max_group_size

    mismatch_prob = acos(threshold) / pi
    masks = _band_masks(
        *_choose_band_params(signatures, num_tickers, mismatch_prob, miss_rate), seed
    )
    max_distance = _max_hamming_distance(mismatch_prob, miss_rate / 10)
    signature_pairs = _find_similar_signatures(
        signatures, masks, max_distance, block_size or _BUCKET_PART_SIZE
    )

    num_days = series.select(explode("day")).distinct().count()
    block_size = block_size or series_per_block(
        series.sparkSession, num_tickers, max(num_days, 1)
    )
    scored_pairs = _compute_exact_similarity(
        _generate_candidates(
            signatures, signature_pairs, ceil(num_tickers / block_size)
        ),
        series,
    )
    return scored_pairs.where(col("similarity") >= threshold)


def _compute_signatures(series: DataFrame, seed: int) -> DataFrame:
    """Compute each ticker's signature as 64-bit ``words``, with the signature's hash as ``id``."""

    def generate_planes(day: int) -> np.ndarray:
        """Generate one day's hyperplane components, seeded by day so they match across tasks."""
        return np.random.default_rng([seed, day % 2**32]).standard_normal(
            _SIGNATURE_BITS
        )

    @pandas_udf("array<long>")
    def compute_signature(day: pd.Series, ret: pd.Series) -> pd.Series:
        calendar = build_calendar(day)
        projections = np.zeros((len(day), _SIGNATURE_BITS))
        for period in row_slices(len(calendar), height=2048):
            planes = np.stack(
                [
                    generate_planes(day_number)
                    for day_number in calendar[period].tolist()
                ]
            )
            for chunk in row_slices(len(day)):
                projections[chunk] += (
                    align_to_calendar(day[chunk], ret[chunk], calendar[period]) @ planes
                )
        return pd.Series(list(np.packbits(projections > 0, axis=1).view(np.int64)))

    signatures = series.select("ticker", compute_signature("day", "ret").alias("words"))
    return signatures.withColumn("id", xxhash64("words"))


def _choose_band_params(
    signatures: DataFrame, num_tickers: int, mismatch_prob: float, miss_rate: float
) -> tuple[int, int]:
    """Choose the band width and count. Wider bands give smaller buckets, but more are needed.

    Bucket size also depends on market-wide correlation, which is estimated from the signatures.
    """
    bit_mean_exprs = (
        expr(f"coalesce(avg(getbit(words[0], {bit})), 0)") for bit in range(_WORD_BITS)
    )
    bit_means = np.array(signatures.agg(*bit_mean_exprs).first())
    match_prob = np.mean(bit_means**2 + (1 - bit_means) ** 2)

    def estimate_cost(width: int) -> float:
        bucket_size = num_tickers * match_prob**width
        return _bands_needed(width, mismatch_prob, miss_rate) * (
            _COMPARISONS_PER_COPY + bucket_size
        )

    widths = range(_MIN_BAND_BITS, _WORD_BITS // 2 + 1)
    width = next(
        (width for width in widths if estimate_cost(width) <= estimate_cost(width + 1)),
        widths[-1],
    )
    return width, _bands_needed(width, mismatch_prob, miss_rate)


def _bands_needed(width: int, mismatch_prob: float, miss_rate: float) -> int:
    """Return the fewest bands that meet the miss rate when assigned to words round-robin."""
    size = _WORD_BITS
    distances = np.arange(size + 1)
    binomial_coeffs = np.array([float(comb(size, bits)) for bits in distances])
    distance_probs = (
        binomial_coeffs
        * mismatch_prob**distances
        * (1 - mismatch_prob) ** (size - distances)
    )
    band_miss_probs = np.array(
        [1 - comb(size - bits, width) / comb(size, width) for bits in distances]
    )

    def compute_miss_rate(num_bands: int) -> float:
        bands_per_word = (num_bands + np.arange(_SIGNATURE_WORDS)) // _SIGNATURE_WORDS
        return np.prod(band_miss_probs ** bands_per_word[:, None] @ distance_probs)

    return next(
        num_bands for num_bands in count(1) if compute_miss_rate(num_bands) <= miss_rate
    )


def _band_masks(width: int, num_bands: int, seed: int) -> list[int]:
    mask_bits = np.tile(np.arange(_WORD_BITS) < width, (num_bands, 1))
    shuffled = np.random.default_rng(seed).permuted(mask_bits, axis=1)
    return np.packbits(shuffled, axis=1).view(np.int64).ravel().tolist()


def _max_hamming_distance(mismatch_prob: float, miss_rate: float) -> int:
    """Return the Hamming distance that pairs at the threshold exceed only at ``miss_rate``."""
    expected = _SIGNATURE_BITS * mismatch_prob
    return ceil(
        expected
        - sqrt(expected * (1 - mismatch_prob)) * NormalDist().inv_cdf(miss_rate)
    )


def _find_similar_signatures(
    signatures: DataFrame, masks: list[int], max_distance: int, part_size: int
) -> DataFrame:
    """Find pairs of deduplicated signatures that share a bucket and are within ``max_distance``."""
    mask_literals = ", ".join(f"{mask}L" for mask in masks)
    bucket_keys = f"transform(array({mask_literals}), (mask, band) -> words[band % {_SIGNATURE_WORDS}] & mask)"
    # Non-nullable columns halve the join time.
    words = (f"coalesce(words[{i}], 0) AS word_{i}" for i in range(_SIGNATURE_WORDS))
    distinct = signatures.select("id", "words").distinct()
    buckets = distinct.selectExpr(
        "id", *words, f"posexplode_outer({bucket_keys}) AS (band, bucket)"
    )
    tiles = split_into_tiles(buckets, ["band", "bucket"], "id", part_size)
    xor_exprs = [f"(a.word_{i} ^ b.word_{i})" for i in range(_SIGNATURE_WORDS)]
    hamming_distance = " + ".join(f"bit_count({bits})" for bits in xor_exprs)
    # Near-duplicates share almost every bucket, so later bands skip pairs matched in early bands.
    no_early_match = " AND ".join(
        f"(band <= {band} OR {bits} & {mask}L != 0)"
        for band, (bits, mask) in enumerate(zip(xor_exprs, masks[:_EARLY_BANDS]))
    )
    return (
        tiles.alias("a")
        .join(
            tiles.alias("b").hint("merge"), ["bucket", "band", "low_part", "high_part"]
        )
        .where(f"{hamming_distance} <= {max_distance} AND {no_early_match}")
        .where("a.id < b.id AND (a.part != b.part OR low_part = high_part)")
        .selectExpr("a.id AS id_a", "b.id AS id_b")
        .distinct()
    )


def _generate_candidates(
    signatures: DataFrame, signature_pairs: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each tile's tickers with the ``partners`` to compare them against in that tile.

    Tickers are hashed into blocks, and a tile is a pair of blocks. This reuses one copy of a series
    for many pairs and evenly distributes even very large groups of duplicate signatures.
    """
    block = pmod(F.hash("ticker"), lit(num_blocks))
    ticker_groups = signatures.groupBy("id", block).agg(collect_list("ticker"))
    self_pairs = signatures.groupBy("id").count().where("count > 1").select("id", "id")
    partners = expr("filter(tickers_b, other -> id_a != id_b OR ticker < other)")
    return (
        signature_pairs.union(self_pairs)
        .join(ticker_groups.toDF("id_a", "block_a", "tickers_a"), "id_a")
        .join(ticker_groups.toDF("id_b", "block_b", "tickers_b"), "id_b")
        .repartition(
            signatures.sparkSession.sparkContext.defaultParallelism,
            "block_a",
            "block_b",
        )
        .selectExpr("*", "posexplode(concat(tickers_a, tickers_b)) AS (place, ticker)")
        .withColumn("partners", when(col("place") < F.size("tickers_a"), partners))
        .groupBy("block_a", "block_b", "ticker")
        .agg(flatten(collect_list("partners")).alias("partners"))
    )


def _compute_exact_similarity(candidates: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the exact similarity between each candidate ticker and its partners."""

    def score_tile(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("ticker", ignore_index=True)
        matrix = align_to_calendar(tile.day, tile.ret, build_calendar(tile.day))
        left = np.repeat(np.arange(len(tile)), tile.partners.map(len))
        right = pd.Index(tile.ticker).get_indexer(
            np.concatenate(tile.partners.tolist())
        )
        dot_products = [
            np.vecdot(matrix[left[chunk]], matrix[right[chunk]])
            for chunk in row_slices(len(left))
        ]
        tickers = tile.ticker.to_numpy()
        return pd.DataFrame(
            {
                "ticker_a": tickers[np.minimum(left, right)],
                "ticker_b": tickers[np.maximum(left, right)],
                "similarity": np.concatenate([[], *dot_products]).clip(max=1),
            }
        )

    return (
        candidates.join(series.hint("merge"), "ticker")
        .groupBy("block_a", "block_b")
        .applyInPandas(
            score_tile, "ticker_a string, ticker_b string, similarity double"
        )
    )
