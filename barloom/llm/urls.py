"""Filter pages using host and path rules and a URL blocklist of any size.

A blocked Bloom filter (Putze et al., 2007) built from the blocklist rules out most URLs map-side.
Only candidate matches are shuffled to an exact hash join, which removes false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from barloom.functions.skew import salted_join
from barloom.sources.scratch import materialize

# Caps the broadcast filter's bit array at 64 MiB. A larger blocklist only sends more false
# positives to the join.
MAX_BLOCKS = 1 << 20

# Query parameters that track visitors and do not affect page content.
TRACKING_PARAMETER = "(?i)^(utm_[a-z_]+|fbclid|gclid|msclkid)(=|$)"

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)[?]?([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with eight 64-bit words per block. A key sets a bit per word of one block."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, keys: DataFrame, bits_per_key: int, max_blocks: int
    ) -> "BlockedBloomFilter":
        """Build a filter by aggregating a single-column DataFrame of keys."""
        key = col(keys.columns[0])
        num_blocks = min(
            keys.count() * bits_per_key // (64 * _WORDS_PER_BLOCK) + 1, max_blocks
        )
        words = array(*(bit_or(mask) for mask in _bloom_bits(key)))
        blocks = keys.groupBy(_bloom_block(key, num_blocks).alias("block")).agg(
            words.alias("words")
        )
        return cls(materialize(blocks, "bloom-filter"), num_blocks)

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``possible`` flag that is false only for keys definitely absent from the filter."""
        masks = enumerate(_bloom_bits(col(key)))
        bit_checks = (col("words")[word].bitwiseAND(mask) != 0 for word, mask in masks)
        return (
            df.withColumn("block", _bloom_block(col(key), self.size))
            .join(broadcast(self.blocks), "block", "left")
            .withColumn("possible", reduce(and_, bit_checks).eqNullSafe(True))
            .drop("block", "words")
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``rule``, ``listed`` and ``verdict`` from ``url``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page
    is blocked when its canonical URL matches that of a ``url`` in ``blocklist``. A URL that is null
    or lacks ``://`` has an empty host and path, never matches the blocklist and is allowed.
    Duplicate pages are classified independently, and duplicate or null blocklist entries have no
    effect. Either DataFrame may be empty.
    """
    blocked_urls = blocklist.select(canonical_url(col("url")).alias("canonical_url"))
    blocked_urls = materialize(blocked_urls.dropna().distinct(), "listed-urls")
    url = col("url").cast("string")
    output_columns = ["host", "path", "canonical_url", "rule", "listed", "verdict"]
    url_parts = struct(*_host_and_path(url), canonical_url(url).alias("canonical_url"))
    parsed = pages.drop(*output_columns).select(
        struct("*").alias("page"), inline(array(url_parts))
    )
    probed = BlockedBloomFilter.of(blocked_urls, bits_per_url, max_blocks).probe(
        parsed, "canonical_url"
    )
    lookup = blocked_urls.withColumn("listed", lit(True))
    joined = salted_join(
        probed.filter("possible"), lookup, ["canonical_url"], "left", by_hash=True
    )
    all_pages = joined.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )
    return all_pages.withColumn("fit", _longest_matching_rule(rules)).selectExpr(
        "page.*",
        "host",
        "path",
        "canonical_url",
        "fit.rule",
        "listed IS TRUE AS listed",
        "coalesce(fit.verdict, IF(listed, 'block', 'allow')) AS verdict",
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters and repeated
    or trailing slashes, lowercases the host and sorts the query parameters.
    """
    host, path = _host_and_path(url)
    host = regexp_replace(host, r"^([^@]*+@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(path, r"/(?=/|\z)", "")
    params = split(regexp_extract(url, _URL_PARTS_PATTERN, 3), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matches = [lit(None).cast("struct<rule: string, verdict: string>")]
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matches.append(when(host_matches & col("path").startswith(rule.path), result))
    return coalesce(*matches)


def _bloom_block(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bloom_bits(key: Column) -> list[Column]:
    """Return a single-bit mask per word of a block, each derived from six bits of a second hash."""
    key_hash = xxhash64(key, lit(1))
    positions = (
        shiftright(key_hash, 6 * word).bitwiseAND(63)
        for word in range(_WORDS_PER_BLOCK)
    )
    one = lit(1).cast("long")
    return [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
