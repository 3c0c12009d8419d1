"""Skew-aware joins using size-checked broadcasts and hot key salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.literals import aliased_columns
from ledgerscore.vocabulary import WALLET

BROADCAST_LIMIT_BYTES = 16 << 20

# A key is hot if it accounts for at least 1/N of the rows, which also caps the number of hot keys at N.
_HOT_KEY_INVERSE_SUPPORT = 200

# Maximum Bloom filter size in 64-bit words (32 MiB), which is ample for 30 million keys.
_MAX_BLOOM_FILTER_CELLS = 1 << 22


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for the DataFrame is within the broadcast limit."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small DataFrame. Larger ones are shuffled and rely on Spark's skew handling."""
    return F.broadcast(df) if is_broadcastable(df) else df


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a left or inner join, salting hot keys to distribute their rows across tasks.

    Hot keys are detected in one scan with a frequent-items sketch. Their rows are salted by input partition id,
    and the matching ``lookup`` rows are replicated for every salt value.
    """
    key_hash = _fingerprint(rows, keys)
    sketch = f"approx_top_k({key_hash}, {_HOT_KEY_INVERSE_SUPPORT}, {10 * _HOT_KEY_INVERSE_SUPPORT})"
    row_count, top_keys = rows.selectExpr("count(*)", sketch).first()
    hot_keys = [
        f"{value}L"
        for value, count in top_keys
        if count * _HOT_KEY_INVERSE_SUPPORT >= row_count
    ]
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    shuffle_partitions = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    num_salts = f"IF({key_hash} IN ({', '.join(hot_keys)}), {shuffle_partitions}, 1)"
    salted_rows = rows.selectExpr("*", f"spark_partition_id() % {num_salts} AS _lane")
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_salts} - 1)) AS _lane"
    )
    return salted_rows.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows with a materialized lookup that has few rows per key.

    A small lookup is broadcast to avoid a shuffle. Otherwise the join is salted, and an inner join shuffles
    only the rows that pass a Bloom filter of the lookup's keys.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(
        rows.filter(_might_match(rows, lookup, keys)) if how == "inner" else rows,
        lookup,
        keys,
        how,
    )


def sparse_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left join like ``skew_aware_join``, optimized for wide rows that are mostly unmatched.

    If the lookup is too large to broadcast, rows excluded by a Bloom filter bypass the shuffle. This requires
    an extra scan, so ``rows`` must be deterministic.
    """
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    might_match = _might_match(rows, lookup, keys)
    joined = salted_join(rows.filter(might_match), lookup, keys)
    return joined.unionByName(rows.filter(~might_match), allowMissingColumns=True)


def prefilter_by_wallets(rows: DataFrame, wallets: DataFrame) -> DataFrame:
    """Prefilter rows to the given wallets during the scan.

    A shuffle join on raw rows would send all of a hot wallet's rows to one task. A wallet list too large to
    broadcast is therefore applied as a bounded-size Bloom filter, which allows a few false positives. Callers
    should aggregate per wallet and then join with the list to remove them.
    """
    distinct_wallets = wallets.select(WALLET).distinct()
    if is_broadcastable(distinct_wallets):
        return rows.join(F.broadcast(distinct_wallets), WALLET, "left_semi")
    return rows.filter(_might_match(rows, wallets, [WALLET]))


def _fingerprint(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a hash expression over the join keys, cast to their types in ``rows`` so both sides hash identically."""
    cast_keys = (
        f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    return f"xxhash64({', '.join(cast_keys)})"


def _might_match(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> Column:
    """Build a non-null Bloom filter predicate on ``rows`` from the keys in ``lookup``. Allows false positives."""
    num_words = min(lookup.count() // 2 + 1, _MAX_BLOOM_FILTER_CELLS)
    key_hash = _fingerprint(rows, keys)
    index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    masks = lookup.selectExpr(f"{index} AS id", f"{mask} AS bits").unionByName(
        rows.sparkSession.range(num_words), True
    )
    words = masks.groupBy("id").agg(*aliased_columns(bits="bit_or(bits)"))
    bloom_filter = words.selectExpr(
        "sort_array(collect_list(struct(id, bits))).bits"
    ).scalar()
    return (
        F.get(bloom_filter, F.expr(f"int({index})"))
        .bitwiseAND(F.expr(mask))
        .eqNullSafe(F.expr(mask))
    )
