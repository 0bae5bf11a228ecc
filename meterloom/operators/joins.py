"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.execution import (
    get_broadcast_threshold,
    can_broadcast,
    get_shuffle_partitions,
    batch_by_size,
)

NUM_SALTS = 16
ROWS_PER_SALT = 128
SALTS_PER_TASK = 4
BITMAP_ROW_BYTES = 32

# A Bloom filter uses one 64-bit word for every few keys, capped at 8 MB regardless of key count.
BLOOM_KEYS_PER_WORD = 4
BLOOM_MAX_WORDS = 2**20


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup `table` with one or two rows per key. `how` is "inner" or a left join.

    The table must not have many more rows than its sources, because it is broadcast only if those
    are within `spark.sql.autoBroadcastJoinThreshold`. Otherwise the join is salted with
    `spread_by`, a column that varies within a hot key. Salting also stops downstream stages from
    inheriting a partitioning by the unsalted key, which would put the hot key in a single task
    again and prevent adaptive query execution from splitting it further.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if can_broadcast(table):
        return rows.join(F.broadcast(table), join_keys, how)
    return _salted_join(rows, table, join_keys, F.lit(NUM_SALTS), spread_by, how)


def skew_aware_lookup_join(
    rows: DataFrame, table: DataFrame, on: str, *, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, for materialized `rows` whose join key is cheap to rescan.

    If the table is too large to broadcast, rows are first counted per key. Hot keys are then salted
    in proportion to their frequency, and the table's other rows are not replicated.
    """
    if can_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    return _salted_join(
        rows, table, [on], _salt_count_by_frequency(rows, on), spread_by, how
    )


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    on: str,
    *,
    size: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `groups`, a materialized table with one row per key and its row count in `size`.

    If `groups` is too large to broadcast, hot keys are salted with `spread_by`, each in proportion
    to its size. The number of hot keys is capped at the shuffle partition count. That bounds their
    broadcast, and no other key can exceed one task's share of the rows.
    """
    if can_broadcast(groups):
        return rows.join(F.broadcast(groups), on, how)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    required_salts = F.least(
        F.ceil(F.col(size) / ROWS_PER_SALT), F.lit(SALTS_PER_TASK * num_partitions)
    )
    largest_groups = (
        groups.filter(F.col(size) > ROWS_PER_SALT)
        .orderBy(F.desc(size), on)
        .limit(num_partitions)
    )
    hot_keys = F.broadcast(largest_groups.select(on, required_salts.alias("_salts")))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    salt_values = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = (
        groups.join(hot_keys, on, "left")
        .withColumn("_salt", salt_values)
        .drop("_salts")
    )
    return salted.join(replicated.hint("shuffle_hash"), [on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Keep `rows` whose integer `key` is in `wanted`, without a shuffle. Allows false positives."""
    return split_by_key_bitmap(rows, wanted, key)[0]


def split_by_key_bitmap(
    rows: DataFrame, wanted: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without a shuffle, into those whose `key` may be in `wanted` and non-matches.

    The integer keys are mapped into a bitmap sized to fit the broadcast threshold. The false
    positive rate grows with the number of keys; there are no false negatives.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // BITMAP_ROW_BYTES
    if num_words < 1:
        return rows, rows.limit(0)
    word_index = F.pmod(F.shiftright(key, 6), F.lit(num_words))
    mask = F.expr(f"shiftleft(1L, {key} & 63)")
    bitmap = F.broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(bitmap, might_contain, "left_semi"), rows.join(
        bitmap, might_contain, "left_anti"
    )


def possibly_matching(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep `rows` whose `keys` may occur in the materialized table `wanted`, without shuffling them.

    The keys must have the same types on both sides. If `wanted` is too large to broadcast, a Bloom
    filter of its keys is broadcast instead; the false positive rate grows as the filter saturates.
    """
    if can_broadcast(wanted):
        return rows.join(F.broadcast(wanted), list(keys), "left_semi")
    if get_broadcast_threshold(rows.sparkSession) < 0:
        return rows
    num_words = min(wanted.count() // BLOOM_KEYS_PER_WORD + 1, BLOOM_MAX_WORDS)
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    first_bit, second_bit = (
        F.call_function("shiftleft", one, _extract_six_bits(key_hash, offset))
        for offset in (0, 6)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def plan_bloom_filter_batches(keys: Mapping[Any, int]) -> list[list]:
    """Batch table partitions, such as days, to share a Bloom filter, given key counts in `keys`.

    A single filter for an unbounded number of keys would saturate and match the whole table.
    """
    return batch_by_size(keys, BLOOM_KEYS_PER_WORD * BLOOM_MAX_WORDS)


def semi_join(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `rows` to the materialized table `wanted`, prefiltering to reduce the shuffle."""
    if not can_broadcast(wanted):
        rows = possibly_matching(rows, wanted, keys)
    return rows.join(broadcast_if_small(wanted), list(keys), "left_semi")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the sources of `rows` fit the threshold, else a sort-merge join."""
    return F.broadcast(rows) if can_broadcast(rows) else hint_shuffle_join(rows)


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark's size estimates are based on compressed file sizes and ignore `explode`, so it can
    mistake millions of rows for a small table.
    """
    return rows.hint("merge")


def _extract_six_bits(key_hash: Column, start: int) -> Column:
    return F.shiftright(key_hash, start).bitwiseAND(63).cast("int")


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    num_salts: Column,
    spread_by: str,
    how: str,
) -> DataFrame:
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("shuffle_hash"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _salt_count_by_frequency(rows: DataFrame, key: str) -> Column:
    """Return a power-of-two salt count per key, so each salt bucket fills a fraction of a task.

    Hot keys cannot outnumber the target bucket count, which bounds what is collected to the driver.
    """
    num_buckets = SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    bucket_size = max(rows.count() / num_buckets, ROWS_PER_SALT)
    hot_keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > bucket_size)
    )
    keys_by_salt_count = defaultdict(list)
    for key_value, row_count in hot_keys.collect():
        keys_by_salt_count[2 ** math.ceil(math.log2(row_count / bucket_size))].append(
            key_value
        )
    num_salts = F.lit(1)
    for salt_count, key_values in keys_by_salt_count.items():
        matches_key = F.when(F.isnull(key), None in key_values).otherwise(
            F.col(key).isin(key_values)
        )
        num_salts = F.when(matches_key, salt_count).otherwise(num_salts)
    return num_salts
