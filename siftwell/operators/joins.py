"""Join strategies that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    left,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import (
    fits_broadcast,
    is_plain_scan,
    rules_fit_broadcast,
    scan_tasks,
)

# Keys with at least this fraction of the rows are salted. Adaptive query execution handles any milder skew.
HOT_KEY_SHARE = 0.005
# Salted keys are hash-partitioned, so too few salts would be distributed unevenly.
_MIN_SALTS = 64
# Approximate sample size for hot key detection, measured in scan tasks' worth of rows.
_SAMPLED_TASKS = 8


def skew_safe_join(
    df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed DataFrame to `right_df`. `how` is inner, left, left_semi or left_anti.

    If `right_df` is small enough, it is broadcast to avoid shuffling `df`. If only `df` is small enough, its join keys
    are broadcast to pre-filter `right_df`. Otherwise hot keys are salted with a hash of the `spread_by` columns, which
    is deterministic across task retries. Hot keys cannot be detected up front in a stream, so all of its keys are
    salted.
    """
    if fits_broadcast(right_df):
        return df.join(broadcast(right_df), list(on), how)
    if not df.isStreaming and fits_broadcast(df):
        return df.join(
            right_df.join(broadcast(df.select(*on).distinct()), list(on), "left_semi"),
            list(on),
            how,
        )
    return _salted_join(df, right_df, on, spread_by, how)


def _salted_join(
    df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join by salting hot keys in `df` and replicating them in `right_df`. Sampling finds at most 1 / HOT_KEY_SHARE.

    Batch input other than a plain scan is materialized first to avoid recomputing upstream joins and text filters.
    """
    key_hash = xxhash64(*on)
    if df.isStreaming:
        is_hot = lit(True)
    else:
        df = df if is_plain_scan(df) else materialize(df)
        sample = df.select(key_hash.alias("key")).sample(
            min(1.0, _SAMPLED_TASKS / max(scan_tasks(df), 1)), seed=0
        )
        hot_keys = sample.freqItems(["key"], HOT_KEY_SHARE).first()[0]
        is_hot = expr(
            f"_key_hash IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})"
            if hot_keys
            else "false"
        )
    num_salts = max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    right_key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in on)
    )

    salt = when(is_hot, pmod(F.hash(*spread_by), lit(num_salts))).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_left = (
        df.withColumn("_key_hash", key_hash).withColumn("_salt", salt).drop("_key_hash")
    )
    salted_right = (
        right_df.withColumn("_key_hash", right_key_hash)
        .withColumn("_salt", all_salts)
        .drop("_key_hash")
    )
    return salted_left.join(salted_right, [*on, "_salt"], how).drop("_salt")


def join_small_side(
    df: DataFrame,
    small_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    sized_like: DataFrame | None = None,
    copies: int = 1,
) -> DataFrame:
    """Join to a table that does not grow with the document count, such as saved searches or definitions.

    Shuffling every document or token to join a few rules is wasteful, so `small_df` has its own broadcast threshold,
    which applies even when automatic broadcast joins are disabled. Above it, this falls back to `skew_safe_join`.

    Size estimates are unreliable after a join or explode. In that case, pass `sized_like` to check another DataFrame
    instead. Each of its rows must produce at most `copies` rows of `small_df`.
    """
    if rules_fit_broadcast(small_df if sized_like is None else sized_like, copies):
        return df.join(broadcast(small_df), list(on), how)
    return skew_safe_join(df, small_df, on, spread_by, how)


def join_to_page(page_df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Left-join a result page to a lookup table with a unique join key, without shuffling the table.

    Both broadcasts are bounded by the page size: first the page's keys, then the matching lookup rows.
    The page is read twice, so pin it if it is expensive to compute.
    """
    matched_df = lookup_df.join(broadcast(page_df.select(on)), on, "left_semi")
    return page_df.join(broadcast(matched_df), on, "left")


def join_by_prefix(
    df: DataFrame, rules: DataFrame, text_col: str, prefix_col: str
) -> DataFrame:
    """Join each row to the rules whose `prefix_col` is a prefix of its `text_col`.

    The text is truncated to each distinct prefix length, which allows an equi-join instead of a cross join.
    """
    prefix_lengths = rules.select(collect_set(length(prefix_col))).scalar()
    prefixes_df = (
        df.withColumn("_lengths", prefix_lengths)
        .withColumn("_length", explode_outer("_lengths"))
        .where(length(text_col) >= col("_length"))
        .withColumn(prefix_col, left(text_col, "_length"))
        .drop("_lengths", "_length")
    )
    return join_small_side(prefixes_df, rules, [prefix_col], spread_by=[text_col])
