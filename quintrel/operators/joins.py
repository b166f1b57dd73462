"""Joins that handle skewed join keys."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.runtime.sizing import (
    fits_broadcast,
    is_scan,
    create_local_dataframe,
    num_shuffle_partitions,
    repartition_if_small,
)
from quintrel.runtime.workspace import (
    is_materialized,
    materialize,
    materialize_with_aggregates,
)

BUCKETS_PER_TASK = 16
ANCHOR_LENGTH = 32
BLOOM_FILTER_WORDS = 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts`, which may have hot keys, to a `lookup` table with few rows per key.

    The lookup is broadcast when it is known to be small enough. Otherwise both sides are shuffled, and hot keys are
    salted across several tasks. `how` is 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(lookup):
        lookup = lookup if is_materialized(lookup) else materialize(lookup)
        if not fits_broadcast(lookup):
            return _salted_join(facts, lookup, keys, how)
    return facts.join(F.broadcast(lookup), keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join `facts` to `lookup`, salting the hot keys detected by a histogram of hash buckets.

    The size of the histogram depends on the number of partitions, not on key cardinality. Building it reads only the
    key columns, so `facts` is materialized first unless it is a plain scan.
    """
    spark = facts.sparkSession
    facts = facts if is_scan(facts) else materialize(facts)
    num_partitions = num_shuffle_partitions(spark)
    # Equal numbers of different types hash differently, so cast both sides to the key types of `facts`.
    key_hash = F.xxhash64(*[F.col(key).cast(dict(facts.dtypes)[key]) for key in keys])
    bucket = F.pmod(key_hash, F.lit(num_partitions * BUCKETS_PER_TASK)).alias("_bucket")
    bucket_sizes = dict(facts.groupBy(bucket).count().collect())
    rows_per_partition = sum(bucket_sizes.values()) / num_partitions
    hot_buckets = [
        (key, math.ceil(2 * size / rows_per_partition))
        for key, size in bucket_sizes.items()
        if 2 * size > rows_per_partition
    ]
    if not hot_buckets:
        return facts.join(lookup, keys, how)

    salt_counts = F.broadcast(
        create_local_dataframe(spark, hot_buckets, "_bucket bigint, _salts int")
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    # Duplicate rows have the same hash, so include the input partition ID to spread large groups of duplicates too.
    fact_salt = F.pmod(F.hash("*", F.spark_partition_id()), num_salts)
    lookup_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left, right = (
        side.select("*", bucket)
        .join(salt_counts, "_bucket", "left")
        .withColumn("_salt", salt)
        .drop("_bucket", "_salts")
        for side, salt in ((facts, fact_salt), (lookup, lookup_salts))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    facts: DataFrame, lookup: DataFrame, key: str, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Filter `facts` to rows whose `key` may occur in `lookup`, leaving false positives for a later join to drop.

    The keys are broadcast as a Bloom filter of at most `num_words` longs to avoid shuffling wide, unmatched rows.
    Above roughly 20 keys per word the filter saturates and removes fewer rows, but it never drops a match.
    """
    key_hash = F.xxhash64(F.col(key).cast(dict(facts.dtypes)[key]))
    word_index = F.pmod(key_hash, F.lit(num_words))
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(key_hash, F.lit(probe))
        )
        for probe in range(3)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return facts.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def containment_join(
    texts: DataFrame,
    text_col: str,
    fragments: DataFrame,
    fragment_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join rows where `text_col` contains `fragment_col` as a literal substring and the `on` keys match.

    This runs as an equi-join by exploding each text into its distinct substrings of every fragment length. Fragments
    longer than `ANCHOR_LENGTH` characters are joined on their prefix and then compared in full.
    """
    anchored_fragments, stats = materialize_with_aggregates(
        fragments.dropna(subset=fragment_col).withColumn(
            "_anchor", F.substring(fragment_col, 1, ANCHOR_LENGTH)
        ),
        lengths=F.collect_set(F.length("_anchor")),
    )
    lengths = F.lit(sorted(stats["lengths"])).cast("array<int>")
    starts = F.sequence(F.lit(1), F.length(text_col) - F.col("_length") + 1)
    substrings = F.array_distinct(
        F.transform(
            starts, lambda start: F.substring(text_col, start, F.col("_length"))
        )
    )
    candidates = (
        repartition_if_small(texts)
        .withColumn("_length", F.explode(lengths))
        .filter(F.col("_length") <= F.length(text_col))
        .withColumn("_anchor", F.explode(substrings))
    )
    if not fits_broadcast(anchored_fragments):
        candidates = bloom_prefilter(candidates, anchored_fragments, "_anchor")
    matches = lookup_join(candidates, anchored_fragments, [*on, "_anchor"], "inner")
    return matches.filter(F.col(text_col).contains(F.col(fragment_col))).drop(
        "_length", "_anchor"
    )
