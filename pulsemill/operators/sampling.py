"""Seeded sampling, train/test splits and shuffles.

Random values are derived from a hash of each row's ``keys``, so results are deterministic regardless
of row order or retries. Rows with equal keys get the same value, which keeps a user's rows in the
same split. Use ``number_duplicates`` to give duplicate rows unique keys.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemill.functions.draws import deterministic_uniform
from pulsemill.operators.joins import (
    HOT_KEY_LOAD,
    SALT,
    fits_broadcast,
    join_lookup,
    salted_join,
    add_join_salt,
)
from pulsemill.operators.ordering import (
    RANGE_ID,
    preceding_rows_window,
    number_across_ranges,
)
from pulsemill.operators.ranking import count_by, rank_top_rows
from pulsemill.runtime.session import shuffle_partitions
from pulsemill.runtime.workspace import materialize

SPLIT = "split"
TRAIN = "train"
TEST = "test"
DUPLICATE_INDEX = "copy_no"

# Maximum number of duplicates of a row that one task expands at a time.
DUPLICATES_PER_CHUNK = 10_000
_BUCKETS_PER_TASK = 16


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a zero-based index within each group of identical rows.

    Duplicates are aggregated to a count before the shuffle and expanded after it. Heavily duplicated
    rows are expanded in chunks across multiple tasks.
    """
    counts_df = count_by(df, df.columns, name="_copies")
    fits_one_chunk = F.col("_copies") <= DUPLICATES_PER_CHUNK
    chunk_starts = F.sequence(
        F.lit(0), F.col("_copies") - 1, F.lit(DUPLICATES_PER_CHUNK)
    )
    skewed_df = counts_df.filter(~fits_one_chunk).withColumn(
        "_start", F.explode(chunk_starts)
    )
    repartitioned_df = skewed_df.repartition(
        shuffle_partitions(df.sparkSession), "_start", *df.columns
    )
    chunks_df = (
        counts_df.filter(fits_one_chunk)
        .withColumn("_start", F.lit(0))
        .unionByName(repartitioned_df)
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + DUPLICATES_PER_CHUNK, "_copies") - 1
    )
    return chunks_df.select(*df.columns, F.explode(indices).alias(DUPLICATE_INDEX))


def number_duplicates_and_join(
    df: DataFrame, row_id: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Combine ``number_duplicates`` and a left join on ``key``, optimized for a wide table that is read repeatedly.

    Duplicates must share a non-null ``row_id``, and only that column is counted. If both the duplicate IDs and the
    materialized ``lookup`` can be broadcast, only duplicate rows are shuffled and materialized. Otherwise the
    numbering reuses the join's shuffle, potentially hot IDs are handled separately, and the result is materialized.
    """
    dup_ids = materialize(count_by(df, [row_id]).filter(F.col("n_rows") > 1))
    can_broadcast = fits_broadcast(lookup) and fits_broadcast(dup_ids)
    max_hot = int(shuffle_partitions(df.sparkSession) / HOT_KEY_LOAD)
    hot_ids = F.broadcast(
        dup_ids
        if can_broadcast
        else materialize(dup_ids.orderBy(F.desc("n_rows")).limit(max_hot))
    )
    dup_df = materialize(number_duplicates(df.join(hot_ids, row_id, "left_semi")))
    rest_df = df.join(hot_ids, row_id, "left_anti")
    if can_broadcast:
        return (
            rest_df.withColumn(DUPLICATE_INDEX, F.lit(0))
            .unionByName(dup_df)
            .join(F.broadcast(lookup), key, "left")
        )
    salted_df, salted_lookup = add_join_salt(rest_df, lookup, [key], F.hash(row_id))
    row_num = F.row_number().over(Window.partitionBy(key, SALT, row_id).orderBy(row_id))
    numbered_df = (
        salted_df.join(salted_lookup, [key, SALT], "left")
        .withColumn(DUPLICATE_INDEX, row_num - 1)
        .drop(SALT)
    )
    return materialize(numbered_df.unionByName(salted_join(dup_df, lookup, [key])))


def sample_rows(
    df: DataFrame, keys: Sequence[str], seed: int, n: int = 10
) -> DataFrame:
    """Sample exactly ``n`` rows (all if there are fewer), numbered from 1 in ``draw``. ``keys`` must be unique."""
    return rank_top_rows(
        df, [deterministic_uniform(keys, seed, "sample"), *keys], n
    ).withColumnRenamed("rank", "draw")


def sample_distinct(df: DataFrame, key: str, seed: int, n: int = 10) -> DataFrame:
    """Sample ``n`` distinct keys uniformly, regardless of frequency, and return one row per key.

    The input is scanned once, and each task emits only the rows for its ``n`` smallest random values.
    """

    def keep_lowest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir = []
        for batch in batches:
            rows = pa.concat_batches([*reservoir, batch])
            reservoir = [rows.take(np.unique(rows["_draw"], return_index=True)[1][:n])]
        yield from (rows.drop_columns("_draw") for rows in reservoir)

    candidates = df.withColumn(
        "_draw", deterministic_uniform([key], seed, "sample")
    ).mapInArrow(keep_lowest, df.schema)
    return sample_rows(candidates.dropDuplicates([key]), [key], seed, n)


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Randomly order the rows and add a consecutive, one-based ``position``."""
    random_value = deterministic_uniform(keys, seed, "shuffle")
    n_ranges = shuffle_partitions(df.sparkSession)
    bucketed_df = df.withColumn(RANGE_ID, F.floor(random_value * n_ranges).cast("int"))
    return number_across_ranges(
        bucketed_df, [random_value, *keys], "position", n_ranges=n_ranges
    )


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], seed: int, n_partitions: int
) -> DataFrame:
    """Repartition so that each partition's contents and row order depend only on the keys and the seed."""
    random_value = deterministic_uniform(keys, seed, "deal")
    return df.repartition(n_partitions, random_value).sortWithinPartitions(
        random_value, *keys
    )


def random_split(
    df: DataFrame, keys: Sequence[str], seed: int, train_share: float = 0.7
) -> DataFrame:
    """Add ``split``, assigning each key to train with probability ``train_share`` and otherwise to test."""
    _validate_train_fraction(train_share)
    return df.withColumn(
        SPLIT, _split_label(deterministic_uniform(keys, seed, "split") < train_share)
    )


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    seed: int,
    train_share: float = 0.8,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add ``split``, with exactly ``floor(train_share * n)`` of each stratum's ``n`` rows in train.

    ``keys`` must be unique. To avoid a full sort or shuffle, rows are bucketed by random value and the
    counts identify the bucket containing each stratum's train cutoff. Only that bucket is ranked, and
    every row's sort key is then compared with the cutoff.
    """
    _validate_train_fraction(train_share)
    random_value = deterministic_uniform(keys, seed, "split")
    bucket = F.floor(
        random_value * (shuffle_partitions(df.sparkSession) * _BUCKETS_PER_TASK)
    )
    sort_key = F.struct(random_value.alias("_draw"), *keys)
    bucketed_df = df.withColumns(
        {"_stratum": F.struct(*strata), "_bucket": bucket, "_ticket": sort_key}
    )
    cutoffs = _compute_train_cutoffs(
        bucketed_df, Fraction(train_share).limit_denominator(), None if strata else 1
    )
    if strata:
        bucketed_df = join_lookup(bucketed_df, materialize(cutoffs), ["_stratum"])
    else:
        lits = [F.struct(*map(F.lit, row["_cut"])) for row in cutoffs.collect()]
        bucketed_df = bucketed_df.withColumn(
            "_cut", F.coalesce(*lits, F.lit(None)).cast(dict(cutoffs.dtypes)["_cut"])
        )
    return bucketed_df.select(
        *df.columns, _split_label(F.col("_ticket") <= F.col("_cut")).alias(SPLIT)
    )


def stratified_split(
    df: DataFrame, label: str, keys: Sequence[str], seed: int, train_share: float = 0.7
) -> DataFrame:
    """Apply an exact split to each class of ``label``, preserving the class balance in train and test."""
    return exact_split(df, keys, seed, train_share, strata=[label])


def build_undersampling_filter(
    df: DataFrame, label: str, keys: Sequence[str], seed: int, balanced: bool = False
) -> Column:
    """Return a predicate that keeps all positive rows (``label`` is 1) and a random sample of the rest.

    The sampling rate is the fraction of positives in ``df``. With ``balanced`` it is the ratio of
    positives to other rows, which gives both classes the same expected size.
    """
    is_positive = F.col(label) == 1
    n_positives, n_rows = df.agg(F.count_if(is_positive), F.count("*")).first()
    sampling_rate = n_positives / max(n_rows - n_positives if balanced else n_rows, 1)
    return is_positive | (
        deterministic_uniform(keys, seed, "undersample") < sampling_rate
    )


def undersample(
    df: DataFrame, label: str, keys: Sequence[str], seed: int, balanced: bool = False
) -> DataFrame:
    """Undersample the negative class using ``build_undersampling_filter``."""
    return df.filter(build_undersampling_filter(df, label, keys, seed, balanced))


def _compute_train_cutoffs(
    bucketed_df: DataFrame, train_share: Fraction, max_strata: int | None
) -> DataFrame:
    """Return each stratum's largest train sort key as ``_cut``, omitting strata with no train rows."""
    sort_keys_df = bucketed_df.select("_stratum", "_bucket", "_ticket")
    counts_df = count_by(sort_keys_df, ["_stratum", "_bucket"])
    stratum_size = (
        F.sum("n_rows").over(Window.partitionBy("_stratum")).cast("decimal(19,0)")
    )
    n_train = F.call_function(
        "div", stratum_size * train_share.numerator, F.lit(train_share.denominator)
    )
    offset = F.coalesce(
        F.sum("n_rows").over(preceding_rows_window(["_stratum"], ["_bucket"])), F.lit(0)
    )
    cutoff_buckets = counts_df.withColumn("wanted", n_train - offset).filter(
        F.col("wanted").between(1, F.col("n_rows"))
    )
    if max_strata is None:
        cutoff_buckets = materialize(cutoff_buckets)
    candidates = join_lookup(
        sort_keys_df, cutoff_buckets, ["_stratum", "_bucket"], "inner", max_strata
    )
    row_num = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket")
    )
    ranked_df = candidates.withColumn("place", row_num)
    return ranked_df.filter(F.col("place") == F.col("wanted")).select(
        "_stratum", F.col("_ticket").alias("_cut")
    )


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _validate_train_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the train share must lie between 0 and 1, got {fraction}")
