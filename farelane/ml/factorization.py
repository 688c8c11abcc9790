"""Implicit-feedback alternating least squares (Hu, Koren and Volinsky, ICDM 2008).

MLlib's ALS solver holds all pairs for a user or artist in a single task. Here the same normal
equations are built from joins and partial aggregations, so there is no limit on pairs per key. The
pairs are partitioned into blocks once, by user and by artist, and never reshuffled.

A regular id has all its pairs in one block, which receives the required factors and solves for it
locally. A hot key's pairs are partitioned by the other side's id, placing them where those factors
are sent anyway, so only its partial sums are shuffled (Chen, Shi, Chen and Chen, "PowerLyra",
EuroSys 2015).
"""

from __future__ import annotations

import contextlib
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.draws import normal
from farelane.operators.sizing import fits_broadcast
from farelane.scratch import Scratch, keep
from farelane.session import overridden
from farelane.sources.literal import from_rows
from farelane.workspace import cached

NUM_FACTORS = 10
ITERATIONS = 10
REGULARIZATION = 0.1
FACTOR_SCHEMA = "id int, features array<float>"

_SMALLEST_BLOCK = 20_000
_LARGEST_BLOCK = 2_000_000
# A task holds the aggregation state for every id in its block, about 600 bytes per id.
_IDS_PER_BLOCK = 200_000
# Above this many pairs per block an id is a hot key: their factors are larger than a row of sums.
_HOT_KEY_PAIRS = 16
# Allows a join on block and id to reuse partitioning by block alone.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

_FACTOR_COLUMNS = [f"factor_{i}" for i in range(NUM_FACTORS)]
_FACTOR_PRODUCTS = [
    f"{x} * {y}" for x, y in itertools.combinations_with_replacement(_FACTOR_COLUMNS, 2)
]


def factorize(pairs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Compute user and artist factors from user-artist pairs with a positive ``playcount``.

    Factors are initialized from a hash of each user id, so results don't depend on partitioning.
    """
    spark = pairs.sparkSession
    cardinalities = map(F.approx_count_distinct, ["user_id", "artist_id"])
    num_pairs, max_cardinality = pairs.agg(
        F.count("*"), F.greatest(*cardinalities)
    ).first()
    if not num_pairs:
        empty_factors = from_rows(spark, [], FACTOR_SCHEMA)
        return empty_factors, empty_factors
    initial_factors = [
        normal(["id", F.lit(i)], seed, deviation=NUM_FACTORS**-0.5)
        for i in range(NUM_FACTORS)
    ]
    user_ids = pairs.selectExpr("user_id AS id").distinct()
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_pairs // _SMALLEST_BLOCK
    )
    num_blocks = math.ceil(
        max(
            num_pairs / _LARGEST_BLOCK, max_cardinality / _IDS_PER_BLOCK, parallelism, 2
        )
    )
    with (
        Scratch(spark) as scratch,
        overridden(spark, _COPARTITION_JOIN_CONF),
        _partition_into_blocks(
            pairs, "artist_id", "user_id", num_blocks, scratch
        ) as artist_blocks,
        _partition_into_blocks(
            pairs, "user_id", "artist_id", num_blocks, scratch
        ) as user_blocks,
    ):
        user_factors = scratch.store(
            user_ids.withColumn(
                "features", F.array(initial_factors).cast("array<float>")
            )
        )
        for remaining in reversed(range(ITERATIONS)):
            store = scratch.store if remaining else keep
            artist_factors = store(_best_factors(artist_blocks, user_factors))
            user_factors = store(_best_factors(user_blocks, artist_factors))
    return user_factors, artist_factors


@dataclass(frozen=True)
class _Blocks:
    """(``id``, ``other``) pairs partitioned by ``block``, with a routing table of blocks per ``other``.

    An id's pairs span multiple blocks only if it is a hot key, flagged by the ``spread`` column.
    """

    pairs: DataFrame
    routes: DataFrame
    count: int

    def with_factors(self, others: DataFrame) -> DataFrame:
        """Join the other side's ``features``, sending them once to each block that needs them."""
        factors = others.toDF("other", "features")
        if fits_broadcast(factors):
            return self.pairs.join(F.broadcast(factors), "other")
        routed = self.routes.join(factors, "other", "left")
        routed = routed.select(*factors.columns, F.explode("blocks").alias("block"))
        block_factors = routed.repartitionById(self.count, "block")
        return self.pairs.join(block_factors.hint("shuffle_hash"), ["block", "other"])


@contextlib.contextmanager
def _partition_into_blocks(
    pairs: DataFrame, key: str, other_key: str, count: int, scratch: Scratch
) -> Iterator[_Blocks]:
    """Hash-partition pairs into blocks by ``key``, or by ``other_key`` for hot keys."""
    pairs = pairs.select(key, other_key, "playcount").toDF("id", "other", "playcount")
    # There are fewer than _LARGEST_BLOCK / _HOT_KEY_PAIRS hot keys, regardless of input size.
    hot_keys = (
        pairs.groupBy("id").count().where(F.col("count") > _HOT_KEY_PAIRS * count)
    )
    is_hot_key = F.col("count").isNotNull()
    block_id = F.pmod(
        F.xxhash64(F.when(is_hot_key, F.col("other")).otherwise(F.col("id"))), count
    )
    partitioned = pairs.join(F.broadcast(hot_keys), "id", "left")
    partitioned = partitioned.select(
        block_id.cast("int").alias("block"), is_hot_key.alias("spread"), *pairs.columns
    )
    partitioned = partitioned.repartitionById(count, "block")
    with cached(partitioned):
        # Joins can only use a cached DataFrame's partitioning once it has been materialized.
        partitioned.count()
        routes = partitioned.groupBy("other").agg(
            F.collect_set("block").alias("blocks")
        )
        # Spark reuses a shuffle across two consumers if it reads from files, but not from a cache.
        yield _Blocks(partitioned, scratch.store(routes), count)


def _unpack_factors(df: DataFrame) -> DataFrame:
    columns = [
        f"double(features[{i}]) AS {name}" for i, name in enumerate(_FACTOR_COLUMNS)
    ]
    return df.selectExpr("*", *columns)


def _weighted_sums(weight: str, terms: list[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({weight} * ({term}))' for term in terms)})")


def _best_factors(blocks: _Blocks, others: DataFrame) -> DataFrame:
    """Solve for each ``id``'s least-squares factors, holding the factors in ``others`` fixed."""
    # Treating all pairs as unobserved gives one Gram matrix for all ids; observed plays add to it.
    gram = np.array(
        _unpack_factors(others).agg(_weighted_sums("1", _FACTOR_PRODUCTS)).first()[0]
    )
    observed = _unpack_factors(blocks.with_factors(others))
    aggregates = (
        _weighted_sums("playcount", _FACTOR_PRODUCTS).alias("triangle"),
        _weighted_sums("(playcount + 1)", _FACTOR_COLUMNS).alias("target"),
        (F.count("*") * REGULARIZATION).alias("ridge"),
    )
    local_sums = (
        observed.where(~F.col("spread"))
        .groupBy("block", "id")
        .agg(*aggregates)
        .drop("block")
    )
    hot_key_sums = observed.where("spread").groupBy("id").agg(*aggregates)
    equations = local_sums.union(hot_key_sums)

    @F.pandas_udf("array<float>")
    def solve_normal_equations(
        triangle: pd.Series, target: pd.Series, ridge: pd.Series
    ) -> pd.Series:
        rows, columns = np.triu_indices(NUM_FACTORS)
        matrices = np.empty((len(target), NUM_FACTORS, NUM_FACTORS))
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            np.stack(triangle) + gram
        )
        matrices += ridge.to_numpy()[:, None, None] * np.eye(NUM_FACTORS)
        solutions = np.linalg.solve(matrices, np.stack(target)[..., None])
        return pd.Series(list(solutions[..., 0].astype(np.float32)))

    return equations.select(
        "id", solve_normal_equations("triangle", "target", "ridge").alias("features")
    )
