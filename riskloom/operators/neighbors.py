"""Approximate nearest-neighbour search for the tickers with the most correlated recent returns.

The dot product of two mean-centred, unit-norm return series (profiles) is their correlation. Each profile is assigned
to the cell of its nearest random direction, and each query probes the cells from nearest to farthest. Because the
directions are random, the probability of finding a ticker within a given number of probes depends only on the
correlation. After each pass, a query's current top results therefore determine how many more cells to probe: few when
it has highly correlated neighbours, and most cells when it has none.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.aggregates import has_multiple_values
from riskloom.operators.keyed import latest_per_key
from riskloom.operators.risk import daily_returns
from riskloom.session import materialize
from riskloom.settings import SEED, TICKER_DATE_KEYS

# Target recall for a ticker exactly as correlated as the k-th neighbour found. Recall is higher for closer tickers.
RECALL = 0.9

# The correlations at which probe counts are simulated, and the number of random pairs sampled for each.
_CORRELATION_GRID = np.linspace(-1, 1, 41)
_SIMULATED_PAIRS = 2000
# Limits the size of the dot-product matrix that a task holds in memory.
_MATMUL_BATCH_ROWS = 256


def build_return_profiles(
    bars: DataFrame, calendar_ticker: str, days: int
) -> DataFrame:
    """Build a mean-centred, unit-norm return vector per ticker over the last ``days`` dates of ``calendar_ticker``.

    Tickers with missing or constant returns in that period are excluded.
    """
    calendar = (
        bars.filter(F.col("ticker") == calendar_ticker)
        .select("date")
        .orderBy(F.desc("date"))
    )
    dates = [row.date for row in calendar.take(days)]
    closes = bars.select(*TICKER_DATE_KEYS, "close")
    is_earlier = F.col("date") < F.lit(min(dates, default=None))
    # Only each ticker's last non-null close before the period is needed to compute the returns.
    prior_closes = latest_per_key(
        closes.filter(is_earlier).dropna(), ["ticker"], "date"
    )
    returns = (
        daily_returns(closes.filter(~is_earlier).union(prior_closes))
        .filter(F.col("date").isin(dates))
        .dropna()
    )
    series = returns.groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "returns_1d")))[
            "returns_1d"
        ].alias("returns"),
        F.avg("returns_1d").alias("mean"),
        F.sqrt(F.var_pop("returns_1d") * F.count("*")).alias("length"),
        ((F.count("*") == len(dates)) & has_multiple_values("returns_1d")).alias(
            "usable"
        ),
    )
    profile = F.transform(
        "returns", lambda value: F.try_divide(value - F.col("mean"), "length")
    )
    return series.filter("usable").select("ticker", profile.alias("profile"))


def find_most_correlated(
    profiles: DataFrame, k: int = 5, recall: float = RECALL, cell_size: int = 4096
) -> DataFrame:
    """Return each ticker's approximate top ``k`` neighbours, ranked, with the exact correlation of each pair.

    The number of cells is twice the cube root of the number of tickers: more cells would reduce comparisons but
    replicate each profile more often. ``cell_size`` limits task size and doesn't affect the result.
    """
    return search(profiles, k, recall, cell_size).drop("compared")


def search(profiles: DataFrame, k: int, recall: float, cell_size: int) -> DataFrame:
    """Return the rows of ``find_most_correlated``, with each ticker's comparison count in ``compared`` at rank 1."""
    profiles = materialize(profiles)
    num_tickers, days = profiles.agg(F.count("*"), F.max(F.size("profile"))).first()
    rng = np.random.default_rng(SEED)
    directions = _random_directions(
        rng, 2 * math.ceil(math.cbrt(num_tickers + 1)), days or 2
    )
    probe_counts = F.lit(_estimate_probe_counts(directions, recall, rng).tolist())
    queries = _with_ranked_cells(profiles, directions)

    # Ties are broken by ticker, so only the first k + 1 tickers with identical profiles can be returned as neighbours.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile").orderBy("ticker")
    )
    members = queries.select(
        "ticker",
        "profile",
        F.col("cells")[0].alias("cell"),
        duplicate_rank.alias("_copy"),
    )
    members = materialize(members.filter(F.col("_copy") <= k + 1).drop("_copy"))

    def keep_top_k(candidates: DataFrame) -> DataFrame:
        by_ticker = Window.partitionBy("ticker")
        rank = F.row_number().over(by_ticker.orderBy(F.desc("correlation"), "neighbor"))
        compared = F.when(rank == 1, F.sum("compared").over(by_ticker)).otherwise(0)
        return materialize(
            candidates.withColumns({"rank": rank, "compared": compared}).filter(
                F.col("rank") <= k
            )
        )

    def probe(tickers: DataFrame, offset: int, num_probes: Column) -> DataFrame:
        return _search_cells(
            tickers.withColumn("cells", F.slice("cells", offset + 1, num_probes)),
            members,
            k,
            cell_size,
        )

    top_k, offset = keep_top_k(probe(queries, 0, F.lit(1))), 1
    for max_probes in (len(directions) // 4 + 1, len(directions)):
        kth_correlation = F.when(F.count("*") == k, F.min("correlation"))
        grid_index = F.floor(
            (F.coalesce("last", F.lit(-1.0)) + 1) / 2 * (len(_CORRELATION_GRID) - 1)
        ).cast("int")
        num_probes = F.greatest(
            F.least(probe_counts[grid_index], F.lit(max_probes)) - offset, F.lit(0)
        )
        next_queries = queries.join(
            top_k.groupBy("ticker").agg(kth_correlation.alias("last")), "ticker", "left"
        )
        top_k, offset = (
            keep_top_k(
                probe(next_queries, offset, num_probes).unionByName(top_k.drop("rank"))
            ),
            max_probes,
        )
    return top_k.select("ticker", "rank", "neighbor", "correlation", "compared")


def _random_directions(rng: np.random.Generator, count: int, days: int) -> np.ndarray:
    directions = rng.normal(size=(count, days))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def _estimate_probe_counts(
    directions: np.ndarray, recall: float, rng: np.random.Generator
) -> np.ndarray:
    """Estimate the probes needed to reach ``recall`` at each grid correlation. The result is non-increasing."""
    query, orthogonal = (
        _random_directions(rng, _SIMULATED_PAIRS, directions.shape[1]) for _ in range(2)
    )
    orthogonal -= query * (query * orthogonal).sum(axis=1, keepdims=True)
    query, orthogonal = (
        query @ directions.T,
        orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True) @ directions.T,
    )

    def count_probes(correlation: float) -> int:
        neighbor_cell = (
            correlation * query + math.sqrt(1 - correlation**2) * orthogonal
        ).argmax(axis=1, keepdims=True)
        return np.quantile(
            (query >= np.take_along_axis(query, neighbor_cell, 1)).sum(axis=1),
            recall,
            method="higher",
        )

    probe_counts = [len(directions), *map(count_probes, _CORRELATION_GRID[1:])]
    return np.maximum.accumulate(probe_counts[::-1])[::-1]


def _to_profile_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack(batch["profile"].to_numpy(zero_copy_only=False))


def _with_ranked_cells(profiles: DataFrame, directions: np.ndarray) -> DataFrame:
    """Add ``cells``, an array of all cell IDs sorted from nearest to farthest."""

    def rank_cells(batches):
        for batch in filter(len, batches):
            ranked_cells = np.argsort(-_to_profile_matrix(batch) @ directions.T, axis=1)
            yield batch.append_column(
                "cells", pa.array(list(ranked_cells.astype(np.int32)))
            )

    return materialize(
        profiles.mapInArrow(
            rank_cells, "ticker string, profile array<double>, cells array<int>"
        )
    )


def _search_cells(
    queries: DataFrame, members: DataFrame, k: int, cell_size: int
) -> DataFrame:
    """Return each query's top ``k`` members from every tile of the cells listed in its ``cells`` column.

    A cell's queries and members are hashed into buckets of bounded size. Each pair of buckets (a tile) is
    processed separately, so a skewed cell is spread across many tasks.
    """
    queries = queries.select(
        "ticker", "profile", F.posexplode("cells").alias("visit", "cell")
    )

    def count_buckets(df: DataFrame, bucket_size: int, bucket_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / bucket_size).alias(f"{bucket_col}s")
        )

    # One row per cell, so this is small enough to broadcast.
    bucket_counts = count_buckets(queries, 4 * cell_size, "asker_part").join(
        count_buckets(members, 2 * cell_size, "member_part"), "cell"
    )

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        tile_exprs = (
            f"pmod(xxhash64(ticker), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0, {explode_col}s - 1)) AS {explode_col}",
        )
        return df.join(F.broadcast(bucket_counts), "cell").selectExpr(
            *df.columns, *tile_exprs
        )

    tiles = assign_tiles(queries, "asker_part", "member_part").unionByName(
        assign_tiles(members, "member_part", "asker_part"), allowMissingColumns=True
    )
    return tiles.groupBy("cell", "asker_part", "member_part").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k),
        "ticker string, neighbor string, correlation double, compared long",
    )


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    queries = tile.filter(tile["visit"].is_valid())
    members = tile.filter(tile["visit"].is_null()).sort_by("ticker")
    neighbor_indices = np.zeros((len(queries), k), int)
    correlations = np.full(neighbor_indices.shape, -np.inf)
    if len(queries) and len(members):
        query_matrix = _to_profile_matrix(queries)
        member_matrix = _to_profile_matrix(members).T
        index_by_ticker = {
            ticker: index for index, ticker in enumerate(members["ticker"].to_pylist())
        }
        self_indices = np.array(
            [
                index_by_ticker.get(ticker, -1)
                for ticker in queries["ticker"].to_pylist()
            ]
        )
        for start in range(0, len(queries), _MATMUL_BATCH_ROWS):
            batch = slice(start, start + _MATMUL_BATCH_ROWS)
            scores = query_matrix[batch] @ member_matrix
            rows = np.arange(len(scores))
            is_member = self_indices[batch] >= 0
            scores[rows[is_member], self_indices[batch][is_member]] = -np.inf
            for rank in range(k):
                best = scores.argmax(axis=1)
                neighbor_indices[batch, rank], correlations[batch, rank] = (
                    best,
                    scores[rows, best],
                )
                scores[rows, best] = -np.inf
    is_valid = np.isfinite(correlations)
    query_indices, rank = np.nonzero(is_valid)
    return pa.table(
        {
            "ticker": queries["ticker"].take(query_indices),
            "neighbor": members["ticker"].take(neighbor_indices[is_valid]),
            "correlation": correlations[is_valid].clip(-1, 1),
            "compared": np.where(rank == 0, len(members), 0),
        }
    )
