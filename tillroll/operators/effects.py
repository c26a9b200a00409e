"""Ridge regression on two sets of group effects, either of which may be too large to collect."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import skew_join
from tillroll.sources.outputs import materialize

# Target number of cells, or distinct (group, nuisance) pairs, in the block solved by one task.
CELLS_PER_BLOCK = 1_000_000

_BLOCK_TOLERANCE = 1e-13


def adjusted_means(
    rows: DataFrame,
    group: str,
    nuisance: str,
    value: str,
    penalty: float,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return ``count`` and ``adjusted_mean`` of ``value`` per ``group``, net of ``nuisance``.

    Fits ``value = mean + group effect + nuisance effect`` by least squares, with a positive L2
    ``penalty`` on the effects. The nuisance effects are eliminated, and the reduced system is
    solved by conjugate gradients with every vector materialized as a table. A block Jacobi
    preconditioner solves each block of groups exactly, so only coupling between blocks requires
    further iterations.

    Iterates until every result's error bound is within ``tolerance``, which is relative to the
    mean if its magnitude exceeds 1. There is no iteration limit.
    """
    # Notation: A is the system matrix, r the residual, z the preconditioned residual and p the
    # search direction. The columns "guess", "reaction" and "response" hold z, Az and Ap.
    count, effect, residual, z = map(F.col, ["count", "effect", "residual", "guess"])
    cell_sums = materialize(
        rows.groupBy(
            F.col(group).alias("group"), F.col(nuisance).alias("nuisance")
        ).agg(
            F.count("*").alias("count"), F.sum(F.col(value).cast("double")).alias("sum")
        ),
        "effect-sums",
    )
    num_cells, mean = cell_sums.agg(
        F.count("*"), F.zeroifnull(F.sum("sum") / F.sum(count))
    ).first()
    cells = materialize(
        _assign_blocks(cell_sums, mean, penalty, num_cells), "effect-cells"
    )
    groups = materialize(
        cells.groupBy("group", "block").agg(
            F.count("*").alias("cells"),
            F.sum(count).alias("count"),
            F.sum("unexplained").alias("residual"),
            (penalty + F.sum(count * penalty / F.col("load"))).alias("row_sum"),
        ),
        "effects",
    )
    # Exclude the cells of oversized groups from the block solves; the outer iterations handle them.
    oversized_groups = groups.filter(F.col("cells") > CELLS_PER_BLOCK).select("group")
    preconditioner_cells = skew_join(cells, oversized_groups, "group", "left_anti")

    state = groups.withColumns(
        dict.fromkeys(["effect", "direction", "response"], F.lit(0.0))
    )
    # The system is diagonally dominant, so this bounds the error of each individual effect.
    error_bound = F.zeroifnull(F.max(F.abs(residual) / F.col("row_sum")))
    curvature = math.inf
    while not state.agg(error_bound).first()[0] <= tolerance * max(1.0, abs(mean)):
        state = materialize(
            _apply_preconditioner(state, preconditioner_cells, penalty), "effects"
        )
        state = materialize(
            _with_matrix_vector_product(state, cells, penalty), "effects"
        )
        z_dot_r, z_dot_az, z_dot_ap = state.agg(
            *[F.sum(z * F.col(name)) for name in ("residual", "reaction", "response")]
        ).first()
        beta = -z_dot_ap / curvature
        curvature = z_dot_az + beta * z_dot_ap
        if not (z_dot_r > 0 and 0 < curvature < math.inf):
            raise ArithmeticError(
                "the effects cannot be refined further in floating point"
            )
        alpha = z_dot_r / curvature
        direction = z + beta * F.col("direction")
        ap = F.col("reaction") + beta * F.col("response")
        updates = {
            "effect": effect + alpha * direction,
            "residual": residual - alpha * ap,
        }
        state = state.withColumns(updates | {"direction": direction, "response": ap})
        state = state.drop("guess", "reaction")
    adjusted_mean = (mean + effect).alias("adjusted_mean")
    return state.select(F.col("group").alias(group), "count", adjusted_mean)


def _assign_blocks(
    cell_sums: DataFrame, mean: float, penalty: float, size: int
) -> DataFrame:
    """Assign each cell to a ``block`` by range partitioning on its group.

    Also adds ``load``, the penalised row count of the cell's nuisance level, and ``unexplained``,
    the cell's contribution to the initial residual.
    """
    deviation = F.col("sum") - mean * F.col("count")
    nuisance_totals = cell_sums.groupBy("nuisance").agg(
        (F.sum("count") + float(penalty)).alias("load"),
        F.sum(deviation).alias("deviation"),
    )
    residual = deviation - F.col("count") * F.col("deviation") / F.col("load")
    return (
        skew_join(cell_sums, nuisance_totals, "nuisance")
        .select("group", "nuisance", "count", "load", residual.alias("unexplained"))
        .repartitionByRange(max(1, math.ceil(size / CELLS_PER_BLOCK)), "group")
        .withColumn("block", F.spark_partition_id())
    )


def _apply_preconditioner(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add the preconditioned residual as ``guess`` by solving each block independently."""

    def solve_block(groups: pa.Table, block_cells: pa.Table) -> pa.Table:
        groups = groups.sort_by("group")
        group_idx = np.searchsorted(
            groups["group"].to_numpy(), block_cells["group"].to_numpy()
        )
        _, nuisance_idx = np.unique(
            block_cells["nuisance"].to_numpy(), return_inverse=True
        )
        counts = block_cells["count"].to_numpy()
        penalised_counts = block_cells["load"].to_numpy()
        diagonal = groups["count"].to_numpy() + penalty
        residual = groups["residual"].to_numpy()
        threshold = _BLOCK_TOLERANCE * abs(residual).max()
        solution = np.zeros(len(groups))
        direction = 0.0
        norm_sq = math.inf
        while abs(residual).max() > threshold:
            previous_norm_sq = norm_sq
            norm_sq = (residual**2 / diagonal).sum()
            direction = residual / diagonal + norm_sq / previous_norm_sq * direction
            nuisance_means = (
                np.bincount(nuisance_idx, counts * direction[group_idx])[nuisance_idx]
                / penalised_counts
            )
            ap = diagonal * direction - np.bincount(
                group_idx, counts * nuisance_means, len(groups)
            )
            alpha = norm_sq / (direction * ap).sum()
            solution = solution + alpha * direction
            residual = residual - alpha * ap
        return groups.append_column("guess", pa.array(solution))

    cells_by_block = cells.select(
        "block", "group", "nuisance", "count", "load"
    ).groupBy("block")
    schema = state.withColumn("guess", F.lit(None).cast("double")).schema
    return (
        state.groupBy("block").cogroup(cells_by_block).applyInArrow(solve_block, schema)
    )


def _with_matrix_vector_product(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``reaction``, the product of the system matrix and the ``guess`` vector."""

    def join_and_sum(
        vector: DataFrame, join_key: str, group_key: str, value: Column
    ) -> DataFrame:
        joined = skew_join(cells, vector, join_key)
        return joined.groupBy(group_key).agg(
            F.sum(F.col("count") * value).alias("received")
        )

    input_vector = state.select("group", "guess")
    nuisance_means = join_and_sum(
        input_vector, "group", "nuisance", F.col("guess") / F.col("load")
    )
    corrections = join_and_sum(nuisance_means, "nuisance", "group", F.col("received"))
    product = (F.col("count") + penalty) * F.col("guess") - F.col("received")
    return (
        state.join(corrections, "group")
        .withColumn("reaction", product)
        .drop("received")
    )
