"""Embed signers in a two-dimensional political space using correspondence analysis.

Each bill is positioned at the mean of its signers, and each signer at the mean of their bills.
Iterating from a random initialisation converges to the dominant directions that separate signers.
Bills are partitioned into blocks, and each iteration shuffles a signer's position to the blocks
containing their bills. Only a small square matrix over the directions is collected to the driver.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.operators.signatures import get_primary_blocs, signatures
from pagemill.sources.tables import read_table
from pagemill.workspace import IterationCheckpointer, materialize, measure

# Tracking more directions than the output needs speeds up convergence of the top two.
_DIRECTION_COLUMNS = [f"direction_{i}" for i in range(16)]
# Pseudo-count of bills at the origin, added to every signer. Without it, a small group that only
# co-signs internally would dominate an entire axis.
_SHRINKAGE = 5
_STEPS_PER_PLAN = 3
# Approximate number of signatures that a task processes at a time.
_SIGNATURES_PER_BLOCK = 250_000


def embed_signers(bill_signers: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute `x` and `y` for each `firmante` who shares an `expediente` with another signer.

    Stops when the relative change in both axes' eigenvalues between checks is within `tolerance`.
    """
    blocks = _BillBlocks(bill_signers)
    initial_coords = (
        (F.xxhash64("firmante", F.lit(name)) / 2.0**63).alias(name)
        for name in _DIRECTION_COLUMNS
    )
    checkpointer = IterationCheckpointer()
    prev_eigenvalues = np.inf
    positions = blocks.step(
        blocks.signers.select("firmante", "blocks", *initial_coords)
    )
    while True:
        for _ in range(_STEPS_PER_PLAN):
            positions = blocks.step(positions)
        positions, _ = checkpointer.measure(positions)
        # The dominant directions retain the most variance from signers to bills.
        # The first is the trivial component shared by all signers, so it is skipped.
        bills = blocks.place_bills(positions)
        eigenvalues, axes = _solve_generalised_eigenproblem(
            _second_moments(positions), _second_moments(bills)
        )
        positions = positions.select(
            "firmante", "blocks", *map(_project_onto_axis, axes, _DIRECTION_COLUMNS)
        )
        if np.allclose(prev_eigenvalues, eigenvalues[1:3], rtol=tolerance):
            return positions.select("firmante", *_DIRECTION_COLUMNS[1:3]).toDF(
                "firmante", "x", "y"
            )
        prev_eigenvalues = eigenvalues[1:3]


def build_signer_map(signers: DataFrame) -> DataFrame:
    """Return each signer's coordinates, with their bill count and primary bloc for context.

    Signers of the same bills are close together; blocs do not affect the embedding. The axes are
    scaled to unit variance, and signers who never co-signed a bill are placed at the origin.
    """
    bill_signers = signatures(signers)
    return (
        bill_signers.groupBy("firmante")
        .agg(F.count("*").alias("n_bills"))
        .join(embed_signers(bill_signers).hint("merge"), "firmante", "left")
        .join(get_primary_blocs(signers).hint("merge"), "firmante")
        .fillna(0.0)
        .select("firmante", "x", "y", "n_bills", "bloque")
    )


def signer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_signer_map` on the signers in `data_dir`."""
    return build_signer_map(read_table(spark, data_dir, "bill_signers"))


class _BillBlocks:
    """Co-signed bills partitioned into blocks, with a routing table from signers to blocks."""

    def __init__(self, bill_signers: DataFrame):
        signer_lists = bill_signers.groupBy("expediente").agg(
            F.collect_list("firmante").alias("names")
        )
        cosigned, metrics = measure(
            signer_lists.filter(F.size("names") > 1), n=F.sum(F.size("names"))
        )
        parallelism = bill_signers.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(parallelism, (metrics["n"] or 0) // _SIGNATURES_PER_BLOCK + 1)
        # Co-locate bills with the same signers so that each position is shuffled to few blocks.
        partitioned = cosigned.repartitionByRange(
            n_blocks, F.array_min("names"), "expediente"
        )
        self.bills = materialize(
            partitioned.select(F.spark_partition_id().alias("block"), "names")
        )
        signer_blocks = self.bills.select("block", F.explode("names").alias("firmante"))
        weight = (F.count("*") + _SHRINKAGE).alias("weight")
        self.signers = materialize(
            signer_blocks.groupBy("firmante").agg(
                weight, F.collect_set("block").alias("blocks")
            )
        )

    def step(self, positions: DataFrame) -> DataFrame:
        """Return each signer's `weight`, `blocks` and new position at the mean of their bills."""
        partial_sums = self._in_blocks(positions, by_signer=True)
        sums = partial_sums.groupBy("firmante").agg(
            *(F.sum(name).alias(name) for name in _DIRECTION_COLUMNS)
        )
        means = {name: F.col(name) / F.col("weight") for name in _DIRECTION_COLUMNS}
        return sums.join(self.signers.hint("merge"), "firmante").withColumns(means)

    def place_bills(self, positions: DataFrame) -> DataFrame:
        """Return each bill's `weight` and its position at the mean of its signers."""
        return self._in_blocks(positions, by_signer=False)

    def _in_blocks(self, positions: DataFrame, by_signer: bool) -> DataFrame:
        """Compute bill positions or, if `by_signer`, their sums per signer within each block."""

        # Nested so that it is pickled by value and shipped with the tasks.
        def aggregate_block(bills: pa.Table, coords: pa.Table) -> pa.Table:
            sizes = pc.list_value_length(bills["names"]).to_numpy()
            bill_idx = np.repeat(np.arange(len(sizes)), sizes)
            signer_idx = pc.index_in(
                pc.list_flatten(bills["names"]), coords["firmante"]
            ).to_numpy()
            columns = (
                {"firmante": coords["firmante"]}
                if by_signer
                else {"weight": sizes * 1.0}
            )
            for name in _DIRECTION_COLUMNS:
                means = (
                    np.bincount(bill_idx, coords[name].to_numpy()[signer_idx]) / sizes
                )
                columns[name] = (
                    np.bincount(signer_idx, means[bill_idx]) if by_signer else means
                )
            return pa.table(columns)

        block_positions = positions.select(
            F.explode("blocks").alias("block"), "firmante", *_DIRECTION_COLUMNS
        )
        first_field = "firmante string" if by_signer else "weight double"
        schema = ", ".join(
            [first_field, *(f"{name} double" for name in _DIRECTION_COLUMNS)]
        )
        # Re-alias to avoid ambiguity with the same columns in the query plan of `positions`.
        grouped_bills = self.bills.toDF("block", "names").groupBy("block")
        return grouped_bills.cogroup(block_positions.groupBy("block")).applyInArrow(
            aggregate_block, schema
        )


def _second_moments(points: DataFrame) -> np.ndarray:
    """Compute the weighted second-moment matrix of the direction columns."""
    rows = points.select(
        "*", F.posexplode(F.array(*_DIRECTION_COLUMNS)).alias("row", "value")
    )
    products = (
        F.expr(f"sum(weight * value * {name}) / sum(weight)")
        for name in _DIRECTION_COLUMNS
    )
    matrix = np.zeros((len(_DIRECTION_COLUMNS), len(_DIRECTION_COLUMNS)))
    for row, *values in rows.groupBy("row").agg(*products).collect():
        matrix[row] = values
    return matrix


def _solve_generalised_eigenproblem(
    signer_moments: np.ndarray, bill_moments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the generalised eigenvalues and eigenvectors, zero-padded for rank-deficient data."""
    variances, axes = np.linalg.eigh(signer_moments)
    is_nonzero = variances > 1e-10 * variances[-1]
    whitening = axes[:, is_nonzero] / np.sqrt(variances[is_nonzero])
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ bill_moments @ whitening)
    eigenvectors = (whitening @ rotation).T[::-1]
    oriented = eigenvectors * np.sign(eigenvectors.sum(axis=1, keepdims=True))
    padding = (0, len(signer_moments) - len(eigenvalues))
    return np.pad(eigenvalues[::-1], padding), np.pad(oriented, [padding, (0, 0)])


def _project_onto_axis(axis: np.ndarray, name: str) -> Column:
    terms = (
        f"{coef}D * {direction}"
        for direction, coef in zip(_DIRECTION_COLUMNS, axis, strict=True)
    )
    return F.expr(" + ".join(terms)).alias(name)
