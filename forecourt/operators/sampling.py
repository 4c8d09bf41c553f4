"""Hash-based sampling and splits, deterministic across reruns, retries and repartitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, least, lit, shiftrightunsigned, when, xxhash64

SEED = 42
HOLDOUT_FRACTION = 0.1
FOLDS = 5

# The pre-filter is expected to keep twice the sample size plus this margin, which limits the
# probability of keeping too few rows to about 1e-40.
_OVERSAMPLE_MARGIN = 100


def uniform_draw(keys: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the key columns and seed."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def sample(
    frame: DataFrame,
    n: int,
    keys: Sequence[str],
    out_of: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Uniformly sample exactly ``n`` rows, or all rows if there are fewer. Keys must be unique.

    Passing the total row count as ``out_of`` does not change the sample. It lets tasks pre-filter
    rows whose draw is too high to be selected, instead of each sending its top ``n`` to be merged.
    """
    draw = uniform_draw(keys, seed)
    if out_of:
        frame = frame.where(draw < (2 * n + _OVERSAMPLE_MARGIN) / out_of)
    return frame.orderBy(draw, *keys).limit(n)


def with_split(
    frame: DataFrame,
    key: str = "id",
    holdout_fraction: float = HOLDOUT_FRACTION,
    num_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``holdout`` flag and a 0-based ``fold`` for non-holdout rows.

    Both are derived from the key alone, so scrapes of one listing never leak across splits and
    assignments stay stable as the warehouse grows.
    """
    scaled_draw = (uniform_draw([key], seed) - holdout_fraction) / (
        1 - holdout_fraction
    )
    fold = least(floor(scaled_draw * num_folds), lit(num_folds - 1)).cast("int")
    return frame.withColumns(
        {"holdout": scaled_draw < 0, "fold": when(scaled_draw >= 0, fold)}
    )
