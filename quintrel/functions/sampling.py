"""Deterministic hash-based sampling, unaffected by partitioning or task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.1
HOLDOUT_SEED = 30


def is_held_out(
    row_id: Column, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED
) -> Column:
    """Return whether a row is in the test set, using the MD5 of 'seed:id' so other tools can reproduce the split."""
    if not 0 <= fraction < 1:
        raise ValueError("the held-out share must be at least 0 and below 1")
    threshold = min(round(fraction * 0x10000), 0xFFFF)
    return (
        F.md5(F.concat(F.lit(f"{seed}:"), row_id.cast("string"))) < f"{threshold:04x}"
    )


def deterministic_uniform(*columns: str | Column, seed: int = 0) -> Column:
    """Return a uniformly distributed value in [0, 1) that depends only on the columns and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
