"""Exploratory statistics per domain family: length distributions and embedding moments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.distributions import frequencies, kernel_density, vector_moments
from quintrel.plans.domains.dataset import bigram_count
from quintrel.plans.domains.features import (
    VECTOR_DIMENSION,
    max_bigram_count,
    with_embedding,
)


def _lengths(domains: DataFrame) -> DataFrame:
    return domains.select("family", bigram_count().alias("bigram_count"))


def length_profile(domains: DataFrame) -> DataFrame:
    return frequencies(_lengths(domains), "bigram_count", ["family"]).withColumnRenamed(
        "count", "domains"
    )


def length_density(domains: DataFrame) -> DataFrame:
    return kernel_density(_lengths(domains), "bigram_count", ["family"])


def feature_moments(domains: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the mean, population variance and standard deviation per family and embedding dimension.

    Padded positions are included as zeros.
    """
    sequence_length = max_bigram_count(domains)
    moments = vector_moments(
        with_embedding(domains, vectors, max(sequence_length, 1)),
        "features",
        ["family"],
    )
    return (
        moments.select(
            "family",
            "count",
            F.posexplode(F.arrays_zip("mean", "variance")).alias(
                "dimension", "moments"
            ),
        )
        .filter(F.col("dimension") < sequence_length * VECTOR_DIMENSION)
        .select("family", "dimension", F.col("count").alias("domains"), "moments.*")
        .withColumn("deviation", F.sqrt("variance"))
    )
