"""Feature extraction for domain names: concatenated bigram vectors and text encoder output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintrel.operators.vectors.embedding import (
    EncoderLoader,
    concatenate_vectors,
    encode_text,
)
from quintrel.operators.vectors.encoders import hashed_ngram_encoder
from quintrel.plans.domains.dataset import bigram_count, bigrams
from quintrel.runtime.sizing import repartition_if_small

VECTOR_DIMENSION = 3
VECTOR_EPOCHS = 20


def max_bigram_count(domains: DataFrame) -> int:
    """Return the maximum number of bigrams in any domain, which determines the embedding width."""
    return domains.agg(F.zeroifnull(F.max(bigram_count()))).first()[0]


def with_embedding(
    domains: DataFrame, vectors: DataFrame, sequence_length: int | None = None
) -> DataFrame:
    """Add a `features` column that concatenates `sequence_length` bigram vectors.

    `sequence_length` defaults to the bigram count of the longest domain, with a minimum of 1.
    """
    sequence_length = (
        max(max_bigram_count(domains), 1)
        if sequence_length is None
        else sequence_length
    )
    return concatenate_vectors(
        repartition_if_small(domains, "line_id"),
        "line_id",
        bigrams(),
        vectors,
        VECTOR_DIMENSION,
        sequence_length,
    )


def with_encoding(
    domains: DataFrame, load_encoder: EncoderLoader = hashed_ngram_encoder
) -> DataFrame:
    """Add a `features` column by applying the text encoder to `no_dots` only."""
    return repartition_if_small(domains, "line_id").withColumn(
        "features", encode_text(F.col("no_dots"), load_encoder)
    )
