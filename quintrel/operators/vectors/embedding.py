"""Train token embeddings and encode token sequences and text as fixed-width feature vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from quintrel.operators.joins import lookup_join
from quintrel.operators.vectors.arrays import from_matrix, to_matrix
from quintrel.operators.vectors.skip_gram import fit_vectors
from quintrel.runtime.sizing import create_local_dataframe
from quintrel.runtime.workspace import materialize_with_aggregates

# Maps an array of texts to an embedding matrix with one row per text.
Encoder = Callable[[np.ndarray], np.ndarray]
EncoderLoader = Callable[[], Encoder]

MAX_BROADCAST_VALUES = 3_000_000


def train_skip_gram(
    sentences: DataFrame,
    dimension: int,
    epochs: int,
    partitions: int | None = None,
    window: int = 5,
    min_count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train skip-gram embeddings for tokens that occur at least `min_count` times in the `tokens` column.

    Returns `(token, occurrences, vector)`. Each epoch runs as `partitions` tasks, derived from the data size by
    default. The partition count does not affect the resulting vectors.
    """
    tokens = sentences.select(F.explode("tokens").alias("token"))
    vocab_df = (
        tokens.groupBy("token")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") >= min_count)
    )
    counts, metrics = materialize_with_aggregates(vocab_df, tokens=F.sum("occurrences"))
    if not metrics["tokens"]:
        return counts.withColumn("vector", F.lit(None).cast("array<float>"))
    vocabulary = counts.toArrow().sort_by("token")
    vectors = fit_vectors(
        sentences, vocabulary, dimension, epochs, window, seed, partitions
    )
    rows = zip(vocabulary["token"].to_pylist(), vectors.tolist())
    return counts.join(
        create_local_dataframe(
            sentences.sparkSession, rows, "token string, vector array<float>"
        ),
        "token",
    )


def concatenate_vectors(
    df: DataFrame,
    id_col: str,
    tokens: Column,
    vectors: DataFrame,
    dimension: int,
    seq_len: int,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Add `features`, the concatenated embeddings of each row's first `seq_len` tokens.

    Unknown tokens map to zeros and short sequences are zero-padded. The `(token, vector)` lookup table is broadcast to
    avoid a shuffle if it fits within `max_broadcast_values`; otherwise it is joined to the exploded tokens.
    """
    max_broadcast_rows = max_broadcast_values // dimension
    lookup = vectors.select("token", "vector").limit(max_broadcast_rows + 1).toArrow()
    tokens = F.slice(tokens, 1, seq_len)
    if lookup.num_rows > max_broadcast_rows:
        return _concatenate_by_join(df, id_col, tokens, vectors, dimension, seq_len)

    matrix = np.vstack(
        [to_matrix(lookup["vector"]).reshape(-1, dimension), np.zeros(dimension)]
    ).astype(np.float32)
    lookup_bc = df.sparkSession.sparkContext.broadcast(
        (lookup["token"].combine_chunks(), matrix)
    )

    @F.arrow_udf("array<float>")
    def embed_tokens(sequences: pa.Array) -> pa.Array:
        vocabulary, embeddings = lookup_bc.value
        indices = (
            pc.index_in(sequences.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        features = np.zeros((len(sequences), seq_len, dimension), np.float32)
        features[
            np.arange(seq_len)
            < sequences.value_lengths().fill_null(0).to_numpy()[:, None]
        ] = embeddings[indices]
        return from_matrix(features.reshape(len(sequences), seq_len * dimension))

    return df.withColumn("features", embed_tokens(tokens))


def _concatenate_by_join(
    df: DataFrame,
    id_col: str,
    tokens: Column,
    vectors: DataFrame,
    dimension: int,
    seq_len: int,
) -> DataFrame:
    matched_df = lookup_join(
        df.select(id_col, F.posexplode(tokens).alias("place", "token")),
        vectors,
        "token",
        "inner",
    )
    vector_maps = matched_df.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("place", "vector"))).alias("_found")
    )
    zeros = F.array_repeat(F.array_repeat(F.lit(0).cast("float"), dimension), seq_len)
    features = F.flatten(
        F.transform(zeros, lambda zero, pos: F.coalesce(F.col("_found")[pos], zero))
    )
    return df.join(vector_maps, id_col, "left").select(
        *df.columns, features.alias("features")
    )


def encode_text(
    text: Column, load_encoder: EncoderLoader, batch_size: int = 2048
) -> Column:
    """Embed each text with a pretrained encoder. `load_encoder` runs once per Python worker."""
    return predict_batch_udf(
        load_encoder, return_type=ArrayType(FloatType()), batch_size=batch_size
    )(text)
