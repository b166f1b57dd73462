"""Domain name reports over a folder containing the `domain_lists` and `token_vectors` tables.

Intermediate models and tables are written to the session's scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from quintrel.operators.ordering import top_n_per_group
from quintrel.operators.vectors import kmeans
from quintrel.operators.vectors.cells import CellIndex
from quintrel.operators.vectors.embedding import EncoderLoader
from quintrel.plans.domains.classification import (
    build_detection_task,
    build_family_task,
    predict_families,
)
from quintrel.plans.domains.dataset import bigram_count, labelled_names, with_split
from quintrel.plans.domains.features import (
    VECTOR_DIMENSION,
    max_bigram_count,
    with_embedding,
    with_encoding,
)
from quintrel.plans.domains.profiles import length_density
from quintrel.runtime.sizing import create_local_dataframe
from quintrel.runtime.workspace import (
    materialize,
    scratch_path,
    short_lived_shuffles,
    temporary_tables,
)
from quintrel.sources.tables import read_table, table_path, write_table
from quintrel.sources.vectors import parse_vectors

NEIGHBOURS = 5
ELBOW_RANGE = range(1, 11)
DENSITY_RADIUS = 3.0
DENSITY_MIN_SAMPLES = 106


def _read_domains(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_names(read_table(spark, folder, "domain_lists"))


def _read_domains_and_vectors(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return _read_domains(spark, folder), parse_vectors(
        read_table(spark, folder, "token_vectors"), VECTOR_DIMENSION
    )


def embed_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Embed each domain as its concatenated bigram vectors, padded to the length of the longest domain."""
    domains, vectors = _read_domains_and_vectors(spark, folder)
    embedded = with_embedding(domains, vectors, max_bigram_count(domains))
    return embedded.select(
        "line_id", "family", bigram_count().alias("bigram_count"), "features"
    )


def domain_length_density(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a kernel density estimate of domain length for each family."""
    return length_density(_read_domains(spark, folder))


def split_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 10% of the domains and split the rest into five folds, stratified separately by family and by label."""
    return with_split(
        _read_domains(spark, folder).select("line_id", "family", "label"),
        "family",
        "label",
    )
