"""Network reports over a folder containing the `memberships` table.

Intermediate tables are written to the session's scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quintrel.plans.network.graph import MEMBER, ORGANISATION, MembershipNetwork
from quintrel.runtime.workspace import scratch_path
from quintrel.sources.tables import read_table, write_table


def _load_network(spark: SparkSession, folder: str) -> MembershipNetwork:
    return MembershipNetwork(read_table(spark, folder, "memberships"))


def organisation_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of organisations that share a member."""
    return _load_network(spark, folder).links()


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the node and edge counts of each connected component."""
    return _load_network(spark, folder).components
