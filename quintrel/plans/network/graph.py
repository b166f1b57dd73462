"""The membership graph and the derived views shared by the network analyses."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.operators.graph.components import find_connected_components
from quintrel.operators.graph.projection import (
    CompactProjection,
    to_directed_edges,
    project_bipartite,
)
from quintrel.operators.graph.traversal import (
    ARCS_PER_SHARD,
    NODE_COLUMNS,
    Graph,
    shard_count,
)
from quintrel.operators.joins import lookup_join
from quintrel.runtime.concurrency import locked_cached_property
from quintrel.runtime.workspace import materialize

MEMBERSHIP_SCHEMA = "organisation string, member string"
ORGANISATION, MEMBER = "organisation", "member"
# Placeholder used in the source data for an organisation without members.
MISSING_MEMBER_PLACEHOLDER = "None"


class Component(NamedTuple):
    name: str | None
    nodes: int
    edges: int


def as_node(kind: str) -> list[Column]:
    """Return the `(kind, name)` columns that identify one endpoint of an edge.

    `kind` is part of the key because a member and an organisation may have the same name.
    """
    return [F.lit(kind).alias("kind"), F.col(kind).alias("name")]


class MembershipNetwork:
    """Undirected bipartite graph of organisations and members. Cached views are computed once, on first access."""

    def __init__(self, memberships: DataFrame, arcs_per_shard: int = ARCS_PER_SHARD):
        self.spark = memberships.sparkSession
        self.pairs = (
            memberships.select(ORGANISATION, MEMBER)
            .dropna()
            .filter(F.col(MEMBER) != MISSING_MEMBER_PLACEHOLDER)
            .distinct()
        )
        self._arcs_per_shard = arcs_per_shard

    @locked_cached_property
    def edges(self) -> DataFrame:
        """Edges as `(organisation, member, member_degree, anchor)`.

        `anchor` is the member's first organisation in sort order.
        """
        member_stats = self.pairs.groupBy(MEMBER).agg(
            F.count("*").alias("member_degree"), F.min(ORGANISATION).alias("anchor")
        )
        return materialize(lookup_join(self.pairs, member_stats, MEMBER, "inner"))

    @property
    def shared_edges(self) -> DataFrame:
        """Edges of members in multiple organisations. Most members are leaf nodes and do not affect connectivity."""
        return self.edges.filter(F.col("member_degree") > 1)

    def links(self, organisations: DataFrame | None = None) -> DataFrame:
        """Return `(organisation_a, organisation_b)` pairs that share a member, optionally limited to `organisations`."""
        edges = self.shared_edges
        if organisations is not None:
            edges = lookup_join(
                edges, organisations.select(ORGANISATION), ORGANISATION, "left_semi"
            )
        return project_bipartite(edges, ORGANISATION, MEMBER).toDF(
            "organisation_a", "organisation_b"
        )

    @locked_cached_property
    def projection(self) -> CompactProjection:
        """Compact representation of the `links` graph, used to find cliques and k-cores."""
        return CompactProjection.of(self.shared_edges, ORGANISATION, MEMBER)

    @locked_cached_property
    def organisations(self) -> DataFrame:
        """Organisation statistics as `(organisation, degree, leaves, anchored, component)`.

        Each connected component is labelled with its first organisation in sort order.
        """
        component_labels = find_connected_components(
            self.shared_edges.select(ORGANISATION, "anchor")
        ).toDF(ORGANISATION, "component")
        organisation_stats = self.edges.groupBy(ORGANISATION).agg(
            F.count("*").alias("degree"),
            F.count_if(F.col("member_degree") == 1).alias("leaves"),
            F.count_if(F.col("anchor") == F.col(ORGANISATION)).alias("anchored"),
        )
        component = F.coalesce("component", ORGANISATION)
        return materialize(
            organisation_stats.join(component_labels, ORGANISATION, "left").withColumn(
                "component", component
            )
        )

    @property
    def components(self) -> DataFrame:
        """Component sizes as `(component, component_nodes, component_edges)`.

        Each member is counted once, under its `anchor` organisation.
        """
        return self.organisations.groupBy("component").agg(
            F.sum(F.col("anchored") + 1).alias("component_nodes"),
            F.sum("degree").alias("component_edges"),
        )

    @locked_cached_property
    def main(self) -> Component:
        """The largest connected component by node count, with ties broken by ascending name."""
        largest = self.components.orderBy(
            F.desc("component_nodes"), "component"
        ).first()
        return Component(*largest) if largest else Component(None, 0, 0)

    @property
    def in_main(self) -> Column:
        return F.col("component") == F.lit(self.main.name)

    @property
    def nodes(self) -> DataFrame:
        """All nodes as `(kind, name, degree, component)`."""
        anchor_edges = self.edges.filter(F.col("anchor") == F.col(ORGANISATION))
        members = lookup_join(
            anchor_edges,
            self.organisations.select(ORGANISATION, "component"),
            ORGANISATION,
            "inner",
        )
        return self.organisations.select(
            *as_node(ORGANISATION), "degree", "component"
        ).union(members.select(*as_node(MEMBER), "member_degree", "component"))

    @locked_cached_property
    def main_edges(self) -> DataFrame:
        main_organisations = self.organisations.filter(self.in_main).select(
            ORGANISATION
        )
        return lookup_join(self.edges, main_organisations, ORGANISATION, "left_semi")

    @locked_cached_property
    def skeleton(self) -> Graph:
        """The largest component with leaf members contracted into their organisations.

        Node IDs are assigned in `(kind, name)` order.
        """
        shared_edges = self.main_edges.filter(F.col("member_degree") > 1)
        shared_members = shared_edges.filter(F.col("anchor") == F.col(ORGANISATION))
        nodes = materialize(
            self.organisations.filter(self.in_main)
            .select(*as_node(ORGANISATION), "degree", "leaves")
            .union(shared_members.select(*as_node(MEMBER), "member_degree", F.lit(0)))
            .orderBy("kind", "name")
            .withColumn("node", F.monotonically_increasing_id())
            .withColumn(
                "shards",
                shard_count(F.col("degree") - F.col("leaves"), self._arcs_per_shard),
            )
        )
        for kind in (ORGANISATION, MEMBER):
            node_lookup = (
                nodes.filter(F.col("kind") == kind)
                .select("name", F.struct(*NODE_COLUMNS))
                .toDF(kind, f"{kind}_end")
            )
            shared_edges = lookup_join(shared_edges, node_lookup, kind, "inner")
        return Graph.build(
            nodes,
            to_directed_edges(shared_edges.select("organisation_end", "member_end")),
            self.main.nodes,
        )

    def unfold(
        self, scores: DataFrame, score_col: str, leaf_score: Column
    ) -> DataFrame:
        """Expand `skeleton` node scores to all nodes of the largest component, as `(kind, name, <score_col>)`.

        `leaf_score` computes a contracted leaf member's score from its organisation's row.
        """
        scored_nodes = materialize(self.skeleton.nodes.join(scores, "node"))
        leaf_score_lookup = (
            scored_nodes.filter(F.col("kind") == ORGANISATION)
            .select("name", leaf_score)
            .toDF(ORGANISATION, score_col)
        )
        scored_leaves = lookup_join(
            self.edges.filter(F.col("member_degree") == 1),
            leaf_score_lookup,
            ORGANISATION,
            "inner",
        )
        return scored_nodes.select("kind", "name", score_col).union(
            scored_leaves.select(*as_node(MEMBER), score_col)
        )
