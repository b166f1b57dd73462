"""Graph analysis of organisation memberships: connected components, centralities, paths, cliques and k-cores."""
