"""Graph algorithms built on iterative joins and aggregations. Each iteration is materialized to the shared directory."""
