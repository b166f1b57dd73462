"""Jobs and reports, with one package per dataset.

Every package has the same three layers: topic modules contain DataFrame transformations, `jobs` reads raw files
and writes results, and `queries` runs reports on a directory of Parquet tables. If a result can be expressed in
plain SQL, the package's `sql` directory holds an equivalent DuckDB query, and the tests compare the two.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def load_sql(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql`, recursively expanding each `{{package/name}}` include into a subquery."""
    template = (
        resources.files(f"{__name__}.{package}") / "sql" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(*match.groups())})", template)
