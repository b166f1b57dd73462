"""Registry of the reports for all datasets, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quintrel.plans.assistant import queries as assistant
from quintrel.plans.domains import queries as domains
from quintrel.plans.flights import queries as flights
from quintrel.plans.markets import queries as markets
from quintrel.plans.network import queries as network
from quintrel.plans.restaurants import queries as restaurants
from quintrel.sources.tables import write_table

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (flights, domains, network, markets, restaurants, assistant)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run the named report on a folder of Parquet tables, writing the result to `output` if provided."""
    if name not in REPORTS:
        raise ValueError(
            f"there is no report {name!r}; choose one of {', '.join(REPORTS)}"
        )
    result = REPORTS[name](spark, tables)
    return write_table(result, output) if output else result
