"""Command-line interface: `python -m quintrel <job> --<parameter> <value> ...`.

A job is a function that takes a SparkSession followed by its own parameters. CLI options are generated from its
signature and help text from its docstring.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from quintrel.operators.vectors.embedding import EncoderLoader
from quintrel.plans.assistant import jobs as assistant
from quintrel.plans.domains import jobs as domains
from quintrel.plans.flights import jobs as flights
from quintrel.plans.markets import jobs as markets
from quintrel.plans.network import jobs as network
from quintrel.plans.reports import report
from quintrel.plans.restaurants import jobs as restaurants
from quintrel.runtime.session import build_session
from quintrel.runtime.workspace import clear_scratch, shared_folder
from quintrel.streaming.bookings import take_bookings
from quintrel.streaming.domains import score_lists
from quintrel.streaming.ranking import follow_ranking
from quintrel.streaming.sessions import follow_sessions
from quintrel.streaming.slots import follow_slots

JOBS: Sequence[Callable[..., DataFrame]] = (
    flights.clean_flights,
    domains.build_dataset,
    domains.train_vectors,
    domains.profile_families,
    domains.compare_detectors,
    domains.compare_family_classifiers,
    domains.tune_classifiers,
    domains.train_forest,
    domains.cluster_by_means,
    domains.cluster_by_density,
    network.study_network,
    markets.study_indices,
    restaurants.load_restaurants,
    restaurants.load_reservations,
    restaurants.merge_capacities,
    restaurants.find_restaurants,
    assistant.load_definitions,
    assistant.train_intents,
    assistant.train_entity_tagger,
    assistant.train_action_model,
    assistant.count_message_ngrams,
    assistant.answer_searches,
    assistant.search_by_patterns,
    assistant.store_reviews,
    follow_sessions,
    follow_slots,
    follow_ranking,
    take_bookings,
    score_lists,
    report,
)

# Maps a parameter's type annotation to its `add_argument` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    EncoderLoader: {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quintrel", description="Run one job and show the start of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session(f"quintrel {job.__name__}")
    # Fail fast when running on a cluster without a shared folder.
    shared_folder(spark)
    try:
        job(spark, **options).show()
    finally:
        clear_scratch(spark)
