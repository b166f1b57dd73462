"""Batch jobs over the chat event log, which is a Parquet table. The streaming jobs are in `quintrel.streaming`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.functions.sampling import is_held_out
from quintrel.operators.nested import append_entries, replace_entries
from quintrel.plans.assistant.action_model import (
    ActionModel,
    logged_actions,
    story_actions,
)
from quintrel.plans.assistant.answers import search_answers, search_patterns
from quintrel.plans.assistant.entities import entity_patterns
from quintrel.plans.assistant.entity_model import EntityTagger
from quintrel.plans.assistant.events import EVENT_ORDER, user_messages
from quintrel.plans.assistant.forms import (
    REVIEW_FORM,
    form_events,
    to_reviews,
    build_submissions,
)
from quintrel.plans.assistant.intent_model import IntentModel
from quintrel.plans.assistant.training_data import synonyms, training_examples
from quintrel.plans.assistant.wording import ngram_counts, ngram_vocabulary
from quintrel.plans.restaurants.directory import PatternSearch
from quintrel.runtime.sizing import create_local_dataframe
from quintrel.runtime.workspace import materialize
from quintrel.sources.definitions import read_definitions
from quintrel.sources.tables import write_once, write_table, write_tables


def load_definitions(spark: SparkSession, definitions: str, output: str) -> DataFrame:
    """Load a folder of YAML training files into the blocks table that the other assistant jobs read."""
    return write_table(read_definitions(spark, definitions), output)


def train_intents(
    spark: SparkSession, events: str, blocks: str, output: str
) -> DataFrame:
    """Train an intent model, save it, and score every message with the saved model.

    The model is fitted on the training examples and 90% of the labelled messages; `held_out` flags the holdout set.
    """
    definitions = spark.read.parquet(blocks)
    messages = user_messages(spark.read.parquet(events), "name").withColumn(
        "held_out", is_held_out(F.col("event_id"))
    )
    labelled = messages.filter("NOT held_out AND name IS NOT NULL").select(
        "text", F.col("name").alias("intent")
    )
    examples = (
        training_examples(definitions).select("text", "intent").unionByName(labelled)
    )
    IntentModel.fit(examples, entity_patterns(definitions)).save(
        spark, f"{output}/model"
    )
    return write_table(
        IntentModel.load(spark, f"{output}/model").score(messages.drop("name")),
        f"{output}/intents",
    )


def train_entity_tagger(
    spark: SparkSession, events: str, blocks: str, output: str
) -> DataFrame:
    """Train an entity tagger on the annotated examples, save it, and tag every message with the saved model."""
    definitions = spark.read.parquet(blocks)
    EntityTagger.fit(training_examples(definitions), entity_patterns(definitions)).save(
        spark, f"{output}/model"
    )
    messages = materialize(user_messages(spark.read.parquet(events)))
    tagged = EntityTagger.load(spark, f"{output}/model").tag(
        messages, synonyms(definitions)
    )
    return write_table(tagged, f"{output}/entities")


def train_action_model(
    spark: SparkSession, events: str, blocks: str, output: str
) -> DataFrame:
    """Train a next-action model, save it, and predict every logged action with the saved model.

    The model is fitted on the stories and the conversations of 90% of the senders; `held_out` flags the holdout set.
    """
    actions = logged_actions(spark.read.parquet(events)).withColumn(
        "held_out", is_held_out(F.col("sender_id"))
    )
    actions = materialize(actions)
    stories = story_actions(spark.read.parquet(blocks))
    ActionModel.fit(
        stories.union(actions.filter("NOT held_out").select(stories.columns))
    ).save(f"{output}/model")
    model_input = actions.selectExpr(
        "event_id", "held_out", "action AS logged_action", "form", "turns"
    )
    return write_table(
        ActionModel.load(spark, f"{output}/model").predict(model_input),
        f"{output}/predictions",
    )


def count_message_ngrams(spark: SparkSession, events: str, output: str) -> DataFrame:
    """Write the character n-gram counts of every message, and return the resulting vocabulary."""
    return ngram_vocabulary(
        write_table(ngram_counts(user_messages(spark.read.parquet(events))), output)
    )


def answer_searches(
    spark: SparkSession, events: str, blocks: str, restaurants: str, output: str
) -> DataFrame:
    """Write the answer to every cuisine or borough request, and the restaurants matching each distinct term."""
    answers, matches = search_answers(
        *map(spark.read.parquet, (events, blocks, restaurants))
    )
    return write_tables({"answers": answers, "matches": matches}, output)["answers"]


def search_by_patterns(
    spark: SparkSession,
    events: str,
    blocks: str,
    restaurants: str,
    output: str,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Treat every known term and user-entered name as a regex, and write the restaurants that each one matches.

    `extra` adds searches of the form 'field=pattern'. Malformed patterns are written to a separate table.
    """
    extra_patterns = create_local_dataframe(
        spark,
        [search.split("=", 1) for search in extra],
        "field string, pattern string",
    )
    patterns = (
        search_patterns(spark.read.parquet(events), spark.read.parquet(blocks))
        .union(extra_patterns)
        .distinct()
    )
    search = PatternSearch(spark.read.parquet(restaurants), patterns)
    return write_tables(
        {"matches": search.matches(), "malformed": search.malformed}, output
    )["matches"]


def store_reviews(
    spark: SparkSession,
    events: str,
    restaurants: str,
    output: str,
    replace: bool = False,
) -> DataFrame:
    """Write a restaurant snapshot including the reviews submitted in chat. Incomplete ones go to a separate table.

    New reviews are appended to the existing ones, or overwrite them if `replace` is set. The input snapshot is never
    modified and completed outputs are not rewritten, so an interrupted run is safe to retry.
    """
    documents = spark.read.parquet(restaurants)
    submissions = materialize(
        build_submissions(
            form_events(spark.read.parquet(events), documents, REVIEW_FORM),
            documents,
            REVIEW_FORM,
        )
    )
    merge_fn = replace_entries if replace else append_entries
    merged = materialize(
        merge_fn(
            documents, "reviews", to_reviews(submissions), "oid", "review", EVENT_ORDER
        )
    )
    write_once(submissions.filter(~F.col("complete")), f"{output}/incomplete")
    write_once(merged.select(documents.columns), f"{output}/restaurants")
    return merged
