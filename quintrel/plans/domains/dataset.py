"""The labelled domain dataset. Most steps take it as `domains`: `(line_id, family, label, domain, no_dots)`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.functions.sampling import is_held_out
from quintrel.functions.text import char_ngrams
from quintrel.operators.joins import lookup_join
from quintrel.operators.learning.examples import MAX_CLASSES, with_stratified_fold
from quintrel.operators.ordering import with_row_number
from quintrel.runtime.sizing import collect_bounded
from quintrel.sources.delimited import read_csv

LEGITIMATE_LABEL = "legit"
DGA_LABEL = "dga"
DATASET_SCHEMA = "line_id bigint, label int, label_multiclass string, class_code int, domain string, no_dots string, bigrams string"


def labelled_names(lines: DataFrame) -> DataFrame:
    """Parse `(line_id, path, value)` rows into labelled domains, skipping empty lines.

    The family is the first directory in the path. Label 1 marks an algorithmically generated (DGA) domain.
    """
    family = F.substring_index("path", "/", 1)
    return lines.filter(F.col("value") != "").select(
        "line_id",
        family.alias("family"),
        (family != LEGITIMATE_LABEL).cast("int").alias("label"),
        F.col("value").alias("domain"),
        F.replace("value", F.lit("."), F.lit("")).alias("no_dots"),
    )


def read_domains(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled domains from a CSV export of `as_dataset`."""
    dataset = read_csv(spark, path, DATASET_SCHEMA).fillna({"no_dots": ""})
    return dataset.select(
        "line_id",
        F.col("label_multiclass").alias("family"),
        "label",
        "domain",
        "no_dots",
    )


def bigrams() -> Column:
    return char_ngrams(F.col("no_dots"), 2)


def bigram_count() -> Column:
    return F.greatest(F.length("no_dots") - 1, F.lit(0))


def split_corpus_line(line: Column) -> Column:
    """Split a corpus line into bigrams by position, since a bigram may itself contain a space."""
    return F.regexp_extract_all(line, F.lit("(?s)(..) ?"), 1)


def families(domains: DataFrame) -> list[str]:
    """Return class names indexed by class code: 'legit' is always 0, and other families follow in code point order."""
    distinct_families = {
        row["family"]
        for row in collect_bounded(
            domains.select("family").distinct(), MAX_CLASSES, "families"
        )
    }
    return [LEGITIMATE_LABEL, *sorted(distinct_families - {LEGITIMATE_LABEL})]


def class_code(classes: Sequence[str]) -> Column:
    return (F.array_position(F.lit(list(classes)), F.col("family")) - 1).cast("int")


def class_name(code_col: str, classes: Sequence[str]) -> Column:
    return F.get(F.lit(list(classes)), F.col(code_col).cast("int"))


def as_dataset(domains: DataFrame) -> DataFrame:
    """Convert `domains` to `DATASET_SCHEMA`, adding class codes and space-separated bigrams."""
    family_codes = with_row_number(
        domains.filter(F.col("family") != LEGITIMATE_LABEL).select("family").distinct(),
        [],
        ["family"],
    )
    return lookup_join(domains, family_codes, "family").select(
        "line_id",
        "label",
        F.col("family").alias("label_multiclass"),
        F.zeroifnull("rank").cast("int").alias("class_code"),
        "domain",
        "no_dots",
        F.array_join(bigrams(), " ").alias("bigrams"),
    )


def with_split(domains: DataFrame, *stratify_cols: str) -> DataFrame:
    """Flag a deterministic 10% holdout as `held_out` and assign the remaining rows to stratified folds.

    Adds one `<column>_fold` column for each of `stratify_cols`.
    """
    domains = domains.withColumn("held_out", is_held_out(F.col("line_id")))
    for stratify_col in stratify_cols:
        domains = with_stratified_fold(
            domains, stratify_col, "line_id", f"{stratify_col}_fold"
        )
    return domains
