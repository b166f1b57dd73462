"""Word, character n-gram and token shape features. Per-message features are computed without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.text import (
    is_digits,
    is_lower,
    is_title,
    is_upper,
    tokens,
    word_ngrams,
)
from quintrel.operators.joins import lookup_join

MAX_NGRAM_LENGTH = 4
LETTER_CASES = {"lower": is_lower, "upper": is_upper, "title": is_title}


def words(text: Column) -> Column:
    return tokens(F.lower(text))


def ngrams(text: Column) -> Column:
    return F.flatten(
        F.transform(words(text), lambda word: word_ngrams(word, MAX_NGRAM_LENGTH))
    )


def _term_counts(messages: DataFrame, terms: Column, output_col: str) -> DataFrame:
    """Compute term frequencies within each row by run-length encoding its sorted terms."""
    sorted_terms = F.col("ordered")
    run_starts = F.transform(
        sorted_terms,
        lambda term, index: F.when(
            ~term.eqNullSafe(F.get(sorted_terms, index - 1)), index
        ),
    )
    boundaries = F.col("edges")
    runs = F.zip_with(
        F.slice(boundaries, 1, F.size(boundaries) - 1),
        F.slice(boundaries, 2, F.size(boundaries) - 1),
        lambda start, end: F.struct(
            sorted_terms[start].alias(output_col), (end - start).alias("occurrences")
        ),
    )
    return (
        messages.withColumn("ordered", F.sort_array(terms))
        .withColumn(
            "edges", F.array_append(F.array_compact(run_starts), F.size(sorted_terms))
        )
        .select("event_id", F.inline(runs))
    )


def word_counts(messages: DataFrame) -> DataFrame:
    """Return `(event_id, word, occurrences, messages)`, where `messages` is the word's document frequency."""
    message_words = messages.select(
        F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    )
    document_frequencies = message_words.groupBy("word").agg(
        F.count("*").alias("messages")
    )
    counts = _term_counts(messages, words(F.col("text")), "word")
    return lookup_join(counts, document_frequencies, "word").select(
        "event_id", "word", "occurrences", "messages"
    )


def ngram_counts(messages: DataFrame) -> DataFrame:
    """Return `(event_id, ngram, occurrences)` for the within-word character n-grams of each message."""
    return _term_counts(messages, ngrams(F.col("text")), "ngram")


def ngram_vocabulary(counts: DataFrame) -> DataFrame:
    return counts.groupBy("ngram").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("messages")
    )


def token_shapes(messages: DataFrame) -> DataFrame:
    """Return one row per token, with its position, digit and case flags, and its neighbours' case flags."""
    token_array = F.col("tokens")
    context_windows = F.transform(
        token_array,
        lambda token, index: F.struct(
            index.alias("position"),
            token.alias("token"),
            F.get(token_array, index - 1).alias("before"),
            F.get(token_array, index + 1).alias("after"),
        ),
    )
    case_flags = [
        predicate(F.col(token_col)).alias(f"{prefix}_{case}")
        for prefix, token_col in (
            ("is", "token"),
            ("prev", "before"),
            ("next", "after"),
        )
        for case, predicate in LETTER_CASES.items()
    ]
    return (
        messages.withColumn("tokens", tokens(F.col("text")))
        .select("event_id", F.inline(context_windows))
        .select(
            "event_id",
            "position",
            "token",
            F.col("before").isNull().alias("is_first"),
            F.col("after").isNull().alias("is_last"),
            is_digits(F.col("token")).alias("is_digit"),
            *case_flags,
        )
    )
