"""Token vectors in word2vec text format: a 'count dimension' header, then one 'token v1 v2 ...' line per token."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.functions.numbers import DECIMAL_PATTERN, is_finite
from quintrel.functions.text import tokens
from quintrel.sources.lines import read_numbered_lines

# Fields are whitespace-delimited. If any token contains whitespace, all are URL-encoded and the header is marked.
_URL_ENCODED_MARKER = " url-encoded"


def read_vectors(spark: SparkSession, path: str, dimension: int) -> DataFrame:
    """Read `(token, vector)` rows from a vector file or a directory written by `write_vectors`."""
    return parse_vectors(read_numbered_lines(spark, path), dimension)


def parse_vectors(lines: DataFrame, dimension: int) -> DataFrame:
    """Parse `(line_no, line)` rows into `(token, vector)` rows.

    Skips the header and any line that is not a token followed by `dimension` finite numbers. Duplicate tokens keep
    their last valid line. Tokens are URL-decoded only if the header marks them as encoded.
    """
    header_line_no, header = lines.agg(
        F.min("line_no"), F.min_by("line", "line_no")
    ).first()
    fields = tokens(F.col("line"))
    token = (
        F.url_decode(F.get(fields, 0))
        if (header or "").endswith(_URL_ENCODED_MARKER)
        else F.get(fields, 0)
    )
    parsed = lines.filter(
        (F.col("line_no") != F.lit(header_line_no)) & (F.size(fields) == dimension + 1)
    ).select(
        "line_no",
        token.alias("token"),
        F.transform(F.slice(fields, 2, dimension), _parse_finite_float).alias("vector"),
    )
    valid_vectors = parsed.filter(F.forall("vector", lambda number: number.isNotNull()))
    return valid_vectors.groupBy("token").agg(
        F.max_by("vector", "line_no").alias("vector")
    )


def _parse_finite_float(text: Column) -> Column:
    number = text.try_cast("float")
    return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def write_vectors(vectors: DataFrame, dimension: int, path: str) -> None:
    """Write `(token, vector)` rows as text part files that form one vector file when concatenated in name order."""
    count, needs_encoding = vectors.agg(
        F.count("*"), F.count_if(F.col("token").rlike(r"\s"))
    ).first()
    header = vectors.sparkSession.range(1, numPartitions=1).select(
        F.lit(False).alias("is_body"),
        F.lit(
            f"{count} {dimension}{_URL_ENCODED_MARKER if needs_encoding else ''}"
        ).alias("line"),
    )
    line = F.concat_ws(
        " ",
        F.url_encode("token") if needs_encoding else "token",
        F.col("vector").cast("array<string>"),
    )
    header.union(vectors.select(F.lit(True), line)).orderBy("is_body", "line").select(
        "line"
    ).write.text(path)
