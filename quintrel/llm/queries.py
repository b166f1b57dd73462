"""Queries that run each operator on a full table from a data directory, using production settings.

For operators with large outputs, the query returns counts and hashes that can be compared across runs.
"""

import os
import warnings
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quintrel.llm import chat, pseudonyms
from quintrel.llm.byte_bpe import BytePairCodec
from quintrel.llm.line_dedup import dedup_lines
from quintrel.llm.near_dedup import cluster_near_duplicates
from quintrel.llm.packing import pack_documents, explode_sequence_pieces
from quintrel.llm.quality import assess_quality, train_quality_model
from quintrel.llm.url_rules import (
    SiteRule,
    classify_urls,
    mine_token_rules,
    match_site_rule,
)
from quintrel.llm.vector_search import build_index, search_index
from quintrel.llm.word_tokens import WordTokenizer
from quintrel.runtime.sizing import repartition_if_small
from quintrel.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
QUERY_STRIDE = 20
SITE_RULES = (
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)
PSEUDONYM_KEY_CONF = "spark.quintrel.pseudonyms.secret"
# This key is public, so anyone can reverse its pseudonyms. It only exists to make demo runs reproducible.
DEMO_KEY = "trial run"


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def get_session_cipher(spark: SparkSession) -> pseudonyms.FeistelCipher:
    """Return a cipher for the key in `PSEUDONYM_KEY_CONF`. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonyms.FeistelCipher(key or DEMO_KEY)


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    tokenizer = WordTokenizer(
        docs.sparkSession, get_tokenizer_path(WORD_TOKENIZER, tokenizer_folder)
    )
    return explode_sequence_pieces(pack_documents(docs, tokenizer)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def retrieval_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 2,048-token sequences, with lexically similar ones adjacent."""
    return packed_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, using every 20th embedding as a query."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns `(conv_id, turn, role, text)`, parse the output back, and return counts and hashes."""
    typed_turns = turns.select(
        "conv_id", "turn", "role", chat.text_to_parts(F.col("text")).alias("parts")
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return chat.parse_conversations(chat.format_conversations(typed_turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", transcript), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line in the corpus, exactly or within two edits."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts, score and verdict for each document, using a classifier trained on the labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    return assess_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the document retained from that cluster."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded bytes."""
    codec = BytePairCodec(get_tokenizer_path(BYTE_RANKS, tokenizer_folder))
    docs = repartition_if_small(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return docs.select("doc_id", codec.encode(F.col("text")).alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, plus total and per-kind replacement counts."""
    docs = repartition_if_small(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return pseudonyms.pseudonymise(docs, get_session_cipher(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        *_count_by_kind("replaced", pseudonyms.PII_KINDS),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to mined token rules.

    Token rules are mined from all pages with a known label. The label comes from a matching site rule, or otherwise
    from the review with the same id, where toxic or low-quality pages count as blocked.
    """
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    reviews = read_table(spark, sf_dir, "labels").select(
        F.col("doc_id").alias("page_id"),
        ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("rejected"),
    )
    is_blocked = F.coalesce(
        match_site_rule(F.col("url"), SITE_RULES)["verdict"] == "block", "rejected"
    )
    labelled_urls = pages.join(reviews, "page_id", "left").select(
        "url", is_blocked.alias("blocked")
    )
    return classify_urls(pages, SITE_RULES, mine_token_rules(labelled_urls))


def _count_by_kind(records_col: str, kinds: Iterable[str]) -> list[Column]:
    """Return one `n_<kind>` column per kind, counting the matching records in the array column `records_col`."""
    values = F.col(records_col)["kind"]
    return [
        (F.size(values) - F.size(F.array_remove(values, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in kinds
    ]
