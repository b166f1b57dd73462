"""Tests for the pipeline stages on a synthetic corpus designed to exercise each stage."""

import pytest
from quintrel.llm import queries
from quintrel.sources.tables import read_table, write_table
from tests.support import to_tuples, save_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, replaced int, n_lines string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FOOTER = "Copyright the publisher, all rights reserved."


@pytest.mark.parametrize(
    "report",
    [
        queries.embedding_neighbours,
        queries.byte_bpe_round_trip,
        queries.url_verdicts,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, report):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "pages": "page_id bigint, url string",
        "embeddings": "vec_id bigint, embedding array<float>",
    }
    for name, schema in schemas.items():
        save_rows(tmp_path / f"{name}.parquet", [], schema)
    assert to_tuples(report(spark, str(tmp_path))) == []
