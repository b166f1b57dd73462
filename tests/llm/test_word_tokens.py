import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quintrel.llm.queries import WORD_TOKENIZER, get_tokenizer_path
from quintrel.llm.word_tokens import WordTokenizer


def resident_megabytes():
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
        / 1024
    )


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads the memory of the process from /proc"
)
def test_encode_releases_unused_arrow_memory(spark, monkeypatch):
    captured_udfs = []
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: SimpleNamespace(value=value)
    )
    monkeypatch.setattr(
        F, "arrow_udf", lambda _: lambda func: captured_udfs.append(func) or F.lit
    )
    WordTokenizer(spark, get_tokenizer_path(WORD_TOKENIZER)).encode(F.col("text"), 1)
    texts = pa.array(["a b c d e f g h " * 250] * 2000)

    (token_ids,) = captured_udfs[0](iter([texts]))
    rss_before_mb = resident_megabytes()
    pa.default_memory_pool().release_unused()
    assert rss_before_mb - resident_megabytes() < 20
    assert (
        len(token_ids) == 2000
        and len(np.frombuffer(token_ids[-1].as_py(), "<u2")) == 2001
    )
