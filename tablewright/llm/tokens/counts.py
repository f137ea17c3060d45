"""Per-document token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.rows import spread, sanitized_text, with_struct_fields
from tablewright.llm.tasks import map_texts
from tablewright.llm.tokens.vocabulary import CHUNK_BYTES, Vocabulary


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` columns in one pass without a shuffle.

    No truncation or padding is applied. Null, empty and whitespace-only texts have zero tokens.
    """
    token_counts = map_texts(
        lambda texts: {"n_tokens": vocabulary.count(texts)},
        "n_tokens bigint",
        sanitized_text(),
        CHUNK_BYTES,
    )
    sized_df = spread(docs).withColumn(
        "n_bytes", F.octet_length(sanitized_text()).cast("bigint")
    )
    return with_struct_fields(sized_df, token_counts).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
