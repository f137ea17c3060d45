"""Score documents by log-likelihood under language models trained on the corpus."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.language_model.network import Network
from tablewright.llm.language_model.training import TrainingConfig, train
from tablewright.llm.language_model.word_counts import WordCounts
from tablewright.llm.ragged import RaggedArray
from tablewright.llm.rows import (
    TEXT,
    spread,
    make_unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from tablewright.llm.tasks import Fields, broadcast_with_code, map_texts
from tablewright.llm.tokens.vocabulary import CHUNK_BYTES, Encoder, Vocabulary
from tablewright.workspace import stage


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    vocabulary: Vocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Replace the text column with scores from models trained on rows matching ``train_filter``.

    ``score`` is the log10 probability of the text's subwords and end-of-text token under the
    attention network. ``base_score`` is the log10 probability of its words and end-of-text token
    under a unigram model with add-one smoothing. ``n_tokens`` counts those tokens, ``n_known``
    counts the ones seen in training, and ``train_tokens`` is the total number of training tokens.

    A null or empty text is scored as just an end-of-text token. Training rows are not deduplicated.
    With no training rows, all subwords are equally likely. The network depends slightly on how the
    input is partitioned; the other metrics do not.
    """
    docs = spread(docs)
    word_counts = WordCounts.of(docs.where(train_filter))
    key, train_col, ids_col, sums_col = (
        make_unique_column_name(docs, name) for name in ("row", "learn", "ids", "sums")
    )
    columns = {
        train_col: train_filter,
        ids_col: subword_ids(vocabulary),
        sums_col: word_counts.look_up_frequent(),
    }
    encoded_df = docs.withColumns(columns).drop(TEXT)
    staged_df = stage(encoded_df.withColumn(key, F.monotonically_increasing_id()))

    network = train(
        staged_df.where(F.col(train_col)).select(ids_col), vocabulary, config
    )
    baseline_df = word_counts.scores(staged_df, key, sums_col)
    scored_df = with_struct_fields(
        staged_df, log_probability(network, F.col(ids_col), vocabulary.id_type)
    )
    return (
        scored_df.drop(train_col, ids_col, sums_col, *baseline_df.drop(key).columns)
        .join(baseline_df, key)
        .drop(key)
    )


def subword_ids(vocabulary: Vocabulary) -> Column:
    """Encode each text as subword ids packed into bytes. Workers cache words across tasks."""
    encoder = broadcast_with_code(Encoder(vocabulary))

    def encode(texts: pa.Array) -> Fields:
        return {"ids": encoder.value.encode(texts).to_bytes()}

    return map_texts(encode, "ids binary", sanitized_text(), CHUNK_BYTES)["ids"]


def log_probability(network: Network, ids: Column, id_type: np.dtype) -> Column:
    """Return a struct column whose ``score`` field is the log10 probability of the packed ids."""

    def score(packed_ids: pa.Array) -> Fields:
        return {
            "score": network.score(RaggedArray.of_bytes(packed_ids, id_type))
            / math.log(10)
        }

    return map_texts(score, "score double", ids)
