"""Assign a unique surrogate to each PII entity in a corpus and substitute it into the text."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.llm.privacy.detection import (
    GIVEN_NAME,
    PiiPatterns,
    apply_original_format,
    find_mentions_batch,
)
from tablewright.llm.privacy.names import build_given_name_lists
from tablewright.llm.privacy.surrogates import build_name_successors, generate_surrogate
from tablewright.llm.rows import (
    TEXT,
    make_unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from tablewright.llm.tasks import BATCH_BYTES, Fields, map_texts
from tablewright.operators.relational.joins import join_lookup
from tablewright.workspace import stage

_ENTITY_COLUMNS = ["kind", "value"]
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string>>"
_MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: bytes | None = None, given_names: DataFrame | None = None
) -> DataFrame:
    """Replace PII in ``text``, and add ``n_replaced`` and the ``spans`` of the surrogates.

    Covers email, IP and street addresses; phone, card, bank account and national ID numbers;
    secrets; and personal names. An entity gets the same surrogate in every document and format.
    Surrogates are unique and, except for given names, never equal a real value in the corpus.

    The same secret ``key`` yields the same surrogates across corpora, barring collisions. If no key
    is given, one is derived from the original texts. Texts without PII, including null and empty
    ones, pass through unchanged and are neither staged nor shuffled.

    Names without a title are detected by their given name. Only a few common given names are built
    in. To add more, pass a ``given_names`` DataFrame with ``name``, ``gender`` and ``script``
    columns, which is collected to the driver.
    """
    custom_names = (
        []
        if given_names is None
        else given_names.select("name", "gender", "script").collect()
    )
    name_lists = build_given_name_lists(custom_names)
    row_col, mentions_col, edits_col = (
        make_unique_column_name(docs, name) for name in ("row", "mentions", "edits")
    )
    scanned_df = docs.withColumn(
        mentions_col, _detect_mentions(PiiPatterns.knowing(name_lists))
    )
    pii_df = scanned_df.where(F.size(mentions_col) > 0)
    pii_df = stage(pii_df.withColumn(row_col, F.monotonically_increasing_id()))
    mentions_df = pii_df.select(row_col, F.inline(mentions_col))
    key = _derive_key(pii_df) if key is None else key
    surrogates_df = assign_surrogates(
        mentions_df, key, build_name_successors(key, name_lists)
    )
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "surrogate"))
    )
    edits_df = (
        join_lookup(mentions_df, surrogates_df, _ENTITY_COLUMNS)
        .groupBy(row_col)
        .agg(sorted_edits.alias(edits_col))
    )
    rewritten_df = with_struct_fields(
        pii_df.join(edits_df, row_col), _rewrite_text(F.col(edits_col))
    )
    unchanged_df = scanned_df.where(F.size(mentions_col) == 0).withColumn(
        "spans", F.array().cast(_SPANS_SCHEMA)
    )
    combined_df = unchanged_df.drop(mentions_col).unionByName(
        rewritten_df.drop(row_col, mentions_col, edits_col)
    )
    return combined_df.withColumn("n_replaced", F.size("spans"))


def assign_surrogates(
    mentions_df: DataFrame, key: bytes, successors: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each distinct ``kind`` and ``value`` with its assigned ``surrogate``.

    A candidate is rejected if it equals a real value or is already assigned. When several entities
    share a candidate, it goes to the smallest value, regardless of partitioning. Unassigned
    entities are retried with new candidates.
    """
    pending_df = stage(mentions_df.select(*_ENTITY_COLUMNS).distinct())
    reserved_df = pending_df.where(F.col("kind") != GIVEN_NAME).withColumnRenamed(
        "value", "surrogate"
    )
    assigned_dfs = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates_df = pending_df.withColumn(
            "surrogate", _surrogate_candidate(key, attempt, successors)
        )
        available_df = candidates_df.join(
            reserved_df, ["kind", "surrogate"], "left_anti"
        )
        assigned_df = stage(
            available_df.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        assigned_dfs.append(assigned_df)
        pending_df = stage(pending_df.join(assigned_df, _ENTITY_COLUMNS, "left_anti"))
        if pending_df.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved_df = reserved_df.union(assigned_df.drop("value"))
    raise RuntimeError(
        f"no free surrogates are left of the kind {pending_df.first().kind}"
    )


def _detect_mentions(patterns: PiiPatterns) -> Column:
    def detect_batch(texts: pa.Array) -> Fields:
        return {"mentions": find_mentions_batch(texts, patterns)}

    schema = "mentions array<struct<start: int, end: int, kind: string, value: string>>"
    return map_texts(detect_batch, schema, sanitized_text(), BATCH_BYTES)["mentions"]


def _derive_key(pii_df: DataFrame) -> bytes:
    """Derive a key that cannot be reproduced without all of the original texts containing PII."""
    digests_df = pii_df.select(F.sha2(TEXT, 256).alias("digest")).distinct()
    parts = (
        F.conv(F.substring("digest", start, 15), 16, 10) for start in range(1, 60, 15)
    )
    return str(
        tuple(digests_df.agg(*(F.bit_xor(p.cast("bigint")) for p in parts)).first())
    ).encode()


def _surrogate_candidate(
    key: bytes, attempt: int, successors: Mapping[str, str] | None
) -> Column:
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist())
        candidates = [
            generate_surrogate(key, *entity, attempt, successors) for entity in entities
        ]
        return pa.array(candidates, pa.string())

    return F.arrow_udf(generate_candidates, "string")(*_ENTITY_COLUMNS)


def _rewrite_text(edits: Column) -> Column:
    schema = StructType.fromDDL(f"{TEXT} string, spans {_SPANS_SCHEMA}")
    arrow_type = to_arrow_type(schema)

    def rewrite_batch(texts: pa.Array, edits: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_apply_edits, texts.to_pylist(), edits.to_pylist())), arrow_type
        )

    return F.arrow_udf(rewrite_batch, schema).asNondeterministic()(
        sanitized_text(), edits
    )


def _apply_edits(
    text: str, edits: list[dict]
) -> tuple[str, list[tuple[int, int, str]]]:
    parts, spans, cursor, shift = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = apply_original_format(text[start:end], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*parts, text[cursor:]]), spans
