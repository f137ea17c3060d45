"""Jobs that run each operator on a full corpus with production settings, one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.corpus import in_fold, read_benchmark, read_documents, read_labels
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.language_model.scoring import score_documents
from tablewright.llm.licenses.scan import scan_licenses
from tablewright.llm.mixing import DataMix
from tablewright.llm.privacy.replacement import replace_personal_data
from tablewright.llm.quality.compression import CompressionBands, compressed_sizes
from tablewright.llm.quality.repetition import repetition_counts
from tablewright.llm.rows import ID, TEXT, spread, sanitized_text, with_struct_fields
from tablewright.llm.sharding import assign_shards
from tablewright.llm.similarity.join import JaccardJoin
from tablewright.llm.similarity.sets import SimilarityConfig
from tablewright.llm.tokens.counts import count_tokens
from tablewright.llm.tokens.vocabulary import Vocabulary
from tablewright.llm.toxicity.classifier import ToxicityModel
from tablewright.workspace import stage

MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
SHARD_CONFIG = {"dimensions": ("lang", "source", "size"), "n_shards": 40}

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.tablewright.surrogates.secret"

# Path to a Parquet table of given names, with columns name, gender and script.
GIVEN_NAMES_SETTING = "spark.tablewright.surrogates.givenNames"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under language models trained on six of seven corpus folds."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    scored = score_documents(docs, ~F.col("held_out"), Vocabulary())
    metric_cols = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select(ID, "held_out", *metric_cols)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, using the session's secret key and given names if configured."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    names_path = spark.conf.get(GIVEN_NAMES_SETTING, None)
    given_names = spark.read.parquet(names_path) if names_path else None
    return replace_personal_data(
        _read_texts(spark, data_dir),
        secret_key.encode() if secret_key else None,
        given_names,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each text and flag whether it passes the quality filters.

    A text is ``kept`` if it has at least 50 words, at most half of them are repeated, and its
    compression ratio is in the range expected for prose.
    """
    repetition_df = with_struct_fields(
        spread(_read_texts(spark, data_dir)), repetition_counts()
    )
    metrics_df = stage(with_struct_fields(repetition_df, compressed_sizes()).drop(TEXT))
    flagged_df = CompressionBands().fitted_to(metrics_df).judge(metrics_df)
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    flag_cols = named(base_failed=base_failed, kept=~base_failed & F.col("in_band"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged_df.select(ID, *count_cols, *flag_cols, "ratio", "fault")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix 1.5 times the corpus size."""
    report = DataMix.plan(read_documents(spark, data_dir), **MIX_CONFIG).report()
    return report.select(ID, "size", "source_size", "target", "taken", "copies")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes and tokens, and flag texts exceeding a 2,048-token context window."""
    return count_tokens(_read_texts(spark, data_dir), Vocabulary()).drop(TEXT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's words in ten-word benchmark matches, and summarize the matched items."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    )
    digest = F.sha2(F.array_join("items", ","), 256)
    item_cols = named(n_items=F.size("items").cast("bigint"), items_sha256=digest)
    return overlap_df.select(ID, "n_words", "n_hit", *item_cols, "contaminated")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard threshold 0.85, four-word shingles)."""
    similarity_join = JaccardJoin(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4, threshold=0.85)
    )
    return similarity_join.components().drop(TEXT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a classifier trained on labels from four of five folds."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(docs, read_labels(spark, data_dir).where(~held_out))
    return model.score(docs).select(
        ID, held_out.alias("held_out"), "score", "predicted"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards, and checksum its text.

    ``grown_shard`` is always null because adding a shard rebuilds the partitioning tree.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(sanitized_text())
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(docs, **SHARD_CONFIG)
    return sharded.select(
        ID, "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    return scan_licenses(_read_texts(spark, data_dir)).drop(TEXT)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select(ID, TEXT)
