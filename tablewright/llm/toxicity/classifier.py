"""Train a compression-based toxicity classifier on labelled documents and score a corpus with it.

Most of a toxic document is ordinary text, so the toxic dictionary includes only windows that occur
significantly more often in toxic documents than in others. Thresholds are calibrated on held-out
folds. Each window size has its own dictionaries, so a phrase can be toxic even when its individual
words are not.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, batched, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.ragged import RaggedArray
from tablewright.llm.rows import ID, TEXT, spread, sanitized_text, with_struct_fields
from tablewright.llm.tasks import Fields, broadcast_with_code, map_texts
from tablewright.llm.toxicity.dictionaries import (
    Dictionaries,
    Thresholds,
    WindowCounter,
    split_windows,
    split_words,
)
from tablewright.llm.words import Words, distinct_per_text, shingle_sets
from tablewright.workspace import run_concurrently, release_memory, stage

_NUM_FOLDS = 3
_STEM_BYTES = (4, 5, 6, 7)

# The (label, fold) pair for each element of a window's count array.
_LABEL_FOLD_PAIRS = [
    (toxic, fold) for toxic in (True, False) for fold in range(_NUM_FOLDS)
]

# A toxic window must exceed this toxic-to-ordinary frequency ratio and pass a G-test at p < 0.0001.
_MIN_ENRICHMENT = 8
_CHI2_CRITICAL_VALUE = 15.14

_THRESHOLD_GRID = [
    Thresholds(saving, rest) for saving in (2, 3, 4, 5) for rest in (0, 1, 2, 4, 8, 64)
]
_NUM_GRADES = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and thresholds per window size, with one logistic regression over all counts."""

    dictionaries: tuple[Dictionaries, ...]
    thresholds: tuple[tuple[Thresholds, ...], ...]
    coefficients: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 20_000,
        window_words: int | Sequence[int] = (1, 2),
        dictionary_bytes: int = 64 * 1024,
    ) -> ToxicityModel:
        """Train on the texts of at most ``max_labelled`` ids from ``labels``, sampled by hash.

        Labels with a null id or ``toxic`` are ignored, and an id is toxic if any of its labels is.
        Duplicates and near-duplicates count once. With no toxic examples, nothing is predicted
        toxic. ``window_words`` lists the window sizes, whose features are combined in one model.
        """
        window_sizes = (
            [window_words]
            if isinstance(window_words, int)
            else sorted(set(window_words))
        )
        if not window_sizes or window_sizes[0] < 1:
            raise ValueError(f"windows must have one word or more, not {window_words}")
        examples = _build_training_examples(docs, labels, max_labelled)
        *by_fold, final = zip(
            *(
                _train_dictionaries(examples, size, dictionary_bytes)
                for size in window_sizes
            )
        )
        return cls(final, *_calibrate(examples, by_fold))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_windows``, ``n_toxic_windows``, a ``score`` from 0 to 1, and ``predicted``.

        The counts include all window sizes, and the result depends only on the text. A null or
        empty text gets the same score as any text with no toxic windows.
        """
        return with_struct_fields(spread(docs), self._verdict())

    def remove_toxic(self, docs: DataFrame) -> DataFrame:
        """Return the rows that are not predicted toxic, unchanged."""
        return spread(docs).where(self._verdict()["predicted"] == 0)

    def _verdict(self) -> Column:
        # Unlike a closure, a broadcast outlives the task, so the counters' caches are reused.
        counters = broadcast_with_code(
            list(map(WindowCounter, self.dictionaries, self.thresholds))
        )
        weights = self.coefficients

        def score_batch(texts: pa.Array) -> Fields:
            n_windows, n_toxic = _count_toxic_windows(texts, counters.value)
            score = _sigmoid(_build_features(n_windows, n_toxic) @ weights)
            counts = {
                "n_windows": n_windows * len(counters.value),
                "n_toxic_windows": n_toxic[:, ::_NUM_GRADES].sum(axis=1),
            }
            return counts | {
                "score": score,
                "predicted": (score >= 0.5).astype(np.int32),
            }

        schema = "n_windows bigint, n_toxic_windows bigint, score double, predicted int"
        return map_texts(score_batch, schema, sanitized_text())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, most: int
) -> DataFrame:
    """Sample labelled texts, deduplicate by label and minimum shingle hash, and assign folds."""
    sampled_labels = (
        labels.dropna(subset=[ID, "toxic"])
        .groupBy(ID)
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64(ID))
        .limit(most)
    )
    labelled_df = (
        docs.select(ID, sanitized_text().alias(TEXT))
        .join(F.broadcast(sampled_labels), ID)
        .groupBy(ID, "toxic")
        .agg(F.min(TEXT).alias(TEXT))
    )

    def compute_minhash(texts: pa.Array) -> Fields:
        shingles = shingle_sets(Words.split(texts, lower=True).hashes(), 3)
        min_hashes = np.append(shingles.values, 0)[shingles.offsets[:-1]]
        return {"family": np.where(shingles.lengths > 0, min_hashes, 0)}

    hashed_df = with_struct_fields(
        labelled_df, map_texts(compute_minhash, "family bigint", F.col(TEXT))
    )
    deduplicated_df = hashed_df.groupBy("family", "toxic").agg(
        F.min_by(TEXT, ID).alias(TEXT)
    )
    return stage(
        deduplicated_df.withColumn("fold", F.pmod("family", F.lit(_NUM_FOLDS)))
    )


def _train_dictionaries(
    examples: DataFrame, window_words: int, n_bytes: int
) -> list[Dictionaries]:
    """Train dictionaries for one window size with each fold held out in turn, then on all folds."""
    counts = _count_windows_by_fold(examples, window_words)
    # The stem of a phrase would be little more than its first word, so phrases are not pooled.
    unpooled = counts.withColumn("pooled", F.col("own"))
    pooled = (
        _pool_counts_by_stem(counts).unionByName(unpooled)
        if window_words == 1
        else unpooled
    )
    # Only windows that occur in a toxic example can be enriched, so no fold needs to test the rest.
    candidates = stage(pooled.where(_total("own", toxic=True, left_out=None) > 0))

    def train(left_out: int | None) -> Dictionaries:
        toxic, ordinary = _telling_windows(counts, candidates, left_out, most=n_bytes)
        return Dictionaries.train(toxic, ordinary, window_words, n_bytes)

    jobs = [lambda fold=fold: train(fold) for fold in [*range(_NUM_FOLDS), None]]
    trained = run_concurrently(examples.sparkSession, jobs)
    release_memory(examples.sparkSession)
    return trained


def _count_toxic_windows(
    texts: pa.Array, counters: list[WindowCounter]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's window count (equal for all sizes) and toxic counts by size and threshold."""
    words = split_words(texts)
    n_windows, n_toxic = zip(*(counter.count_in(words) for counter in counters))
    return n_windows[0], np.hstack(n_toxic)


def _count_windows_by_fold(examples: DataFrame, window_words: int) -> DataFrame:
    """Count the toxic and ordinary examples that contain each window, per fold."""

    def extract_windows(texts: pa.Array) -> Fields:
        window_bytes, window_indices = split_windows(texts, window_words).distinct()
        distinct_indices = distinct_per_text(window_indices)
        windows = window_bytes.to_bytes().take(distinct_indices.values)
        return {"windows": pa.ListArray.from_arrays(distinct_indices.offsets, windows)}

    windows_df = with_struct_fields(
        examples, map_texts(extract_windows, "windows array<binary>", F.col(TEXT))
    )
    exploded_df = windows_df.select(
        "toxic", "fold", F.explode("windows").alias("window")
    )
    counts = [
        F.count_if((F.col("fold") == f) & (F.col("toxic") == label))
        for label, f in _LABEL_FOLD_PAIRS
    ]
    return stage(exploded_df.groupBy("window").agg(F.array(*counts).alias("own")))


def _pool_counts_by_stem(counts: DataFrame) -> DataFrame:
    """Return a row per window and stem, with the window's ``own`` and the stem's ``pooled`` counts.

    Inflected forms of a word can be too rare to be significant individually, yet significant together.
    """
    stems = F.array_distinct(
        F.array(*(F.substring("window", 1, n) for n in _STEM_BYTES))
    )
    stemmed = counts.withColumn("stem", F.explode(stems))
    sums = F.array(*(F.sum(F.col("own")[i]) for i in range(len(_LABEL_FOLD_PAIRS))))
    return stemmed.join(stemmed.groupBy("stem").agg(sums.alias("pooled")), "stem").drop(
        "stem"
    )


def _total(counts: str, toxic: bool, left_out: int | None) -> Column:
    indices = (
        i
        for i, (label, fold) in enumerate(_LABEL_FOLD_PAIRS)
        if label == toxic and fold != left_out
    )
    return sum(F.col(counts)[i] for i in indices)


def _telling_windows(
    counts: DataFrame, pooled: DataFrame, left_out: int | None, most: int
) -> tuple[pa.Array, pa.Array]:
    """Select the most significant toxic and most frequent ordinary windows, excluding fold ``left_out``."""

    def counts_by_label(column: str) -> list[Column]:
        return [_total(column, toxic, left_out) for toxic in (True, False)]

    toxic_count, ordinary_count = counts_by_label("own")
    totals, cutoff = _compute_totals_and_cutoff(
        counts, toxic_count, ordinary_count, most
    )

    def g_statistic(column: str) -> Column:
        """Return the G statistic, or null if the enrichment does not exceed ``_MIN_ENRICHMENT``."""
        toxic, ordinary = counts_by_label(column)
        rate = (toxic + ordinary) / sum(totals)
        terms = (
            F.when(n > 0, 2 * n * F.log(n / (rate * total))).otherwise(0.0)
            for n, total in zip((toxic, ordinary), totals)
        )
        return F.when(
            toxic / totals[0] > _MIN_ENRICHMENT * ordinary / totals[1], sum(terms)
        )

    def collect_top_windows(df: DataFrame) -> pa.Array:
        ranked = df.where("merit > 0").orderBy(F.desc("merit"), "window").limit(most)
        return (
            ranked.select("window")
            .toArrow()["window"]
            .combine_chunks()
            .cast(pa.binary())
        )

    significant = pooled.where(g_statistic("pooled") > _CHI2_CRITICAL_VALUE)
    return (
        collect_top_windows(
            significant.select("window", g_statistic("own").alias("merit")).distinct()
        ),
        collect_top_windows(
            counts.where(ordinary_count >= cutoff).select(
                "window", ordinary_count.alias("merit")
            )
        ),
    )


def _compute_totals_and_cutoff(
    counts: DataFrame, toxic: Column, ordinary: Column, most: int
) -> tuple[list[int], int]:
    """Return the total of each count, and the minimum ordinary count among the top ``most`` windows.

    Both come from a histogram of the ordinary count, which is bounded by the number of examples.
    """
    histogram = counts.groupBy(ordinary.alias("level")).agg(
        F.count("*").alias("n"),
        F.sum(toxic).alias("toxic"),
        F.sum(ordinary).alias("ordinary"),
    )
    rows = sorted(histogram.collect(), reverse=True)
    totals = [sum(row[label] for row in rows) or 1 for label in ("toxic", "ordinary")]
    cumulative = zip(rows, accumulate(row.n for row in rows))
    return totals, next(
        (row.level for row, n_windows in cumulative if n_windows >= most), 0
    )


def _calibrate(
    examples: DataFrame, by_fold: list[tuple[Dictionaries, ...]]
) -> tuple[tuple[tuple[Thresholds, ...], ...], tuple[float, ...]]:
    """Greedily select thresholds by log loss, and return them with the logistic coefficients."""
    n_sizes = len(by_fold[0])
    n_choices = len(_THRESHOLD_GRID)

    def count_held_out(fold: int, dictionaries: tuple[Dictionaries, ...]) -> DataFrame:
        counters = [
            WindowCounter(dictionary_pair, _THRESHOLD_GRID)
            for dictionary_pair in dictionaries
        ]

        def count_batch(texts: pa.Array) -> Fields:
            n_windows, n_toxic = _count_toxic_windows(texts, counters)
            toxic_counts = RaggedArray.of_lengths(
                n_toxic.ravel(), np.full(len(texts), n_sizes * n_choices)
            )
            return {"n_windows": n_windows, "n_toxic": toxic_counts.to_lists()}

        schema = "n_windows bigint, n_toxic array<bigint>"
        held_out_df = examples.where(F.col("fold") == fold)
        return with_struct_fields(
            held_out_df, map_texts(count_batch, schema, F.col(TEXT))
        ).drop(TEXT)

    out_of_fold_df = reduce(
        DataFrame.union, (count_held_out(*pair) for pair in enumerate(by_fold))
    )
    table = out_of_fold_df.toArrow().sort_by(
        [("family", "ascending"), ("toxic", "ascending")]
    )
    labels = table["toxic"].to_numpy().astype(float)
    n_windows = table["n_windows"].to_numpy()
    n_toxic = (
        table["n_toxic"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_sizes * n_choices)
    )
    selected = []
    for size_index, _ in product(range(n_sizes), range(_NUM_GRADES)):
        trials = [
            [*selected, size_index * n_choices + choice] for choice in range(n_choices)
        ]
        fits = [
            _fit_logistic(_build_features(n_windows, n_toxic[:, trial]), labels)
            for trial in trials
        ]
        selected, (_, weights) = min(zip(trials, fits), key=lambda pair: pair[1][0])
    thresholds = (_THRESHOLD_GRID[column % n_choices] for column in selected)
    return tuple(batched(thresholds, _NUM_GRADES)), tuple(weights.tolist())


def _build_features(n_windows: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    """Return an intercept and, per threshold, the log toxic rate (smoothed for short texts) and log count."""
    rates = 1000 * n_toxic / (n_windows[:, None] + 50)
    return np.column_stack([np.ones(len(rates)), np.log1p(rates), np.log1p(n_toxic)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a lightly L2-regularised logistic regression by Newton's method; return loss and coefficients."""
    # Add an empty text as an extra ordinary example, so the fit is defined even with no labels.
    features = np.vstack([features, np.eye(1, features.shape[1])])
    labels = np.append(labels, 0)
    weights = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(len(weights))
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
