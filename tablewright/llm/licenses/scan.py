"""Match passages to license templates by the Dice coefficient of their word bigrams.

Two sets can reach a coefficient of t only if their intersection covers at least ``t / (2 - t)`` of
each, so their sizes differ by at most that factor. This bound is used for pruning twice: a template
is a candidate only if the whole document contains enough of its bigrams, and it is compared only
with passages of a compatible size.

Templates are also matched against arbitrary spans of words, regardless of layout. A span could
resemble a short template while omitting the license name, so it must also contain all bigrams of
that name.

Matching runs per row using only built-in functions, and adds no join or shuffle itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import named
from tablewright.llm.licenses.templates import (
    MARKED_NAME_PATTERN,
    LicenseTemplate,
    build_common_templates,
)
from tablewright.llm.rows import spread, sanitized_text, with_struct_fields
from tablewright.workspace import create_small_df

# A template with at least this many distinct bigrams identifies its license even without the name.
LONG_TEMPLATE_THRESHOLD = 20

_TEMPLATES_SCHEMA = "array<struct<license: string, bigrams: array<string>, length: int, naming: array<string>>>"

# A paragraph ends at a line with no words, which may still contain comment markers.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"(?<=[.!?])\s"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add each text's ``matches``, best first, and the ``license`` and ``dice`` of the best match.

    The passages compared are the whole text, its lines, sentences and paragraphs, and the best
    matching span for each template. Each is assigned to its most similar template, with ties broken
    by identifier order. A span matches a short :class:`LicenseTemplate` only if it contains the
    license name. Case and punctuation are ignored. A text with no match, such as a null or empty
    one, gets an empty ``matches`` array and null ``license`` and ``dice``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and up to 1, not {threshold}")
    # The tolerance keeps rounding errors from pruning a pair that is exactly on the threshold.
    min_overlap = threshold / (2 - threshold) * (1 - 1e-9)
    catalog, vocabulary = _prepare(
        docs, build_common_templates() if templates is None else templates
    )

    def is_known(bigram: Column) -> Column:
        return bigram.isin(vocabulary)

    def find_candidates(known_bigrams: Column) -> Column:
        def has_enough_overlap(template: Column) -> Column:
            n_shared = F.size(F.array_intersect(template.bigrams, known_bigrams))
            return n_shared >= min_overlap * F.size(template.bigrams)

        return F.filter(catalog, has_enough_overlap)

    def find_matches(known_bigrams: Column, candidates: Column) -> Column:
        passages = F.transform(
            _passages(), lambda text: F.array_distinct(_bigrams(text))
        )
        span_templates = _candidate_templates(known_bigrams, candidates)
        spans = F.transform(
            span_templates,
            lambda template: _best_matching_span(template, is_known, min_overlap),
        )
        nearest = F.concat(
            F.transform(
                passages, lambda s: _nearest_template(s, candidates, min_overlap)
            ),
            F.transform(
                spans,
                lambda s: _nearest_template(
                    s, _candidate_templates(s, candidates), min_overlap
                ),
            ),
        )
        matches = F.sort_array(
            F.filter(nearest, lambda match: -match.distance >= threshold)
        )
        return F.when(F.size(candidates) > 0, matches).otherwise(F.array())

    def summarize_matches(matches: Column) -> Column:
        def get_best_match(license_id: Column) -> Column:
            first = F.filter(matches, lambda match: match.license == license_id)[0]
            return F.struct(*named(license=license_id, dice=-first.distance))

        best = F.get(matches, 0)
        best_per_license = F.transform(
            F.array_distinct(matches.license), get_best_match
        )
        return F.struct(
            *named(license=best.license, dice=-best.distance, matches=best_per_license)
        )

    known_bigrams = F.array_distinct(F.filter(_bigrams(sanitized_text()), is_known))
    matches = _let(
        known_bigrams,
        lambda known: _let(
            find_candidates(known), lambda candidates: find_matches(known, candidates)
        ),
    )
    return with_struct_fields(spread(docs), _let(matches, summarize_matches))


def _prepare(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> tuple[Column, list[str]]:
    """Return the templates' bigram sets as a single literal, and their bigram vocabulary."""
    rows = (template._asdict() for template in templates)
    templates_df = create_small_df(
        docs.sparkSession, rows, "license string, text string"
    )
    bigrams = _bigrams(F.col("text"))
    bigram_cols = named(bigrams=F.array_distinct(bigrams), length=F.size(bigrams))
    bigrams_df = templates_df.select("*", *bigram_cols).withColumn(
        "naming", _license_name_bigrams()
    )
    catalog = F.sort_array(
        F.collect_list(F.struct("license", "bigrams", "length", "naming"))
    )
    aggregates = [F.to_json(catalog), F.array_distinct(F.flatten(catalog.bigrams))]
    catalog_json, vocabulary = (
        bigrams_df.where(F.size("bigrams") > 0).agg(*aggregates).first()
    )
    return F.from_json(F.lit(catalog_json), _TEMPLATES_SCHEMA), vocabulary


def _license_name_bigrams() -> Column:
    """Return the bigrams a span must contain, or null if a short template names no license."""
    marked_name = F.nullif(F.regexp_extract("text", MARKED_NAME_PATTERN, 1), F.lit(""))
    name_words = _words(F.coalesce(marked_name, "license"))
    name_bigrams = F.filter(
        "bigrams", lambda bigram: F.arrays_overlap(F.split(bigram, " "), name_words)
    )
    return (
        F.when(F.size("bigrams") >= LONG_TEMPLATE_THRESHOLD, F.array())
        .when(
            F.isnotnull(marked_name) & (F.size(name_words) > 1),
            F.array_distinct(_bigrams(marked_name)),
        )
        .when(F.size(name_bigrams) > 0, name_bigrams)
    )


def _candidate_templates(bigrams: Column, templates: Column) -> Column:
    """Keep the templates whose license name appears in ``bigrams`` or that require no name."""

    def has_required_bigrams(template: Column) -> Column:
        return F.forall(
            template.naming, lambda bigram: F.array_contains(bigrams, bigram)
        )

    return F.filter(templates, has_required_bigrams)


def _words(text: Column) -> Column:
    """Tokenize text into lowercase words, normalizing "licence" to "license"."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]++"), 0)


def _bigrams(text: Column) -> Column:
    """Return each pair of adjacent words from :func:`_words`."""

    def to_bigrams(words: Column) -> Column:
        n = F.greatest(F.size(words) - 1, F.lit(0))
        left_words = F.slice(words, 1, n)
        right_words = F.slice(words, 2, n)
        return F.zip_with(
            left_words,
            right_words,
            lambda left, right: F.concat(left, F.lit(" "), right),
        )

    return _let(_words(text), to_bigrams)


def _passages() -> Column:
    text = sanitized_text()
    delimiters = (r"\n", _SENTENCE_BREAK, rf"\n|{_SENTENCE_BREAK}", _PARAGRAPH_BREAK)
    return F.array_distinct(
        F.concat(F.array(text), *(F.split(text, pattern) for pattern in delimiters))
    )


def _best_matching_span(
    template: Column, is_known: Callable[[Column], Column], min_overlap: float
) -> Column:
    """Return the bigram set of the span of compatible length most similar to a template, if any.

    A span must contain all of the template's ``naming`` bigrams. Extending a span by another of the
    template's bigrams never lowers the coefficient, so the search only starts at the beginning of a
    run of them, and only if enough of them follow within the maximum span length.
    """
    template_size = F.size(template.bigrams)
    min_shared = F.ceil(min_overlap * template_size).cast("int")
    max_length = F.least(template.length / min_overlap, F.lit(2.0**30)).cast("int")

    def hash_with_flags(bigram: Column) -> Column:
        """Hash a bigram, setting bit 0 if it is in the template and bit 1 if it is in the name."""
        is_shared = is_known(bigram) & F.array_contains(template.bigrams, bigram)
        flags = (
            F.when(~is_shared, 0)
            .when(F.array_contains(template.naming, bigram), 3)
            .otherwise(1)
        )
        return F.shiftleft(F.xxhash64(bigram), 2) + flags

    def find_span_starts(positions: Column) -> Column:
        def is_span_start(position: Column, index: Column) -> Column:
            continues_run = F.get(positions, index - 1).eqNullSafe(position - 1)
            return ~continues_run & (
                F.get(positions, index + min_shared - 1) < position + max_length
            )

        return F.filter(positions, is_span_start)

    def find_best_span(hashes: Column) -> Column:
        def score_span_at(position: Column) -> Column:
            prefix = _best_prefix(
                F.array_distinct(F.slice(hashes, position, max_length)), template
            )
            return prefix.withField("place", position)

        positions = F.transform(
            hashes, lambda bigram_hash, index: F.when(bigram_hash % 2 != 0, index + 1)
        )
        return F.array_max(
            F.transform(
                _let(F.array_compact(positions), find_span_starts), score_span_at
            )
        )

    def extract_best_span(bigrams: Column) -> Column:
        def slice_bigrams(span: Column) -> Column:
            return F.slice(
                F.array_distinct(F.slice(bigrams, span.place, max_length)), 1, span.size
            )

        return _let(
            _let(F.transform(bigrams, hash_with_flags), find_best_span), slice_bigrams
        )

    return _let(_bigrams(sanitized_text()), extract_best_span)


def _best_prefix(hashes: Column, template: Column) -> Column:
    """Return the ``dice`` and ``size`` of the best-scoring prefix of distinct flagged hashes.

    The prefix must include every bigram of the license name. If none does, both fields are 0.
    """

    def extend_prefix(acc: Column, bigram_hash: Column) -> Column:
        size = acc.size + 1
        n_shared = acc.shared + F.getbit(bigram_hash, F.lit(0))
        n_missing = acc.missing - F.getbit(bigram_hash, F.lit(1))
        current = F.struct(
            *named(dice=2 * n_shared / (size + F.size(template.bigrams)), size=size)
        )
        best = F.greatest(acc.best, F.when(n_missing == 0, current))
        return F.struct(
            *named(size=size, shared=n_shared, missing=n_missing, best=best)
        )

    zero = F.lit(0)
    no_match = F.struct(*named(dice=F.lit(0.0), size=zero))
    initial_state = named(
        size=zero, shared=zero, missing=F.size(template.naming), best=no_match
    )
    return F.aggregate(hashes, F.struct(*initial_state), extend_prefix).best


def _nearest_template(
    bigrams: Column, candidates: Column, min_overlap: float
) -> Column:
    """Return the nearest template of compatible size; ``distance`` is the negated Dice score."""
    size = F.size(bigrams)

    def has_compatible_size(template: Column) -> Column:
        template_size = F.size(template.bigrams)
        return (size >= min_overlap * template_size) & (
            template_size >= min_overlap * size
        )

    def score_template(template: Column) -> Column:
        n_shared = F.size(F.array_intersect(template.bigrams, bigrams))
        dice = 2 * n_shared / (size + F.size(template.bigrams))
        return F.struct(*named(distance=-dice, license=template.license))

    return F.array_min(
        F.transform(F.filter(candidates, has_compatible_size), score_template)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]
