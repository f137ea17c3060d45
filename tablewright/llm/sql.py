"""DuckDB reference queries for the corpus jobs, covering the outputs that SQL can express."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# A single space serves as the end-of-text token because it can never be a word.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
               unnest(list_append(regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}), ' ')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n"""

REPETITION_COUNTS = f"""
    WITH split AS (
        SELECT doc_id, {_TEXT} AS text, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
               [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})]
                   AS lines
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    phrases AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           length(text) - length(regexp_replace(text, {_WORD_PATTERN}, '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)"""

# Water-filling: sources hit their caps in order of cap-to-weight ratio. For each source, compute the
# size per unit of weight with all preceding sources capped; the level is the maximum of these.
MIX_TARGETS = f"""
    WITH sized AS (
        SELECT doc_id, source, len(regexp_extract_all({_TEXT}, {_WORD_PATTERN})) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
        FROM sized GROUP BY source),
    levels AS (
        SELECT (1.5 * sum(source_size) OVER () - 2 * (sum(source_size) OVER w - source_size))
               / (sum(weight) OVER () - sum(weight) OVER w + weight) AS level
        FROM sources WINDOW w AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING))
    SELECT doc_id, size, source_size,
           least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words
        FROM documents),
    items AS (
        SELECT item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
               least(len(words), 10) AS span
        FROM benchmark),
    windows AS (
        SELECT item_id, span,
               unnest([array_to_string(words[i:i + span - 1], ' ')
                       FOR i IN range(1, len(words) - span + 2)]) AS passage
        FROM items WHERE span > 0),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    ahead AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM placed),
    passages AS (
        SELECT doc_id, place, span, array_to_string(words[:span], ' ') AS passage
        FROM ahead, (SELECT DISTINCT span FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + span)) AS word
        FROM passages JOIN windows USING (span, passage))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE
    docs AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n,
               unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM docs),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(
            ' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n - 3, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id)
        GROUP BY doc_id),
    sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
        HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS other FROM docs
        UNION
        SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
    SELECT doc_id, n_shingles, min(other) AS component_id FROM reach JOIN sizes USING (doc_id)
    GROUP BY doc_id, n_shingles"""

TEXT_SIZES = f"""
    SELECT doc_id, strlen({_TEXT}) + 16 AS size, crc32({_TEXT}) AS text_crc32 FROM documents"""
