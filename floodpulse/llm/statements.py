"""DuckDB reference implementations of the corpus queries that are fully expressible in SQL.

They are brute-force queries, intended only for validating the operators on small tables.
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
        list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM (SELECT vec_id, min(vector) AS vector FROM vectors GROUP BY vec_id) AS query
    JOIN vectors AS candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
    WHERE doc_id IS NOT NULL
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct(list_transform(
        range(1, 1 + greatest(len(words) - 2, least(len(words), 1))),
        lambda place: concat_ws(' ', words[place], words[place + 1], words[place + 2])
    )) AS shingles
    FROM worded
), members AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS neighbour
    FROM members AS own JOIN members AS other USING (shingle)
    GROUP BY own.row_no, own.doc_id, own.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reachable FROM sets
    UNION
    SELECT links.doc_id, reachable FROM links JOIN reached ON links.neighbour = reached.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(reachable) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), terms AS MATERIALIZED (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf,
        floor(1000 * ln(
            (2 * count(DISTINCT id) OVER () + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)
        ))::BIGINT AS w,
        10 + 90 * sum(tf) OVER (PARTITION BY id) * count(DISTINCT id) OVER () // sum(tf) OVER ()
            AS m
    FROM terms
    WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(w * (1000000000 * postings.tf // (1000 * postings.tf + 8 * m)))::BIGINT AS score
    FROM terms JOIN postings USING (term)
    WHERE is_item
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

TEXTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5
        AND doc_id < max(doc_id) OVER alike AS is_dropped
    FROM keyed
    WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

STRONGEST_PHRASES_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS MATERIALIZED (
    SELECT lang, ahead[1:size] AS words, count(*) AS f
    FROM (
        SELECT lang,
            unnest(list_transform(words, lambda word, place: words[place:place + 4])) AS ahead
        FROM pieces
    ), range(1, 6) AS sizes(size)
    WHERE size <= len(ahead)
    GROUP BY ALL
    HAVING f >= 100
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM counts AS own
    WHERE NOT EXISTS (
        FROM counts AS longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.f >= own.f
            AND contains(
                ' ' || array_to_string(longer.words, ' ') || ' ',
                ' ' || array_to_string(own.words, ' ') || ' '
            )
    )
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
