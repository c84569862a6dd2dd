"""Brute-force DuckDB reference SQL for the corpus queries that have exact results."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{_UPPER}', '{_LOWER}')"

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = found
)
SELECT doc_id, n_shingles, min(found) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

VECTOR_COMPONENTS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, found) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, other FROM reached JOIN links ON one = found
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(found) AS component_id, min(found) = vec_id AS kept
FROM reached GROUP BY vec_id
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

CONTAMINATION_REPORT = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, array_to_string(words[i:i + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS places(i) WHERE width > 0
), split AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS phrase
    FROM split, (SELECT DISTINCT width FROM items WHERE width > 0)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
