"""DuckDB reference queries for the corpus plans, using brute-force all-pairs comparison."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < newest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', newest, NULL) AS refers_to
FROM payloads
"""


def _build_words_sql(table: str, key: str, pattern: str) -> str:
    """Build a subquery with one row per word, including its position and the text's word count."""
    return f"""(
    SELECT {key}, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT {key}, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{pattern}') AS words FROM {table}))"""


_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED {_build_words_sql("documents", "doc_id", _WORD_PATTERN)},
items AS {_build_words_sql("benchmark", "item_id", _WORD_PATTERN)},
equal_words AS (
    SELECT doc_id, item_id, least(items.size, 13) AS width, docs.place,
           docs.place - items.place AS shift,
           docs.place - row_number() OVER (
               PARTITION BY doc_id, item_id, shift ORDER BY docs.place) AS run
    FROM docs JOIN items USING (word)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (FROM equal_words
          QUALIFY count(*) OVER (PARTITION BY doc_id, item_id, shift, run) >= width)
    GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM docs) USING (doc_id) LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS held
    FROM (
        SELECT DISTINCT doc_id, if(size = 1, word, word || ' ' || lead(word) OVER w) AS shingle
        FROM {_build_words_sql("documents", "doc_id", r"[^\x20\x09-\x0D]+")}
        WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY shingle IS NOT NULL)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.held, b.held
    HAVING 100 * count(*) >= 80 * (a.held + b.held - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, coalesce(held, 0) AS n_shingles, min(reached) AS component_id,
       doc_id = component_id AS kept
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, held FROM shingles) USING (doc_id)
GROUP BY doc_id, held
"""

NEAR_DUPLICATE_EMBEDDINGS = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON one = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
"""
