"""DuckDB SQL reference implementations of selected corpus queries, favouring clarity over speed."""

_LOWER_A_TO_Z = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_A_TO_Z}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _word_window_ctes(words_expr: str, width: int) -> str:
    """Build the CTEs ``texts`` and ``places`` (sliding windows of up to ``width`` words)."""
    return f"""texts AS (SELECT doc_id, {words_expr} AS words FROM documents),
places AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
)"""


# Defines ``components``. Requires a ``links`` CTE that lists each edge in both directions.
_CONNECTED_COMPONENTS_CTES = """reached AS (
    SELECT node, other FROM links WHERE other < node
    UNION SELECT links.node, reached.other FROM links JOIN reached ON links.other = reached.node
),
components AS (SELECT node, least(node, min(other)) AS smallest FROM reached GROUP BY node)"""

BENCHMARK_CONTAMINATION = f"""
WITH {_word_window_ctes(_NORMALIZED_WORDS_SQL, 10)},
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS size,
        unnest([words[place:place + 9] FOR place IN range(1, greatest(len(words) - 8, 2))]) AS words
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, place, size, ahead[:size] AS words
    FROM places, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id) FILTER (item_id IS NOT NULL)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
        FROM stretches JOIN windows USING (size, words)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SUBSTRING_DEDUP = f"""
WITH {_word_window_ctes(f"regexp_extract_all(text, {_WORD_PATTERN_SQL})", 13)},
judged AS (
    SELECT doc_id, word, place,
        len(ahead) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM places
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_word_window_ctes(f"regexp_extract_all({_LOWER_A_TO_Z}, {_WORD_PATTERN_SQL})", 3)},
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, ahead FROM places WHERE len(ahead) = 3 OR place = 0)
),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other FROM shingles a JOIN shingles b USING (ahead)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS_CTES}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    component_id = doc_id AS kept
FROM texts
LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
LEFT JOIN components ON node = doc_id
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95
),
{_CONNECTED_COMPONENTS_CTES}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON components.node = vec_id
"""
