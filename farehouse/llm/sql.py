"""Brute-force DuckDB reference queries for the operators. Input tables must have unique ids."""

from string import ascii_lowercase, ascii_uppercase


def _ngram_ctes(ngram_size: int, text: str = "text") -> str:
    """Build CTEs with each word, its 1-based position and the n-gram starting at it.

    N-grams near the end of a document have fewer than ``ngram_size`` words.
    """
    return rf"""
split AS (
    SELECT doc_id, regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split
),
phrases AS (
    SELECT *, place + {ngram_size - 1} <= n_words AS is_full,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
        ) AS phrase
    FROM placed
)"""


QUALITY_COUNTS = rf"""WITH {_ngram_ctes(8)},
marked AS (
    SELECT *, is_full AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS has_twin FROM phrases
),
covered AS (
    SELECT *, bool_or(has_twin) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS again
    FROM marked
),
counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (again) AS n_repeat_words
    FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
),
lined AS (
    SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        regexp_extract_all(coalesce(text, ''), '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
)
SELECT doc_id, n_words, word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counts JOIN lined USING (doc_id)
"""

REPEATED_PASSAGES = f"""WITH {_ngram_ctes(20)},
marked AS (
    SELECT *, is_full AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS late
    FROM phrases
),
covered AS (
    SELECT *, bool_or(late) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_cut
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_cut), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

_LOWER_CASE = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE {_ngram_ctes(4, _LOWER_CASE)},
shingles AS (SELECT DISTINCT doc_id, phrase FROM phrases WHERE is_full OR place = 1),
sizes AS (
    SELECT doc_id, count(phrase) AS n_shingles
    FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles one JOIN shingles other USING (phrase) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * n >= 80 * (one.n_shingles + other.n_shingles - n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS = """WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.weights, found.weights)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON found.vec_id != asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""
