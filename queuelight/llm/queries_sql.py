"""Reference implementations of the exact queries in DuckDB SQL, used by the tests to compute expected results."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWERED_WORDS = _WORDS.format(text=_LOWERED)
_TERMS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

SUBSTRING_DEDUP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS.format(text="text")} AS words FROM documents
), placed AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS length
    FROM placed
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc, word, place, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_LOWERED_WORDS} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT doc, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW text AS (PARTITION BY doc ORDER BY place)
    QUALIFY place <= greatest(length - 2, 1)
), sizes AS (
    SELECT doc, count(*) AS size FROM shingles GROUP BY doc
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc AS one, b.doc AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc = one JOIN sizes b ON b.doc = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(doc, other) AS (
    SELECT doc, doc FROM docs
    UNION
    SELECT reached.doc, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT docs.doc_id, coalesce(size, 0) AS n_shingles, min(member.doc_id) AS component_id
FROM docs LEFT JOIN sizes USING (doc) JOIN reached USING (doc) JOIN docs member ON member.doc = other
GROUP BY docs.doc, docs.doc_id, size
"""

EXACT_NEIGHBOURS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_TERMS} AS words FROM documents
), items AS (
    SELECT item_id, words, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
    FROM (SELECT item_id, {_TERMS} AS words FROM benchmark)
    WHERE len(words) > 0
), windows AS MATERIALIZED (
    SELECT item_id, array_to_string(words[place:place + 9], ' ') AS passage, least(len(words), 10) AS length FROM items
), placed AS (
    SELECT doc, place,
           list(word) OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), passages AS (
    SELECT doc, place, length, array_to_string(next[1:length], ' ') AS passage
    FROM placed JOIN (SELECT DISTINCT length FROM windows) ON length <= len(next)
), hits AS (
    SELECT doc, count(DISTINCT word_no) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT doc, item_id, unnest(range(place, place + length)) AS word_no
          FROM passages JOIN windows USING (passage, length))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""
