"""Brute-force DuckDB reference implementations of the corpus queries, used in tests."""

URL_FILTER_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
located AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""

# Connected components over `ids` and `links`: label each id with the smallest reachable id.
_COMPONENTS = """
reach(id, reached) AS (
    SELECT id, id FROM ids
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.reached),
components AS (SELECT id, min(reached) AS component_id FROM reach GROUP BY id)
"""

MINHASH_DEDUP_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
ids AS (
    SELECT id, list_distinct(list_transform(
        range(if(len(words) = 0, 0, greatest(1, len(words) - 3))),
        lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
    FROM worded),
members AS (SELECT DISTINCT id, len(shingles) AS size, unnest(shingles) AS shingle FROM ids),
links AS (
    SELECT a.id, b.id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM ids JOIN components USING (id)
"""

WARC_ROUND_TRIP_SQL = """
WITH described AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL)
               AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM described
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(10, len(words)) AS width, unnest(list_transform(
        range(greatest(1, len(words) - 9)),
        lambda i: array_to_string(words[i + 1 : i + 10], ' '))) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT n, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1),
        lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
hit AS (
    SELECT n, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (passage)),
hits AS (
    SELECT n, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON hits.n = docs.n
"""

EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT DISTINCT * FROM ids
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0),
links AS (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = ids.id) AS n_links,
       component_id, id = component_id AS kept
FROM ids JOIN components USING (id)
"""
