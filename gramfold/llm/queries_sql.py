"""Brute-force DuckDB reference queries for the jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_CASE = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS size,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id, first(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts WINDOW ranked AS (PARTITION BY content ORDER BY size DESC, doc_id NULLS LAST)"""

NEAR_DEDUP = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
         unnest([array_to_string(words[i:i + 4], ' ')
                 FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
  SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
  GROUP BY a.doc_id, b.doc_id, a.size, b.size
  HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable(doc_id, other) AS (
  SELECT doc_id, doc_id FROM texts
  UNION SELECT r.doc_id, links.other FROM reachable r JOIN links ON r.other = links.doc_id)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable r GROUP BY doc_id"""

_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
  SELECT CAST(item_id AS VARCHAR) AS item_id,
         unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM items WHERE size > 0),
places AS (
  SELECT doc_id, size, words, unnest(range(1, len(words) - size + 2)) AS start
  FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)),
hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
  FROM places JOIN windows ON words[start:start + size - 1] = phrase),
found AS (
  SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
         string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
  FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""
