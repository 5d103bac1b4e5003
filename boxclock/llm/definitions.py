"""DuckDB SQL reference implementations of the exact corpus queries. Tests compare the Spark jobs against them."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_TERMS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
item_windows AS (
    SELECT item_id, size, words[start + 1 : start + size] AS phrase
    FROM items, unnest(range(len(words) - size + 1)) AS starts(start)
    WHERE size > 0),
text_windows AS (
    SELECT doc_id, unnest(
        [{{start: start, phrase: words[start + 1 : start + size]}} FOR start IN range(len(words) - size + 1)],
        max_depth := 2)
    FROM texts, (SELECT DISTINCT size FROM item_windows)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM text_windows JOIN item_windows USING (phrase)),
hits AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id))) AS item_ids
    FROM texts LEFT JOIN hit_words USING (doc_id)
    GROUP BY ALL)
SELECT doc_id, n_words, n_hit, len(item_ids) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, item_ids
FROM hits
"""

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(words[start + 1 : start + 4], ' ')
         FOR start IN range(greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM texts),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS partner FROM texts
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id)
SELECT doc_id, len(shingles) AS n_shingles, min(partner) AS component_id, count(*) - 1 AS n_connected
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content
    FROM lines
    WHERE content <> ''),
windows AS (
    SELECT doc_id, number AS first_line, max(number) OVER three AS last_line, list(content) OVER three AS contents
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    SELECT * FROM windows
    WHERE len(contents) = 3
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS remaining,
           list(number::INT ORDER BY number) FILTER (gone) AS numbers
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id)
SELECT documents.* REPLACE (remaining AS text), coalesce(numbers, []) AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
