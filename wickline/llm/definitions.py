"""DuckDB reference queries for the parts of the corpus jobs expressible in SQL. Tests compare job output to these."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_WORDS_SQL = _WORDS_SQL.replace("text", _LOWER_SQL_TEMPLATE.format("text"))

# CRC-32 of the id's digits: XOR in each byte, then run eight steps of the reflected polynomial (each marked by -1).
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten(list_transform(string_split(doc_id::VARCHAR, ''), lambda c: [ascii(c)::BIGINT] || repeat([-1], 8))),
    lambda crc, step: if(step >= 0, xor(crc, step), xor(crc >> 1, (crc & 1) * 3988292384)),
    4294967295))"""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""

WORD_STATISTICS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body, {_WORDS_SQL} AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), recurring AS (
    SELECT * FROM windows QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered FROM recurring, range(3) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""

SHINGLE_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, range(1, greatest(len(words) - 4, least(len(words), 1)) + 1) AS starts,
           list_distinct(list_transform(starts, lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles,
           len(shingles) AS n_shingles
    FROM (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents)
), held AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

UNIGRAM_SCORES_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, {_ID_CRC32_SQL} % 10 = 0 AS held_out, list_append({_LOWER_WORDS_SQL}, '') AS tokens FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(tokens) AS token FROM texts
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

# `verdict` is null when no site rule matches.
SITE_RULES_SQL = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id, {_LOWER_SQL_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       arg_max(verdict, length(site || prefix)) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL
"""
