"""Brute-force DuckDB reference SQL for some of the `queries`, written without any index."""

from __future__ import annotations

from farelens.llm.decontamination import UNSPACED_SCRIPTS
from farelens.llm.queries import URL_RULES
from farelens.llm.url_filter import SOFT_TERMS, STRICT_TERMS

_RULES = ", ".join(repr((rule.verdict, rule.host, rule.path)) for rule in URL_RULES)
_SOFT_TERMS = ", ".join(map(repr, SOFT_TERMS.items()))

URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {_RULES}),
soft(term, weight) AS (VALUES {_SOFT_TERMS}),
located AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
    regexp_extract_all(lower(url_decode(coalesce(url, ''))), '\pL+') AS words
  FROM pages),
ruled AS (
  SELECT page_id, r.host || r.path AS rule, r.verdict
  FROM located p JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC, verdict DESC) = 1),
weighed AS (
  SELECT page_id, count(*) AS hits, sum(weight)::DOUBLE AS weight
  FROM (SELECT page_id, unnest(list_distinct(words)) AS term FROM located) JOIN soft USING (term)
  GROUP BY page_id),
counted AS (
  SELECT page_id, host, path,
    len([word FOR word IN words IF word IN {STRICT_TERMS}])::INT AS strict_hits,
    coalesce(hits, 0)::INT AS soft_hits, coalesce(weight, 0) AS soft_weight
  FROM located LEFT JOIN weighed USING (page_id))
SELECT page_id, host, path, rule,
  coalesce(verdict, if(strict_hits > 0 OR soft_hits >= 2 AND soft_weight >= 2, 'block', 'allow'))
    AS verdict,
  strict_hits, soft_hits, soft_weight
FROM counted LEFT JOIN ruled USING (page_id)
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    regexp_replace(lower(text), '[{UNSPACED_SCRIPTS}]', ' \0 ', 'g'), '[\pL\pN]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item),
shingles AS (
  SELECT is_item, id, unnest(list_distinct([
    array_to_string(words[start:start + width - 1], ' ')
    FOR start IN generate_series(1, len(words) - width + 1)])) AS shingle
  FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 5) WHERE width > 0),
items AS (
  SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
  FROM shingles WHERE is_item),
leaks AS (
  SELECT id AS doc_id, item_id, count(*) / size AS containment
  FROM shingles JOIN items USING (shingle) WHERE NOT is_item
  GROUP BY id, item_id, size HAVING containment >= 0.8),
found AS (
  SELECT doc_id, max(containment) AS best, list(item_id ORDER BY item_id) AS item_ids
  FROM leaks GROUP BY doc_id)
SELECT doc_id, best IS NOT NULL AS contaminated, coalesce(best, 0) AS containment,
  coalesce(item_ids, []) AS item_ids
FROM documents LEFT JOIN found USING (doc_id)
"""

# Two lines are within a word-level edit distance of 1 if and only if they share a wildcard pattern,
# where the wildcard either replaces a word or is inserted at a word boundary.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, line, row_number() OVER (ORDER BY doc_id, number) AS place,
    regexp_replace(line, '^[\s\pZ\v\x1c-\x1f\x85]+|[\s\pZ\v\x1c-\x1f\x85]+$', '', 'g') AS trimmed,
    regexp_extract_all(line, '[^\s\pZ\v\x1c-\x1f\x85]+') AS words
  FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents))),
exact AS (
  SELECT place FROM lines WHERE trimmed <> ''
  QUALIFY place > min(place) OVER (PARTITION BY trimmed)),
holed AS (
  SELECT place, unnest(
    [hash(words[:i], i, words[i + 1:]) FOR i IN generate_series(0, len(words))] ||
    [hash(words[:i], i, words[i + 2:]) FOR i IN range(len(words))]) AS pattern
  FROM lines WHERE len(words) >= 5 AND place NOT IN (FROM exact)),
edited AS (SELECT place FROM holed QUALIFY place > min(place) OVER (PARTITION BY pattern)),
marked AS (
  SELECT *, near OR copied AS gone
  FROM (SELECT *, place IN (FROM edited) AS near, place IN (FROM exact) AS copied FROM lines)),
rewritten AS (
  SELECT doc_id, count_if(gone) AS removed, count_if(near) AS near_removed,
    coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') AS kept
  FROM marked GROUP BY doc_id)
SELECT doc_id, kept AS text, coalesce(removed, 0)::BIGINT AS lines_removed,
  coalesce(near_removed, 0)::BIGINT AS near_lines_removed
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

TRAINING_TRIPLES_SQL = """
WITH usable AS (
  SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
  FROM embeddings
  WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
  SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS agrees,
    list_dot_product(a.vector, r.vector)::BIGINT AS score
  FROM usable a JOIN usable r ON a.vec_id <> r.vec_id WHERE a.vec_id % 50 = 0),
positives AS (
  FROM scored WHERE agrees
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT anchor_id, p.vec_id AS positive_id,
  row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT AS rank,
  n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.agrees AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

# The columns of `rule_verdicts` that do not depend on the fitted model.
BASE_COUNTS_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    [line FOR line IN string_split(coalesce(text, ''), chr(10))
      IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents),
runs AS (
  SELECT doc_id, place, [word, lead(word) OVER own, lead(word, 2) OVER own] AS run
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
  WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (
  SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
  FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
repeats AS (SELECT doc_id, count(DISTINCT place) AS covered FROM repeated GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
  coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars, n_symbols,
  len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
