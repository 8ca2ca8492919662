"""Reference DuckDB SQL for the exact corpus queries, used by the tests to compute expected results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(10, len(words)) AS size,
           unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), passages AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word_no
    FROM passages JOIN windows USING (size, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWERCASE_TEXT}, chr(10)) AS folded
    FROM documents
), keyed AS (
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
           regexp_replace(unnest(folded), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM split
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERCASE_TEXT}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
), totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, run, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
          FROM pieces, range(1, 6) sizes(size))
    GROUP BY ALL HAVING f >= 100
), contained AS (
    SELECT lang, f, unnest([run[i:i + size - 1] FOR i IN range(1, len(run) - size + 2)]) AS run
    FROM counts, range(2, 5) sizes(size) WHERE size < len(counts.run)
), cuts AS (
    SELECT lang, run, f AS a, unnest(range(1, len(run))) AS k
    FROM counts c WHERE NOT EXISTS (FROM contained o WHERE o.lang = c.lang AND o.run = c.run AND o.f >= c.f)
), scored AS (
    SELECT c.lang, array_to_string(c.run, ' ') AS phrase, a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.run = c.run[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.run = c.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.run ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""
