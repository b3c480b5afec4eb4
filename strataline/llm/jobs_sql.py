"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

COMMON_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER equal AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""

SPELLING_VARIANTS_SQL = r"""
WITH RECURSIVE runs AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run FROM documents),
words AS (
    SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
    FROM runs WHERE length(run) >= 6 GROUP BY word HAVING n >= 5),
cuts AS (
    SELECT word, n, place, substr(word, 1, place) || substr(word, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(word))) AS place FROM words)),
near AS (
    SELECT a.word, b.word AS other, b.n FROM cuts a JOIN cuts b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM cuts a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM cuts a JOIN words b ON a.rest = b.word),
best AS (
    SELECT word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS form, max(n) AS form_n
    FROM near GROUP BY word),
forms AS (SELECT word, form, form_n FROM words JOIN best USING (word) WHERE form_n >= 5 * n),
chains AS (
    SELECT word, word AS root, 0 AS steps FROM words
    UNION ALL SELECT chains.word, form, steps + 1 FROM chains JOIN forms ON root = forms.word),
roots AS (SELECT word, arg_max(root, steps) AS root FROM chains GROUP BY word)
SELECT word, forms.form, root, n, coalesce(n_near, 0) AS n_near, forms.form_n
FROM words JOIN roots USING (word) LEFT JOIN best USING (word) LEFT JOIN forms USING (word)
"""
