-- Divergence of the sources of each language, over every pair of sources and every common term.
WITH docs AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), common AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM docs)
    GROUP BY lang, term HAVING count(*) >= 30
), sizes AS (
    SELECT lang, count(*) AS size FROM common GROUP BY lang
), counted AS (
    SELECT lang, source, term, count(*) AS n
    FROM (SELECT lang, source, unnest(terms) AS term FROM docs) JOIN common USING (lang, term) GROUP BY ALL
), grouped AS (
    SELECT DISTINCT lang, source FROM docs
), grid AS (
    SELECT g.lang, g.source, c.term, coalesce(k.n, 0) AS n, sum(coalesce(k.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total
    FROM grouped g JOIN common c USING (lang) LEFT JOIN counted k USING (lang, source, term)
), priced AS (
    SELECT lang, source, term, n, 1 + (1000000000::hugeint * (n + 5)) // (total + 5 * size) AS p
    FROM grid JOIN sizes USING (lang)
), whole AS (
    SELECT lang, term, 1 + (1000000000::hugeint * (n + 5)) // (total + 5 * size) AS q
    FROM (SELECT lang, term, sum(n) AS n, sum(sum(n)) OVER (PARTITION BY lang) AS total FROM counted GROUP BY lang, term)
    JOIN sizes USING (lang)
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM priced x JOIN priced y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM grouped a JOIN grouped b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM priced JOIN whole USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::int AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
