-- What source_divergence returns for the documents table.
WITH docs AS (
  SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), words AS (
  SELECT d, lang, source, unnest(terms) AS term FROM docs
), kept AS (
  SELECT lang, term, count(*)::HUGEINT AS total FROM words GROUP BY lang, term HAVING count(DISTINCT d) >= 3
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), counts AS (
  SELECT lang, source, term, count(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), grid AS (
  SELECT g.lang, g.source, k.term, k.total, coalesce(c.n, 0) AS n
  FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
  SELECT *, 1 + 1000000000 * (n + 1) // (sum(n) OVER s + count(*) OVER s)::HUGEINT AS p,
         1 + 1000000000 * (total + 1) // (sum(total) OVER s + count(*) OVER s)::HUGEINT AS q
  FROM grid WINDOW s AS (PARTITION BY lang, source)
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
         (SELECT coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) FROM shares x JOIN shares y USING (lang, term)
          WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
