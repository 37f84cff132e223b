-- What collocations returns for the documents table.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
  FROM documents
), windows AS (
  SELECT lang, unnest(list_zip(w, w[2:], w[3:])) AS x FROM pieces
), f AS MATERIALIZED (
  SELECT lang, [x[1], x[2], x[3]][1:k] AS words, array_to_string([x[1], x[2], x[3]][1:k], ' ') AS phrase, count(*)::HUGEINT AS n
  FROM windows, (VALUES (1), (2), (3)) s(k) WHERE CASE k WHEN 1 THEN x[1] WHEN 2 THEN x[2] ELSE x[3] END IS NOT NULL GROUP BY ALL
), parts AS MATERIALIZED (
  SELECT lang, phrase, n AS a, k, array_to_string(words[1:k], ' ') AS before, array_to_string(words[k + 1:], ' ') AS after
  FROM f, (VALUES (1), (2)) s(k) WHERE n >= 10 AND len(words) > k
), cuts AS (
  SELECT p.*, x.n AS l, y.n AS r, 1000000 * a * a // (x.n * y.n) AS score
  FROM parts p JOIN (SELECT *, lang || ' ' || phrase AS key FROM f WHERE n >= 10) x ON x.key = p.lang || ' ' || before
  JOIN (SELECT *, lang || ' ' || phrase AS key FROM f WHERE n >= 10) y ON y.key = p.lang || ' ' || after
), scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
), around AS (
  SELECT lang, unnest([words[1] || ' ' || words[2], words[2] || ' ' || words[3]]) AS phrase, n
  FROM f WHERE len(words) = 3 AND n >= 10
), longer AS (
  SELECT lang, phrase, max(n) AS most FROM around GROUP BY ALL
), kept AS (
  SELECT s.* FROM scored s LEFT JOIN longer o USING (lang, phrase) WHERE o.most IS NULL OR 100 * o.most < 50 * s.a
), total AS (
  SELECT lang, sum(n) AS n FROM f WHERE len(words) = 1 GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase))::INT AS rank,
       phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN total USING (lang) QUALIFY rank <= 2000
