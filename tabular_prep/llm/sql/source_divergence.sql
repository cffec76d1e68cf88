WITH docs AS (
  SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents
), used AS (
  SELECT lang, source, term, count(*) AS n, count(DISTINCT doc_id) AS docs
  FROM (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs) GROUP BY ALL
), kept AS (
  SELECT lang, term, sum(n) AS n FROM used GROUP BY ALL HAVING sum(docs) >= 3
), lang_size AS (
  SELECT lang, sum(n)::HUGEINT + count(*) AS whole, count(*) AS v FROM kept GROUP BY lang
), groups AS (
  SELECT DISTINCT lang, source FROM docs
), grid AS (
  SELECT groups.lang, groups.source, kept.term, coalesce(used.n, 0) AS n, kept.n AS lang_n
  FROM groups JOIN kept USING (lang) LEFT JOIN used USING (lang, source, term)
), chances AS (
  SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + v) AS p,
         1 + 1000000000::HUGEINT * (lang_n + 1) // whole AS q
  FROM grid JOIN lang_size USING (lang)
), measured AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN (
    SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // y.p) AS value
    FROM chances x JOIN chances y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
  ) d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM chances WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM measured QUALIFY part = 'pair' OR rank <= 200
