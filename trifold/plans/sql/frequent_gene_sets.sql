-- Frequent gene sets of one and two genes.
WITH act AS (
  SELECT patient_id, gene_id, expression_value FROM expression
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
),
cohort AS (
  SELECT patient_id FROM patients
  WHERE diseases IS NOT NULL
    AND len(list_filter(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda t: t IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma'))) > 0
),
genesets AS (
  SELECT patient_id, list_sort(list_distinct(list(gene_id))) AS genes FROM act GROUP BY patient_id
),
baskets AS (
  SELECT row_number() OVER () AS bid, c.patient_id, g.genes FROM cohort c JOIN genesets g ON c.patient_id = g.patient_id
),
nb AS (SELECT count(*)::DOUBLE AS n FROM baskets),
ex AS (SELECT bid, unnest(genes) AS gene FROM baskets),
singles AS (
  SELECT [gene] AS items, count(*)::BIGINT AS support FROM ex GROUP BY gene
  HAVING count(*)::DOUBLE >= 0.3 * (SELECT n FROM nb)
),
pairs AS (
  SELECT [a.gene, b.gene] AS items, count(*)::BIGINT AS support
  FROM ex a JOIN ex b ON a.bid = b.bid AND a.gene < b.gene
  GROUP BY a.gene, b.gene
  HAVING count(*)::DOUBLE >= 0.3 * (SELECT n FROM nb)
),
fis AS (SELECT * FROM singles UNION ALL SELECT * FROM pairs),
rules AS (
  SELECT [p.items[1]] AS antecedent, [p.items[2]] AS consequent, p.support::DOUBLE / s.support::DOUBLE AS confidence
  FROM pairs p JOIN singles s ON s.items[1] = p.items[1]
  UNION ALL
  SELECT [p.items[2]], [p.items[1]], p.support::DOUBLE / s.support::DOUBLE
  FROM pairs p JOIN singles s ON s.items[1] = p.items[2]
)
SELECT items, support FROM fis
