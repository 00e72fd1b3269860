-- Lift of every frequent gene pair within each cancer type's baskets.
WITH act AS (
  SELECT patient_id, gene_id FROM expression
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
),
cohort AS (
  SELECT patient_id, unnest(list_distinct(list_filter(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '),
         lambda t: t IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')))) AS disease
  FROM patients WHERE diseases IS NOT NULL
),
genesets AS (SELECT patient_id, list_sort(list_distinct(list(gene_id))) AS genes FROM act GROUP BY patient_id),
baskets AS (SELECT row_number() OVER () AS bid, c.disease, g.genes FROM cohort c JOIN genesets g ON c.patient_id = g.patient_id),
nb AS (SELECT disease, count(*)::DOUBLE AS n FROM baskets GROUP BY disease),
ex AS (SELECT bid, disease, unnest(genes) AS gene FROM baskets),
singles AS (
  SELECT e.disease, e.gene, count(*)::BIGINT AS s FROM ex e GROUP BY e.disease, e.gene
  HAVING count(*)::DOUBLE >= 0.3 * (SELECT n FROM nb WHERE nb.disease = e.disease)
),
pairs AS (
  SELECT a.disease, a.gene AS g1, b.gene AS g2, count(*)::BIGINT AS support
  FROM ex a JOIN ex b ON a.bid = b.bid AND a.gene < b.gene
  GROUP BY a.disease, a.gene, b.gene
  HAVING count(*)::DOUBLE >= 0.3 * (SELECT n FROM nb WHERE nb.disease = a.disease)
)
SELECT p.disease, [p.g1, p.g2] AS items, p.support,
       p.support::DOUBLE * nb.n / (s1.s::DOUBLE * s2.s::DOUBLE) AS lift
FROM pairs p
JOIN singles s1 ON s1.disease = p.disease AND s1.gene = p.g1
JOIN singles s2 ON s2.disease = p.disease AND s2.gene = p.g2
JOIN nb ON nb.disease = p.disease
