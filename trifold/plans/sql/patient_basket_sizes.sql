-- Per cancer type and basket size, the number of cohort records with such a basket.
WITH act AS (
  SELECT patient_id, gene_id FROM expression
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
),
sizes AS (SELECT patient_id, count(DISTINCT gene_id) AS size FROM act GROUP BY patient_id),
cohorts AS (
  SELECT patient_id,
         unnest(list_distinct(list_filter(
           string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '),
           lambda t: t IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')))) AS disease
  FROM patients WHERE diseases IS NOT NULL
)
SELECT c.disease, s.size::INTEGER AS size, count(*)::BIGINT AS records
FROM cohorts c JOIN sizes s ON c.patient_id = s.patient_id
GROUP BY c.disease, s.size
