-- Per gene, readings of cancer-cohort patients: count, active, patients, mean.
WITH cohort AS (
  SELECT DISTINCT patient_id FROM patients
  WHERE diseases IS NOT NULL
    AND len(list_filter(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda t: t IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma'))) > 0
)
SELECT e.gene_id, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE e.expression_value > 1250000)::BIGINT AS active,
       count(DISTINCT e.patient_id)::BIGINT AS patients,
       avg(e.expression_value) AS mean_value
FROM expression e
WHERE e.gene_id IS NOT NULL AND e.expression_value IS NOT NULL AND NOT isnan(e.expression_value)
  AND e.patient_id IN (SELECT patient_id FROM cohort)
GROUP BY e.gene_id
