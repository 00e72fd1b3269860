-- Per cancer type and gene, diagnosis and active reading pairs.
WITH diag AS (
  SELECT patient_id, tok AS disease
  FROM (
    SELECT patient_id, unnest(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) AS tok
    FROM patients WHERE diseases IS NOT NULL
  ) s
  WHERE tok IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')
), act AS (
  SELECT patient_id, gene_id, expression_value FROM expression
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
)
SELECT d.disease, a.gene_id, count(*)::BIGINT AS n, count(DISTINCT d.patient_id)::BIGINT AS patients
FROM diag d JOIN act a ON d.patient_id = a.patient_id
GROUP BY d.disease, a.gene_id
