-- Final table of the stream: weekly pairs, each reading once.
WITH diag AS (
  SELECT patient_id, tok AS disease
  FROM (
    SELECT patient_id, unnest(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) AS tok
    FROM patients WHERE diseases IS NOT NULL
  ) s
  WHERE tok IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')
), act AS (
  SELECT DISTINCT reading_id, patient_id, gene_id, date_trunc('week', read_at)::DATE AS week_start FROM timed_readings
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
)
SELECT a.week_start, d.disease, count(*)::BIGINT AS n
FROM diag d JOIN act a ON d.patient_id = a.patient_id
WHERE a.gene_id = 42
GROUP BY a.week_start, d.disease
