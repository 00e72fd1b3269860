-- One row per cancer token of each patient record.
WITH diag AS (
  SELECT patient_id, tok AS disease
  FROM (
    SELECT patient_id, unnest(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' ')) AS tok
    FROM patients WHERE diseases IS NOT NULL
  ) s
  WHERE tok IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')
)
SELECT patient_id, disease FROM diag
