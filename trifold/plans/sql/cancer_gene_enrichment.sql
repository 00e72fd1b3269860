-- Records with and without each cancer in which a gene is measured and active.
WITH r AS (SELECT patient_id, coalesce(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), []) AS tokens FROM patients),
m AS (
  SELECT patient_id, gene_id, bool_or(expression_value > 1250000) AS active
  FROM expression WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
  GROUP BY 1, 2
),
c AS (
  SELECT disease, gene_id,
         count(*) FILTER (WHERE list_contains(tokens, disease))::BIGINT AS measured_with,
         count(*) FILTER (WHERE list_contains(tokens, disease) AND active)::BIGINT AS active_with,
         count(*) FILTER (WHERE NOT list_contains(tokens, disease))::BIGINT AS measured_without,
         count(*) FILTER (WHERE NOT list_contains(tokens, disease) AND active)::BIGINT AS active_without
  FROM r JOIN m USING (patient_id)
  CROSS JOIN (SELECT unnest(['breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma']) AS disease)
  GROUP BY 1, 2
)
SELECT *, (active_with + 0.5::DOUBLE) * (measured_without - active_without + 0.5::DOUBLE)
          / ((measured_with - active_with + 0.5::DOUBLE) * (active_without + 0.5::DOUBLE)) AS odds_ratio
FROM c WHERE measured_with > 0
