-- Drug response of cancer records by whether a gene is active.
WITH r AS (
  SELECT patient_id, drug_response AS x FROM patients
  WHERE isfinite(drug_response)
    AND list_has_any(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), ['breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma'])
),
m AS (
  SELECT patient_id, gene_id, bool_or(expression_value > 1250000) AS active
  FROM expression WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
  GROUP BY 1, 2
),
g AS (
  SELECT gene_id, count(*) FILTER (WHERE active)::BIGINT AS n_active, count(*) FILTER (WHERE NOT active)::BIGINT AS n_inactive,
         avg(x) FILTER (WHERE active) AS mean_active, avg(x) FILTER (WHERE NOT active) AS mean_inactive,
         var_samp(x) FILTER (WHERE active) AS va, var_samp(x) FILTER (WHERE NOT active) AS vi
  FROM r JOIN m USING (patient_id) GROUP BY 1
)
SELECT gene_id, n_active, n_inactive, mean_active, mean_inactive,
       CASE WHEN sqrt(va / n_active + vi / n_inactive) >= 1e-9
            THEN (mean_active - mean_inactive) / sqrt(va / n_active + vi / n_inactive) END AS t
FROM g WHERE n_active >= 5 AND n_inactive >= 5
