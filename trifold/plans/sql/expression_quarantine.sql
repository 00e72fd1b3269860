-- Readings the gene jobs cannot use, with the first reason.
SELECT patient_id, gene_id, expression_value, reason FROM (
  SELECT e.*,
         CASE WHEN gene_id IS NULL THEN 'missing_gene'
              WHEN expression_value IS NULL OR isnan(expression_value) THEN 'bad_value'
              WHEN patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) THEN 'unknown_patient'
         END AS reason
  FROM expression e
) s WHERE reason IS NOT NULL
