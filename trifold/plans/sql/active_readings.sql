-- Expression readings counted as active.
WITH act AS (
  SELECT patient_id, gene_id, expression_value FROM expression
  WHERE gene_id IS NOT NULL AND expression_value IS NOT NULL AND NOT isnan(expression_value)
    AND expression_value > 1250000
)
SELECT patient_id, gene_id, expression_value FROM act
