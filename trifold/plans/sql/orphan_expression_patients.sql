-- Expression patient ids with no patient record.
SELECT patient_id, count(*)::BIGINT AS readings,
       regexp_replace(patient_id, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL) AS trimmed_match
FROM expression
WHERE patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
GROUP BY patient_id
