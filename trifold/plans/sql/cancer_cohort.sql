-- Patient records with a cancer token, with the first such token.
SELECT patient_id, toks[1] AS disease FROM (
  SELECT patient_id,
         list_filter(string_split(regexp_replace(diseases, '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ' '), lambda t: t IN ('breast-cancer', 'prostate-cancer', 'pancreatic-cancer', 'leukemia', 'lymphoma')) AS toks
  FROM patients WHERE diseases IS NOT NULL
) s WHERE len(toks) > 0
