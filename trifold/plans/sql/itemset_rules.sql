-- Confident rules from the stored gene sets.
WITH sets AS (
  SELECT support, list_sort(list_distinct(string_split(items, chr(9)))) AS items FROM gene_itemsets
),
masks AS (
  SELECT support, items, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM sets WHERE len(items) >= 2
),
splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent,
         support
  FROM masks
)
SELECT s.antecedent, s.consequent, s.support::DOUBLE / a.support::DOUBLE AS confidence
FROM splits s JOIN sets a ON a.items = s.antecedent
WHERE a.support <> 0 AND s.support::DOUBLE / a.support::DOUBLE >= 0.6
