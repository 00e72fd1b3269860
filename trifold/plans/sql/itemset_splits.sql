-- Every split of each stored gene set into antecedent and consequent.
WITH sets AS (
  SELECT support, list_sort(list_distinct(string_split(items, chr(9)))) AS items FROM gene_itemsets
),
masks AS (
  SELECT support, items, unnest(range(1, (1 << len(items)) - 1)) AS mask FROM sets WHERE len(items) >= 2
)
SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
       list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent,
       support
FROM masks
