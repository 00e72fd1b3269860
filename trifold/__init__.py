"""trifold: Spark DataFrame jobs for three analytics domains.

* photos: geotagged photo records and a place gazetteer (locality counts,
  top localities and their most used tags);
* genes: patient records and gene-expression readings (cancer type counts,
  frequent gene sets, association rules);
* cytometry: flow-cytometry events and sample metadata (per-researcher
  counts, k-means clustering, outlier trimming).

Every job is a lazy DataFrame plan built from Spark's built-in functions.
Iterative jobs (k-means, level-wise itemset mining) run a short driver loop
that only moves a handful of summary rows per round.
"""

__version__ = "0.1.0"
