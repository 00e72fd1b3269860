"""Gene jobs: cancer cohorts, active readings, frequent gene sets and rules.

Expression readings are the large table. Joins between diagnoses and
readings are many-to-many on ``patient_id``; both sides are first reduced
to one row per (patient, key) with a multiplicity, so the join emits one row
per patient and key pair instead of one per reading pair, and bag counts are
recovered as products of multiplicities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trifold.functions.genes import ACTIVE_THRESHOLD, CANCERS, cancer_tokens, is_active
from trifold.functions.text import strip_whitespace
from trifold.operators.itemsets import (
    association_rules,
    containment_support,
    frequent_items,
    frequent_itemsets,
    rule_splits,
)
from trifold.operators.sketches import MAX_COUNTERS
from trifold.session import cut_lineage

MIN_SUPPORT = 0.3
MAX_SIZE = 2
MIN_CONFIDENCE = 0.6
GENE = 42


# ---------------------------------------------------------------- cohorts


def cancer_diagnoses(patients: DataFrame, cancers=CANCERS) -> DataFrame:
    """One row per cancer token of each patient record: ``patient_id, disease``."""
    return patients.select("patient_id", F.explode(cancer_tokens(F.col("diseases"), cancers)).alias("disease"))


def cancer_cohort(patients: DataFrame, cancers=CANCERS) -> DataFrame:
    """Patient records with a cancer token, once per record, with the first such token."""
    return (
        patients.select(
            "patient_id", F.try_element_at(cancer_tokens(F.col("diseases"), cancers), F.lit(1)).alias("disease")
        )
        .where(F.col("disease").isNotNull())
    )


def active_readings(expression: DataFrame, threshold: float = ACTIVE_THRESHOLD, gene: int | None = None) -> DataFrame:
    """Readings counted as active, optionally of one gene; repeats kept."""
    cond = is_active(F.col("gene_id"), F.col("expression_value"), threshold)
    if gene is not None:
        cond = cond & (F.col("gene_id") == F.lit(gene))
    return expression.where(cond).select("patient_id", "gene_id", "expression_value")


def _diagnosis_multiplicity(patients: DataFrame) -> DataFrame:
    return cancer_diagnoses(patients).groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("dn"))


def diagnoses_with_gene(diagnoses: DataFrame, active: DataFrame) -> DataFrame:
    """Diagnosis rows paired with active readings of the same patient, as multiplicities.

    Both sides are reduced to one row per (patient, key) first; the result
    has ``disease, gene_id, pairs`` per patient, where ``pairs`` is the number
    of (diagnosis row, reading row) pairs the full many-to-many join would
    give.
    """
    d = diagnoses.groupBy("patient_id", "disease").agg(F.count(F.lit(1)).alias("dn"))
    a = active.groupBy("patient_id", "gene_id").agg(F.count(F.lit(1)).alias("an"))
    return d.join(a, "patient_id").select(
        "patient_id", "disease", "gene_id", (F.col("dn") * F.col("an")).alias("pairs")
    )


def sum_by_key(df: DataFrame, key: str | list[str], weight: str, name: str = "n") -> DataFrame:
    """Sum of ``weight`` per key (partial sums map-side, final sums after the shuffle)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(weight).alias(name))


def cancer_type_counts(
    patients: DataFrame, expression: DataFrame, gene: int = GENE, threshold: float = ACTIVE_THRESHOLD
) -> DataFrame:
    """Per cancer type, the number of (diagnosis, active reading of ``gene``) pairs."""
    pairs = diagnoses_with_gene(cancer_diagnoses(patients), active_readings(expression, threshold, gene))
    return sum_by_key(pairs, "disease", "pairs")


def distinct_cancer_patient_counts(
    patients: DataFrame, expression: DataFrame, gene: int = GENE, threshold: float = ACTIVE_THRESHOLD
) -> DataFrame:
    """Per cancer type, distinct patients with an active reading of ``gene``, and the bag count.

    Each row of :func:`diagnoses_with_gene` is one (patient, disease) here,
    so counting rows counts distinct patients.
    """
    pairs = diagnoses_with_gene(cancer_diagnoses(patients), active_readings(expression, threshold, gene))
    return pairs.groupBy("disease").agg(F.count(F.lit(1)).alias("patients"), F.sum("pairs").alias("pairs"))


def cancer_gene_activity(patients: DataFrame, expression: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Per cancer type and gene: diagnosis-reading pairs and distinct patients."""
    pairs = diagnoses_with_gene(cancer_diagnoses(patients), active_readings(expression, threshold))
    return pairs.groupBy("disease", "gene_id").agg(F.sum("pairs").alias("n"), F.count(F.lit(1)).alias("patients"))


def expression_quarantine(expression: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings the gene jobs cannot use, each with its first reason."""
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("gene_id").isNull(), "missing_gene")
        .when(F.col("expression_value").isNull() | F.isnan("expression_value"), "bad_value")
        .when(F.col("known").isNull(), "unknown_patient")
    )
    return (
        expression.join(known, "patient_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("patient_id", "gene_id", "expression_value", "reason")
    )


def usable_readings(expression: DataFrame, patients: DataFrame) -> DataFrame:
    """Readings that pass every check of :func:`expression_quarantine`."""
    known = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return expression.where(
        F.col("gene_id").isNotNull() & F.col("expression_value").isNotNull() & ~F.isnan("expression_value")
    ).join(known, "patient_id", "left_semi")


def orphan_expression_patients(expression: DataFrame, patients: DataFrame) -> DataFrame:
    """Expression patient ids with no patient record, and whether trimming would match one."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    per_id = expression.groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings"))
    orphans = per_id.join(ids, "patient_id", "left_anti")
    trimmed = strip_whitespace(F.col("patient_id"))
    return (
        orphans.withColumn("trimmed", trimmed)
        .join(ids.select(F.col("patient_id").alias("trimmed"), F.lit(True).alias("hit")), "trimmed", "left")
        .select("patient_id", "readings", F.coalesce("hit", F.lit(False)).alias("trimmed_match"))
    )


# ---------------------------------------------------------------- baskets


def patient_gene_sets(expression: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Distinct active genes per patient id, ascending: ``patient_id, genes``.

    A basket is bounded by the gene panel, so collecting one per patient is
    safe; partial aggregation dedups repeated readings map-side.
    """
    return build_baskets(active_readings(expression, threshold), "patient_id", "gene_id", "genes")


def build_baskets(df: DataFrame, key: str, item: str, name: str = "items") -> DataFrame:
    """Distinct items per key, ascending: ``key, name``."""
    return df.groupBy(key).agg(F.array_sort(F.collect_set(item)).alias(name))


def cohort_baskets(baskets: DataFrame, cohort: DataFrame) -> DataFrame:
    """Baskets of the cohort's records: one row per cohort record with a basket."""
    return cohort.select("patient_id").join(baskets, "patient_id")


def patient_gene_baskets(patients: DataFrame, expression: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """One basket per cancer-cohort record whose patient has an active reading."""
    cohort = cancer_cohort(patients)
    readings = expression.join(cohort.select("patient_id").distinct(), "patient_id", "left_semi")
    return cohort_baskets(patient_gene_sets(readings, threshold), cohort)


def frequent_genes(
    patients: DataFrame, expression: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Genes in at least ``min_support`` of the cohort baskets: ``gene_id, support, fraction``."""
    baskets = patient_gene_baskets(patients, expression).select(F.col("genes").alias("items"))
    items = frequent_items(baskets, min_support)
    return items.select(
        F.col("item").alias("gene_id"),
        "support",
        (F.col("support").cast("double") / F.col("n_baskets").cast("double")).alias("fraction"),
    )


def frequent_gene_sets(
    patients: DataFrame,
    expression: DataFrame,
    min_support: float = MIN_SUPPORT,
    max_size: int | None = MAX_SIZE,
) -> DataFrame:
    """Frequent gene sets of the cohort baskets: ``items, size, support``."""
    baskets = patient_gene_baskets(patients, expression).select(F.col("genes").alias("items"))
    return frequent_itemsets(baskets, min_support, max_size=max_size)


def gene_association_rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Confident rules from frequent gene sets: ``antecedent, consequent, confidence``."""
    return association_rules(itemsets, min_confidence).select("antecedent", "consequent", "confidence")


def rules_by_cancer_type(
    patients: DataFrame,
    expression: DataFrame,
    min_support: float = MIN_SUPPORT,
    max_size: int = MAX_SIZE,
    min_confidence: float = MIN_CONFIDENCE,
    cancers=CANCERS,
) -> DataFrame:
    """Frequent gene sets and rules mined separately within each cancer type.

    All cancer types are mined in the same jobs, with the disease as a
    grouping key, rather than one run per type.
    """
    cohorts = patients.select(
        "patient_id", F.explode(F.array_distinct(cancer_tokens(F.col("diseases"), cancers))).alias("disease")
    )
    baskets = cohorts.join(patient_gene_sets(expression), "patient_id").select("disease", F.col("genes").alias("items"))
    sets = frequent_itemsets(baskets, min_support, max_size=max_size, group_cols=["disease"])
    return association_rules(sets, min_confidence, group_cols=["disease"]).select(
        "disease", "antecedent", "consequent", "support", "confidence"
    )


# ---------------------------------------------------------------- stored itemsets


def stored_itemsets(gene_itemsets: DataFrame) -> DataFrame:
    """A stored table of gene sets: items split on tabs, repeats removed, string order."""
    return gene_itemsets.select(
        "support", F.array_sort(F.array_distinct(F.split(F.col("items"), "\t"))).alias("items")
    )


def itemset_splits(gene_itemsets: DataFrame) -> DataFrame:
    """Every antecedent/consequent split of each stored set, with the set's support."""
    return rule_splits(stored_itemsets(gene_itemsets), carry=["support"]).select("antecedent", "consequent", "support")


def itemset_rules(gene_itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Confident rules from a stored table of gene sets (items compared as text)."""
    return association_rules(stored_itemsets(gene_itemsets), min_confidence).select(
        "antecedent", "consequent", "confidence"
    )


def itemset_support(gene_itemsets: DataFrame, patients: DataFrame, expression: DataFrame) -> DataFrame:
    """Recount each stored gene set's support over the current cohort baskets.

    Baskets are keyed by patient id with a weight (its number of cohort
    records), so identical baskets of repeated records are counted once per
    record without being duplicated.
    """
    parsed = gene_itemsets.select(
        F.col("support").alias("stored"),
        F.transform(F.split(F.col("items"), "\t"), lambda x: x.try_cast("bigint")).alias("raw"),
    ).where(F.forall("raw", lambda x: x.isNotNull()))
    sets = parsed.select(
        F.array_sort(F.array_distinct("raw")).alias("items"), "stored"
    ).withColumn("set_id", F.monotonically_increasing_id()).transform(cut_lineage)
    cohort = cancer_cohort(patients).groupBy("patient_id").agg(F.count(F.lit(1)).alias("weight"))
    baskets = cut_lineage(
        cohort.join(patient_gene_sets(expression), "patient_id").select(
            "patient_id", "weight", F.col("genes").alias("items")
        )
    )
    n = baskets.agg(F.sum("weight")).first()[0] or 0
    support = containment_support(baskets, sets, "patient_id", "weight")
    fraction = F.col("support").cast("double") / F.lit(float(n)) if n else F.lit(0.0)
    return (
        sets.join(support, "set_id", "left")
        .select("items", "stored", F.coalesce("support", F.lit(0)).cast("long").alias("support"))
        .withColumn("fraction", fraction)
    )


# ---------------------------------------------------------------- text lines


def itemset_line() -> Column:
    """``support⇥item⇥item…`` with items in ascending numeric order."""
    sorted_items = F.array_sort("items")
    return F.concat_ws("\t", F.col("support").cast("string"), F.array_join(sorted_items.cast("array<string>"), "\t"))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Each set's items and text line."""
    return itemsets.select("items", itemset_line().alias("line"))


def rule_line() -> Column:
    """``lhs⇥rhs⇥confidence``; items space-joined in text order, confidence as a shortest decimal."""
    def side(col: str):
        return F.array_join(F.array_sort(F.col(col).cast("array<string>")), " ")

    return F.concat_ws("\t", side("antecedent"), side("consequent"), F.col("confidence").cast("string"))


def rule_lines(rules: DataFrame) -> DataFrame:
    """Each rule's two sides and text line."""
    return rules.select("antecedent", "consequent", rule_line().alias("line"))


def approx_frequent_genes(
    patients: DataFrame, expression: DataFrame, min_support: float = MIN_SUPPORT, relative_error: float = 0.005
) -> DataFrame:
    """Genes in at least ``min_support`` of cohort baskets, estimated in one pass.

    The sketch has room for far more genes than there are, so estimates stay
    within ``relative_error`` times the number of baskets; genes whose
    estimate reaches ``(min_support - relative_error / 2)`` of the baskets
    are reported.
    """
    genes = patient_gene_baskets(patients, expression).select(F.posexplode_outer("genes").alias("place", "gene_id"))
    found = genes.agg(
        F.call_function("approx_top_k", F.col("gene_id"), F.lit(MAX_COUNTERS), F.lit(MAX_COUNTERS)).alias("found"),
        F.count(F.when(F.coalesce("place", F.lit(0)) == 0, 1)).alias("baskets"),
    )
    floor = F.lit(min_support - relative_error / 2) * F.col("baskets").cast("double")
    return found.select(F.explode("found").alias("one"), "baskets").select(
        F.col("one.item").alias("gene_id"), F.col("one.count").alias("est"), floor.alias("floor")
    ).where(F.col("gene_id").isNotNull() & (F.col("est") >= F.col("floor"))).select("gene_id", "est")


def gene_expression_summary(
    patients: DataFrame, expression: DataFrame, threshold: float = ACTIVE_THRESHOLD
) -> DataFrame:
    """Per gene, over readings of cancer-cohort patients: readings, active ones, patients, mean value.

    Readings need a gene id and a value that is not NaN. A patient with
    several cohort records is counted once (semi-join on patient id).
    """
    cohort = cancer_cohort(patients).select("patient_id")
    readings = expression.where(
        F.col("gene_id").isNotNull() & F.col("expression_value").isNotNull() & ~F.isnan("expression_value")
    ).join(cohort, "patient_id", "left_semi")
    return readings.groupBy("gene_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("expression_value") > F.lit(threshold), 1)).alias("active"),
        F.countDistinct("patient_id").alias("patients"),
        F.avg("expression_value").alias("mean_value"),
    )


def patient_basket_sizes(patients: DataFrame, expression: DataFrame, cancers=CANCERS) -> DataFrame:
    """Per cancer type and basket size, the number of cohort records with a basket of that size.

    A record counts once for each distinct cancer token it holds.
    """
    cohorts = patients.select(
        "patient_id", F.explode(F.array_distinct(cancer_tokens(F.col("diseases"), cancers))).alias("disease")
    )
    sizes = patient_gene_sets(expression).select("patient_id", F.size("genes").alias("size"))
    return cohorts.join(sizes, "patient_id").groupBy("disease", "size").agg(F.count(F.lit(1)).alias("records")).select(
        "disease", F.col("size").cast("int").alias("size"), "records"
    )


def gene_pair_lift(
    patients: DataFrame, expression: DataFrame, min_support: float = MIN_SUPPORT, cancers=CANCERS
) -> DataFrame:
    """Lift of every frequent gene pair within each cancer type's baskets.

    ``lift = support(pair) * N / (support(a) * support(b))``, with N the
    cancer type's number of baskets; above 1 the genes are active together
    more often than independence would give.
    """
    cohorts = patients.select(
        "patient_id", F.explode(F.array_distinct(cancer_tokens(F.col("diseases"), cancers))).alias("disease")
    )
    baskets = cohorts.join(patient_gene_sets(expression), "patient_id").select("disease", F.col("genes").alias("items"))
    totals = baskets.groupBy("disease").agg(F.count(F.lit(1)).alias("n_baskets"))
    sets = frequent_itemsets(baskets, min_support, max_size=2, group_cols=["disease"])
    singles = sets.where(F.col("size") == 1).select("disease", F.col("items")[0].alias("gene"), F.col("support").alias("s"))
    pairs = sets.where(F.col("size") == 2).select("disease", "items", "support")
    a = singles.select("disease", F.col("gene").alias("a"), F.col("s").alias("sa"))
    b = singles.select("disease", F.col("gene").alias("b"), F.col("s").alias("sb"))
    lift = (F.col("support").cast("double") * F.col("n_baskets").cast("double")) / (
        F.col("sa").cast("double") * F.col("sb").cast("double")
    )
    return (
        pairs.withColumn("a", F.col("items")[0])
        .withColumn("b", F.col("items")[1])
        .join(a, ["disease", "a"])
        .join(b, ["disease", "b"])
        .join(totals, "disease")
        .select("disease", "items", "support", lift.alias("lift"))
    )


def measured_genes(expression: DataFrame, threshold: float = ACTIVE_THRESHOLD) -> DataFrame:
    """Genes read for each patient, and whether any reading was active: ``patient_id, gene_id, active``."""
    value = F.col("expression_value")
    readings = expression.where(F.col("gene_id").isNotNull() & value.isNotNull() & ~F.isnan(value))
    return readings.groupBy("patient_id", "gene_id").agg(F.max(value > F.lit(threshold)).alias("active"))


def cancer_gene_enrichment(patients: DataFrame, expression: DataFrame, cancers=CANCERS) -> DataFrame:
    """How much likelier each gene is active in the records of a cancer type than in all others.

    The odds ratio has half a record added to each of its four counts, so it
    is defined when one of them is zero. Records are counted per patient
    before the join, for all cancer types at once.
    """
    tokens = cancer_tokens(F.col("diseases"), cancers)
    records = patients.withColumn("tokens", tokens).groupBy("patient_id").agg(
        F.count("*").alias("all"), *[F.count_if(F.array_contains("tokens", c)).alias(c) for c in cancers]
    )

    def counted(column: str):
        n = F.col(f"`{column}`")
        return F.struct(F.sum(n).alias("measured"), F.sum(F.when(F.col("active"), n).otherwise(0)).alias("active"))

    per_gene = measured_genes(expression).join(records, "patient_id").groupBy("gene_id").agg(
        counted("all").alias("total"),
        F.array(*[F.struct(F.lit(c).alias("disease"), counted(c).alias("having")) for c in cancers]).alias("types"),
    )
    rows = per_gene.select("gene_id", "total", F.inline("types")).where(F.col("having.measured") > 0).select(
        "disease",
        "gene_id",
        F.col("having.measured").alias("measured_with"),
        F.col("having.active").alias("active_with"),
        (F.col("total.measured") - F.col("having.measured")).alias("measured_without"),
        (F.col("total.active") - F.col("having.active")).alias("active_without"),
    )
    a, c = F.col("active_with"), F.col("active_without")
    b, d = F.col("measured_with") - a, F.col("measured_without") - c
    return rows.withColumn("odds_ratio", (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)))


def gene_drug_response(patients: DataFrame, expression: DataFrame, min_records: int = 5) -> DataFrame:
    """Drug response of cancer records with each gene active against those with it inactive.

    ``t`` is Welch's statistic, null when neither group varies. Genes with
    fewer than ``min_records`` records in a group are left out.
    """
    response = F.col("drug_response")
    finite = response.isNotNull() & ~F.isnan(response) & (F.abs(response) != float("inf"))
    cohort = patients.where(finite & (F.size(cancer_tokens(F.col("diseases"))) > 0)).select("patient_id", "drug_response")
    on, off = F.when(F.col("active"), response), F.when(~F.col("active"), response)
    groups = measured_genes(expression).join(cohort, "patient_id").groupBy("gene_id").agg(
        F.count(on).alias("n_active"), F.count(off).alias("n_inactive"),
        F.avg(on).alias("mean_active"), F.avg(off).alias("mean_inactive"),
        F.var_samp(on).alias("v_active"), F.var_samp(off).alias("v_inactive"),
    ).where((F.col("n_active") >= min_records) & (F.col("n_inactive") >= min_records))
    error = F.sqrt(F.col("v_active") / F.col("n_active") + F.col("v_inactive") / F.col("n_inactive"))
    t = F.when(error >= 1e-9, (F.col("mean_active") - F.col("mean_inactive")) / error)
    return groups.withColumn("t", t).drop("v_active", "v_inactive")
