"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every function reads the parquet tables it needs from ``root`` (see
:mod:`trifold.sources.tables`) and returns the job's result as a DataFrame.
Most are lazy plans; iterative jobs (k-means, level-wise itemset mining) and
stateful jobs (streams, upserts) run their rounds or batches before
returning the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trifold.plans import cytometry as cy
from trifold.plans import genes as gn
from trifold.plans import journeys as jn
from trifold.plans import photos as ph
from trifold.plans import suggestions as sg
from trifold.plans import upserts as up
from trifold.session import fresh_state_path
from trifold.sources.tables import Tables, table_path
from trifold.streaming import queries as sq

# ---------------------------------------------------------------- photos


def place_localities(spark: SparkSession, root: str) -> DataFrame:
    """Resolve every place id to the locality its photos are credited to."""
    return ph.place_localities(Tables(spark, root).places)


def conflicting_place_ids(spark: SparkSession, root: str) -> DataFrame:
    """Place ids whose gazetteer records disagree."""
    return ph.conflicting_place_ids(Tables(spark, root).places)


def locality_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per locality, neighbourhoods rolled into their locality."""
    t = Tables(spark, root)
    return ph.locality_photo_counts(t.photos, t.places)


def top_localities(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most photographed localities, ranked."""
    t = Tables(spark, root)
    return ph.top_localities(ph.locality_photo_counts(t.photos, t.places))


def top_locality_tags(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 localities with their count and ten commonest cleaned tags."""
    t = Tables(spark, root)
    return ph.top_locality_tags(t.photos, t.places)


def tag_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """The top-locality tag report as text lines."""
    t = Tables(spark, root)
    return ph.tag_report_lines(ph.top_locality_tags(t.photos, t.places))


def locality_alphabet_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Locality counts placed in five alphabetic output buckets."""
    t = Tables(spark, root)
    return ph.locality_alphabet_buckets(ph.locality_photo_counts(t.photos, t.places))


def photo_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Photo records the photo jobs cannot fully use, with reasons."""
    t = Tables(spark, root)
    return ph.photo_quarantine(t.photos, t.places)


def photo_tag_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lower-case tag rows of every photo, own year removed."""
    return ph.photo_tag_tokens(Tables(spark, root).photos)


def distinct_photo_locality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct photos and photo records per locality."""
    t = Tables(spark, root)
    return ph.distinct_photo_locality_counts(t.photos, t.places)


def locality_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned tag occurrences per locality."""
    t = Tables(spark, root)
    return ph.locality_tag_counts(t.photos, t.places)


def top_tags_per_locality(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest cleaned tags of every locality."""
    t = Tables(spark, root)
    return ph.top_tags_per_locality(ph.locality_tag_counts(t.photos, t.places))


def locality_year_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per locality and year taken."""
    t = Tables(spark, root)
    return ph.locality_year_photo_counts(t.photos, t.places)


def top_localities_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten most photographed localities of each year."""
    t = Tables(spark, root)
    return ph.top_localities_per_year(t.photos, t.places)


def global_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned tag over all photos."""
    return ph.global_tag_counts(Tables(spark, root).photos)


def place_type_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per raw place type."""
    t = Tables(spark, root)
    return ph.place_type_photo_counts(t.photos, t.places)


def locality_owner_counts(spark: SparkSession, root: str) -> DataFrame:
    """Photo records and distinct uploaders per locality."""
    t = Tables(spark, root)
    return ph.locality_owner_counts(t.photos, t.places)


def orphan_photo_places(spark: SparkSession, root: str) -> DataFrame:
    """Place ids used by photos but missing from the gazetteer."""
    t = Tables(spark, root)
    return ph.orphan_photo_places(t.photos, t.places)


def duplicate_photo_records(spark: SparkSession, root: str) -> DataFrame:
    """Photo ids delivered more than once."""
    return ph.duplicate_photo_records(Tables(spark, root).photos)


def late_photo_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per locality, photos uploaded more than 30 days after being taken."""
    t = Tables(spark, root)
    return ph.late_photo_arrivals(t.photos, t.places)


# ---------------------------------------------------------------- genes


def cancer_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """One row per cancer diagnosis token of each patient record."""
    return gn.cancer_diagnoses(Tables(spark, root).patients)


def cancer_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Patient records with at least one cancer diagnosis, with the first one."""
    return gn.cancer_cohort(Tables(spark, root).patients)


def active_readings(spark: SparkSession, root: str) -> DataFrame:
    """Expression readings counted as active."""
    return gn.active_readings(Tables(spark, root).expression)


def cancer_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per cancer type, diagnosis and active gene-42 reading pairs."""
    t = Tables(spark, root)
    return gn.cancer_type_counts(t.patients, t.expression)


def distinct_cancer_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per cancer type, distinct patients with an active gene-42 reading."""
    t = Tables(spark, root)
    return gn.distinct_cancer_patient_counts(t.patients, t.expression)


def cancer_gene_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per cancer type and gene, diagnosis and active reading pairs."""
    t = Tables(spark, root)
    return gn.cancer_gene_activity(t.patients, t.expression)


def expression_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Expression readings the gene jobs cannot use, with reasons."""
    t = Tables(spark, root)
    return gn.expression_quarantine(t.expression, t.patients)


def orphan_expression_patients(spark: SparkSession, root: str) -> DataFrame:
    """Expression patient ids matching no patient record."""
    t = Tables(spark, root)
    return gn.orphan_expression_patients(t.expression, t.patients)


def patient_gene_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each cancer patient record's basket of distinct active genes."""
    t = Tables(spark, root)
    return gn.patient_gene_baskets(t.patients, t.expression)


def frequent_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes active in at least 30% of cancer patients' baskets."""
    t = Tables(spark, root)
    return gn.frequent_genes(t.patients, t.expression)


def frequent_gene_sets(spark: SparkSession, root: str) -> DataFrame:
    """Gene sets of size one and two in at least 30% of cancer baskets."""
    t = Tables(spark, root)
    return gn.frequent_gene_sets(t.patients, t.expression).select("items", "support")


def frequent_gene_sets_deep(spark: SparkSession, root: str) -> DataFrame:
    """Frequent gene sets of every size, level by level until a level is empty."""
    t = Tables(spark, root)
    return gn.frequent_gene_sets(t.patients, t.expression, max_size=None)


def gene_association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Confident association rules among frequent gene sets of cancer patients."""
    t = Tables(spark, root)
    return gn.gene_association_rules(gn.frequent_gene_sets(t.patients, t.expression))


def itemset_lines(spark: SparkSession, root: str) -> DataFrame:
    """Frequent gene sets as ``support⇥gene⇥gene`` text lines."""
    t = Tables(spark, root)
    return gn.itemset_lines(gn.frequent_gene_sets(t.patients, t.expression))


def rule_lines(spark: SparkSession, root: str) -> DataFrame:
    """Gene association rules as ``lhs⇥rhs⇥confidence`` text lines."""
    t = Tables(spark, root)
    return gn.rule_lines(gn.gene_association_rules(gn.frequent_gene_sets(t.patients, t.expression)))


def rules_by_cancer_type(spark: SparkSession, root: str) -> DataFrame:
    """Frequent gene pairs and confident rules within each cancer type."""
    t = Tables(spark, root)
    return gn.rules_by_cancer_type(t.patients, t.expression)


def itemset_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules from the stored table of gene sets."""
    return gn.itemset_rules(Tables(spark, root).gene_itemsets)


def itemset_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every antecedent/consequent split of each stored gene set."""
    return gn.itemset_splits(Tables(spark, root).gene_itemsets)


def itemset_support(spark: SparkSession, root: str) -> DataFrame:
    """Support of each stored gene set recounted over current cancer baskets."""
    t = Tables(spark, root)
    return gn.itemset_support(t.gene_itemsets, t.patients, t.expression)


# ---------------------------------------------------------------- cytometry


def sample_researchers(spark: SparkSession, root: str) -> DataFrame:
    """One row per researcher named on each sample."""
    return cy.sample_researchers(Tables(spark, root).experiments)


def researcher_measurement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid measurements credited to every researcher of their sample."""
    t = Tables(spark, root)
    return cy.researcher_measurement_counts(t.measurements, t.experiments)


def measurement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Measurement records the cytometry jobs cannot use, with reasons."""
    return cy.measurement_quarantine(Tables(spark, root).measurements)


def marker_features(spark: SparkSession, root: str) -> DataFrame:
    """Gated records with their first 14 markers as a feature vector."""
    return cy.marker_features(Tables(spark, root).measurements, dimensions=14)


def sample_marker_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, gated events and the mean of each marker."""
    return cy.sample_marker_summary(Tables(spark, root).measurements)


def orphan_measurement_samples(spark: SparkSession, root: str) -> DataFrame:
    """Measurement sample ids with no metadata record."""
    t = Tables(spark, root)
    return cy.orphan_measurement_samples(t.measurements, t.experiments)


def cluster_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Ten rounds of k-means from the stored centres."""
    t = Tables(spark, root)
    return cy.cluster_measurements(t.measurements, t.centroids)


def cluster_measurements_random_init(spark: SparkSession, root: str) -> DataFrame:
    """k-means with five centres drawn at random in the unit cube."""
    return cy.cluster_measurements_random_init(Tables(spark, root).measurements)


def recluster_without_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trim each cluster's farthest tenth, then k-means from the same centres."""
    t = Tables(spark, root)
    return cy.recluster_without_outliers(t.measurements, t.centroids)


def cluster_then_trim(spark: SparkSession, root: str) -> DataFrame:
    """k-means, then outlier trimming and re-clustering from its result."""
    t = Tables(spark, root)
    return cy.cluster_then_trim(t.measurements, t.centroids)


def measurement_cluster_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every valid measurement with its nearest stored centre."""
    t = Tables(spark, root)
    return cy.measurement_cluster_assignment(t.measurements, t.centroids)


def centroid_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Live sizes of the stored centres."""
    t = Tables(spark, root)
    return cy.centroid_sizes(t.measurements, t.centroids)


def trimmed_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Measurements surviving outlier trimming against the stored centres."""
    t = Tables(spark, root)
    return cy.trimmed_measurements(t.measurements, t.centroids)


def cluster_means_one_round(spark: SparkSession, root: str) -> DataFrame:
    """One k-means update from the stored centres."""
    t = Tables(spark, root)
    return cy.cluster_means_one_round(t.measurements, t.centroids)


def centroid_lines(spark: SparkSession, root: str) -> DataFrame:
    """The clustering result as tab-separated centroid lines."""
    t = Tables(spark, root)
    return cy.centroid_lines(cy.cluster_measurements(t.measurements, t.centroids))


def kmeans_cost_per_round(spark: SparkSession, root: str) -> DataFrame:
    """k-means cost and surviving centres per round."""
    t = Tables(spark, root)
    return cy.kmeans_cost_per_round(t.measurements, t.centroids)


def kmeans_until_converged(spark: SparkSession, root: str) -> DataFrame:
    """k-means until no point changes centre."""
    t = Tables(spark, root)
    return cy.kmeans_until_converged(t.measurements, t.centroids)


def sample_cluster_composition(spark: SparkSession, root: str) -> DataFrame:
    """Share of each sample's points in each final cluster."""
    t = Tables(spark, root)
    return cy.sample_cluster_composition(t.measurements, t.centroids)


def researcher_cluster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per researcher, their samples' points per final cluster."""
    t = Tables(spark, root)
    return cy.researcher_cluster_counts(t.measurements, t.experiments, t.centroids)


def approx_cluster_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distance quantiles per stored centre."""
    t = Tables(spark, root)
    return cy.approx_cluster_distance_quantiles(t.measurements, t.centroids)


# ---------------------------------------------------------------- approximate


def approx_top_localities(spark: SparkSession, root: str) -> DataFrame:
    """Top 50 localities from a bounded-memory heavy-hitter summary."""
    t = Tables(spark, root)
    return ph.approx_top_localities(t.photos, t.places)


def approx_locality_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each locality's frequent cleaned tags from per-locality summaries."""
    t = Tables(spark, root)
    return ph.approx_locality_tag_counts(t.photos, t.places)


def approx_frequent_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes active in at least 30% of cancer baskets, estimated in one pass."""
    t = Tables(spark, root)
    return gn.approx_frequent_genes(t.patients, t.expression)


# ---------------------------------------------------------------- streams and upserts


def streaming_locality_photo_counts(spark: SparkSession, root: str) -> DataFrame:
    """Locality photo counts kept current over the photo table read as a stream."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "streaming_locality_photo_counts")
    return sq.locality_photo_counts(spark, table_path(root, "photos"), t.places, state)


def hourly_locality_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per locality and upload hour, maintained over a stream."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "hourly_locality_uploads")
    return sq.hourly_locality_uploads(spark, table_path(root, "photos"), t.places, state)


def streaming_cancer_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cancer type counts kept current over the readings read as a stream."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "streaming_cancer_type_counts")
    return sq.cancer_type_counts(spark, table_path(root, "expression"), t.patients, state)


def weekly_cancer_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cancer type counts kept current over follow-up readings, late and repeated ones included."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "weekly_cancer_type_counts")
    return sq.weekly_cancer_type_counts(spark, table_path(root, "timed_readings"), t.patients, state)


def streaming_researcher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Researcher measurement counts kept current over a measurement stream."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "streaming_researcher_counts")
    return sq.researcher_counts(spark, table_path(root, "measurements"), t.experiments, state)


def streaming_top_locality_tags(spark: SparkSession, root: str) -> DataFrame:
    """The top-locality tag report, republished after every batch of a photo stream."""
    t = Tables(spark, root)
    state = fresh_state_path(spark, "streaming_top_locality_tags")
    return sq.top_locality_tags(spark, table_path(root, "photos"), t.places, state)


def locality_counts_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A locality count table maintained by merging daily photo batches."""
    t = Tables(spark, root)
    table = fresh_state_path(spark, "locality_counts_upsert")
    return up.merge_daily_batches(spark, t.photos, t.places, table)


# ---------------------------------------------------------------- further reports


def locality_monthly_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per locality and month of upload."""
    t = Tables(spark, root)
    return ph.locality_monthly_uploads(t.photos, t.places)


def locality_top_owners(spark: SparkSession, root: str) -> DataFrame:
    """The three most active uploaders of every locality."""
    t = Tables(spark, root)
    return ph.locality_top_owners(t.photos, t.places)


def gene_expression_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per gene, readings, active readings, patients and mean value in the cancer cohort."""
    t = Tables(spark, root)
    return gn.gene_expression_summary(t.patients, t.expression)


def researcher_sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per researcher, the samples and experiments they appear on."""
    return cy.researcher_sample_counts(Tables(spark, root).experiments)


def cluster_marker_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean marker levels of every final k-means cluster."""
    t = Tables(spark, root)
    return cy.cluster_marker_profiles(t.measurements, t.centroids)


def locality_tag_trends(spark: SparkSession, root: str) -> DataFrame:
    """The ten commonest cleaned tags of every locality in each year taken."""
    t = Tables(spark, root)
    return ph.locality_tag_trends(t.photos, t.places)


def sample_gate_yield(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, events inside the scatter gate and usable for clustering."""
    t = Tables(spark, root)
    return cy.sample_gate_yield(t.measurements, t.experiments)


def patient_basket_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of active-gene basket sizes per cancer type."""
    t = Tables(spark, root)
    return gn.patient_basket_sizes(t.patients, t.expression)


def owner_locality_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per uploader, photo records, distinct localities and distinct years."""
    t = Tables(spark, root)
    return ph.owner_locality_spread(t.photos, t.places)


def gene_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    """Lift of every frequent gene pair within each cancer type."""
    t = Tables(spark, root)
    return gn.gene_pair_lift(t.patients, t.expression)


def researcher_instrument_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per researcher and instrument, samples and valid measurements."""
    t = Tables(spark, root)
    return cy.researcher_instrument_usage(t.measurements, t.experiments)


def locality_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Photo records per locality and calendar month taken."""
    t = Tables(spark, root)
    return ph.locality_seasonality(t.photos, t.places)


def locality_travel_flows(spark: SparkSession, root: str) -> DataFrame:
    """Moves of photographers between localities within a day."""
    t = Tables(spark, root)
    return jn.locality_travel_flows(t.photos, t.places)


def traveller_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Localities scored as travel hubs, where arrivals from other hubs count for more."""
    t = Tables(spark, root)
    return jn.traveller_hubs(t.photos, t.places)


def unplaced_photo_localities(spark: SparkSession, root: str) -> DataFrame:
    """Localities for photos without one, from the uploader's nearest photo in time."""
    t = Tables(spark, root)
    return jn.unplaced_photo_localities(t.photos, t.places)


def cancer_gene_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Genes that are likelier active in one cancer type than in other patients."""
    t = Tables(spark, root)
    return gn.cancer_gene_enrichment(t.patients, t.expression)


def gene_drug_response(spark: SparkSession, root: str) -> DataFrame:
    """Drug response of cancer patients with and without each gene active."""
    t = Tables(spark, root)
    return gn.gene_drug_response(t.patients, t.expression)


def cluster_stability(spark: SparkSession, root: str) -> DataFrame:
    """Per sample, measurements that change cluster during k-means."""
    t = Tables(spark, root)
    return cy.cluster_stability(t.measurements, t.centroids)


def cluster_shares_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Share of each final cluster per tissue and study day."""
    t = Tables(spark, root)
    return cy.cluster_shares_over_time(t.measurements, t.experiments, t.centroids)


def cluster_count_choice(spark: SparkSession, root: str) -> DataFrame:
    """Clusterings into 1 to 10 clusters, with their costs."""
    t = Tables(spark, root)
    return cy.cluster_count_choice(t.measurements)


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags most closely tied to each tag in regular use."""
    return sg.related_tags(Tables(spark, root).photos)


def locality_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five new localities for each uploader, from where uploaders of the same localities went."""
    t = Tables(spark, root)
    return sg.locality_recommendations(t.photos, t.places)


def instrument_marker_shift(spark: SparkSession, root: str) -> DataFrame:
    """How differently each instrument reads each marker."""
    t = Tables(spark, root)
    return cy.instrument_marker_shift(t.measurements, t.experiments)
