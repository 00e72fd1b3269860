"""Column expressions of the gene jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trifold.functions.text import strip_whitespace

# The diagnosis tokens that put a patient record in the cancer cohort.
CANCERS = ("breast-cancer", "prostate-cancer", "pancreatic-cancer", "leukemia", "lymphoma")

# A reading counts as active strictly above this expression level.
ACTIVE_THRESHOLD = 1250000.0


def disease_tokens(diseases: Column) -> Column:
    """Tokens of the disease list: outer white space removed, split on single spaces.

    Doubled spaces give empty tokens; a null list gives an empty array.
    """
    stripped = strip_whitespace(diseases)
    return F.when(diseases.isNull(), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ")
    )


def cancer_tokens(diseases: Column, cancers=CANCERS) -> Column:
    """The tokens of a disease list that name a cancer, exact and case-sensitive."""
    allowed = F.array(*[F.lit(c) for c in cancers])
    return F.filter(disease_tokens(diseases), lambda t: F.array_contains(allowed, t))


def is_active(
    gene_id: Column, value: Column, threshold: float = ACTIVE_THRESHOLD
) -> Column:
    """A reading is active with a gene id and a value strictly above the threshold.

    NaN compares greater than any number in Spark, so it is excluded
    explicitly; positive infinity is active.
    """
    return (
        gene_id.isNotNull()
        & value.isNotNull()
        & ~F.isnan(value)
        & (value > F.lit(threshold))
    )
