"""Filter out documents that are statistical outliers for their language and source."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from lotwise.llm import robust_covariance
from lotwise.llm.columns import identity, unwrap_row, wrap_row
from lotwise.llm.text_statistics import text_statistics
from lotwise.runtime.scratch import Scratch

# Maps each statistic, transformed to be roughly symmetric, to the scale below which differences are negligible.
_FEATURE_SCALES = {
    "ln(n_words)": 1.0,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.08,
    "sqrt(n_capitals / word_chars)": 0.08,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for two fixed rules, and outlier detection settings for the documents that pass them.

    A text fails if it has fewer than `min_words` words, or more than `max_repeated_pct` percent of them are in repeats.
    Estimates are fitted to the central `coverage` fraction of a cohort. A document is an outlier if its distance
    exceeds the `confidence` quantile expected for normally distributed data. A cohort of n documents has weight
    n² / (n² + `even_size`²) in its own estimate, and the remaining weight goes to its parent cohort.
    """

    min_words: int = 50
    max_repeated_pct: int = 50
    coverage: float = 0.75
    confidence: float = 0.9999
    even_size: int = 20


def _feature_vector() -> Column:
    """Build the feature vector, rounded to multiples of 1/64 so that sums are exact and independent of row order."""
    return array(
        *(
            F.round(F.expr(expr) / scale * 64) / 64
            for expr, scale in _FEATURE_SCALES.items()
        )
    )


def _cohort(depth: int) -> Column:
    """Build a row's cohort key: the whole corpus at depth 0, its language at 1, and its language and source at 2."""
    keys = (
        when(lit(level < depth), col(name)).alias(name)
        for level, name in enumerate(("lang", "source"))
    )
    return struct(lit(depth).alias("depth"), *keys)


def _cohort_weights(features: DataFrame, even_size: int) -> DataFrame:
    """Compute the shrinkage `weight` of each enclosing `cohort` for every (language, source) `group`."""

    def shrinkage_weight(size_col: str) -> Column:
        return F.pow(size_col, 2) / (F.pow(size_col, 2) + even_size**2)

    groups = (
        features.filter("point IS NOT NULL")
        .groupBy("lang", "source")
        .agg(count("*").alias("in_group"))
    )
    languages = groups.groupBy(_cohort(1).alias("language")).agg(
        F.sum("in_group").alias("in_language")
    )
    group_weight = shrinkage_weight("in_group")
    lang_weight = shrinkage_weight("in_language")
    depth_weights = (
        (1 - group_weight) * (1 - lang_weight),
        (1 - group_weight) * lang_weight,
        group_weight,
    )
    weights = (
        struct(_cohort(depth).alias("cohort"), w.alias("weight"))
        for depth, w in enumerate(depth_weights)
    )
    counts = groups.withColumn("language", _cohort(1)).join(languages, "language")
    return counts.select(_cohort(2).alias("group"), inline(array(*weights)))


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source` and `text_statistics`, plus `base_failed`, `distance` and `kept`.

    `distance` is the squared Mahalanobis distance from a robust estimate over all documents of the row's language and
    source that pass the fixed rules. Each group's estimate is shrunk towards its language's, and that towards the
    corpus's, with shrinkage decreasing smoothly as the group grows. The distance threshold is inclusive. A null
    language or source is treated as a regular value, and duplicate rows each count. A row that fails a fixed rule,
    as a text without words always does, has a null distance and is not kept.

    The texts are read once and never shuffled; later stages use only a few numeric features per document.
    """
    result_scratch = Scratch(docs.sparkSession)
    dimensions = len(_FEATURE_SCALES)
    stats = docs.select(
        "doc_id", "lang", "source", inline(array(text_statistics(col("text"))))
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_pct * col(
        "n_words"
    )
    failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = result_scratch.keep(
        stats.withColumns(
            {"base_failed": failed, "point": when(~failed, _feature_vector())}
        )
    )

    with Scratch(docs.sparkSession) as scratch:
        cohorts = explode(array(*map(_cohort, range(3)))).alias("cohort")
        points = scratch.keep(
            features.filter(~col("base_failed")).select(cohorts, "point")
        )
        estimates = robust_covariance.fit(points, dimensions, rules.coverage, scratch)
        weighted = _cohort_weights(features, rules.even_size).join(estimates, "cohort")
        group_estimates = result_scratch.keep(
            robust_covariance.average_estimates(weighted, "group", dimensions)
        )

    scored = robust_covariance.with_distance(
        features.join(group_estimates, _cohort(2) == col("group"), "left"), dimensions
    )
    is_inlier = col("distance") <= robust_covariance.chi_square_quantile(
        rules.confidence, dimensions
    )
    return scored.select(
        *stats.columns,
        "base_failed",
        "distance",
        coalesce(is_inlier, lit(False)).alias("kept")
    )


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `judge_quality`, unchanged. Rows with duplicate or null ids are evaluated separately.

    Statistics are computed once, and the texts are shuffled at most once, for the anti join with rejected documents.
    """
    doc_key = identity(col("row.doc_id"), col("row.text")).alias("document")
    keyed = wrap_row(docs).withColumn(
        "doc_id", struct(doc_key, "row.lang", "row.source")
    )
    evaluated = judge_quality(
        keyed.select("doc_id", "row.text", "row.lang", "row.source"), rules
    )
    rejected = Scratch(docs.sparkSession).keep(
        evaluated.filter("NOT kept").select("doc_id").distinct()
    )
    return unwrap_row(keyed.join(rejected, "doc_id", "left_anti"))
