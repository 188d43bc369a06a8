"""Weighted mixing of data sources by word budget.

Each source is read in document hash order, for as many epochs as its budget allows. Only the number of full epochs and
the cutoff in the final partial epoch need to be computed per source. Each document's repeat count then follows from
those values alone, so the texts are never sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    explode,
    expr,
    format_string,
    greatest,
    least,
    lit,
    regexp_substr,
    row_number,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lotwise.llm.columns import WORD, unwrap_row, split_words, wrap_row
from lotwise.llm.prefix_sums import prefix_sums
from lotwise.operators.rows import join_null_safe
from lotwise.runtime.scratch import Scratch


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` has `source` and `weight` columns. Weights are summed per source, and sources without a positive weight
    are excluded. The total budget is `share` times the corpus word count, capped at `max_epochs` passes over each
    source. Changing `seed` samples different documents for the final epoch.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def draw(self, doc_id: Column | str, text: Column | str) -> Column:
        """Return the seeded hash used as a document's sort key within its source."""
        return xxhash64(lit(self.seed), doc_id, text)


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the distinct sources, sorted by code point with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(weights))[rank % len(weights)])
    )


def _source_targets(doc_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's `source_size` and weighted `target`, redistributing any budget above its epoch cap.

    Sources hit their caps in ascending order of cap / weight. Assuming the first k are capped gives a words-per-weight
    rate for the rest, and the actual rate is the maximum over all k. The windows process only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        recipe.weights.groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter("weight > 0")
    )
    cap = col("source_size") * recipe.max_epochs
    weight = col("weight")
    window = Window.orderBy(cap / weight, "source")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum(when(weight.isNotNull(), cap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = F.sum("source_size").over(
        full_window
    ) * recipe.share - zeroifnull(capped_words)
    rate = try_divide(
        remaining_words, F.sum(weight).over(full_window) - zeroifnull(capped_weight)
    )
    with_rates = join_null_safe(sources, weights, ["source"], "left").withColumn(
        "rate", rate
    )
    target = least(
        cap.cast("double"), zeroifnull(weight * F.max("rate").over(full_window))
    )
    return with_rates.select("source", "source_size", target.alias("target"))


def _source_cutoffs(doc_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's target, full `epochs`, and the `cut_draw` and `cut_words` of its cutoff document."""
    with Scratch(doc_sizes.sparkSession) as scratch:
        budget = F.round("target").cast("long")
        epoch_size = greatest("source_size", lit(1))
        epoch_columns = {
            "epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
        budgets = scratch.keep(
            _source_targets(doc_sizes, recipe).withColumns(epoch_columns)
        )

        hash_groups = doc_sizes.groupBy("source", "draw").agg(
            F.sum("size").alias("size"), count("*").alias("copies")
        )
        cumulative = join_null_safe(
            prefix_sums(hash_groups, "source", "draw", col("size")), budgets, ["source"]
        )
        cutoff_rows = cumulative.filter("before <= rest AND rest < before + size")
        cutoffs = cutoff_rows.selectExpr(
            "source", "draw AS cut_draw", "(rest - before) div copies AS cut_words"
        )
        return Scratch(doc_sizes.sparkSession).keep(
            join_null_safe(budgets, cutoffs, ["source"], "left")
        )


def _document_sizes(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    word_count = size(split_words("text")).cast("long")
    return docs.select(
        "doc_id",
        "source",
        recipe.draw("doc_id", "text").alias("draw"),
        word_count.alias("size"),
    )


def allot_words(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` in words, `source_size`, `target` and allocated words (`taken`).

    Allocations sum to the source's target, rounded to a whole word. A null source is its own group, and null text has
    zero words. Duplicate rows (same source, id and text) get the same allocation: if the cutoff falls among them, the
    remainder is split evenly, and the source may fall short by less than one word per duplicate. The result is
    independent of input partitioning and row order.
    """
    doc_sizes = Scratch(docs.sparkSession).keep(_document_sizes(docs, recipe))
    last_epoch_words = "CASE WHEN draw < cut_draw THEN size WHEN draw = cut_draw THEN least(size, cut_words) ELSE 0 END"
    with_cutoffs = join_null_safe(
        doc_sizes, _source_cutoffs(doc_sizes, recipe), ["source"]
    )
    return with_cutoffs.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"epochs * size + {last_epoch_words} AS taken",
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Build the mix defined by `allot_words`, emitting each row once per zero-based `epoch` it adds words to.

    The document that exhausts a source's budget is truncated after its last allocated word.
    """
    with Scratch(docs.sparkSession) as scratch:
        cutoffs = _source_cutoffs(scratch.keep(_document_sizes(docs, recipe)), recipe)
    text = col("row.text")
    non_blank = wrap_row(docs).filter(text.rlike(WORD))
    hashed = non_blank.select(
        "row", "row.source", recipe.draw("row.doc_id", text).alias("draw")
    )
    num_repeats = expr(
        "epochs + IF(draw < cut_draw OR draw = cut_draw AND cut_words > 0, 1, 0)"
    )
    sampled = join_null_safe(hashed, cutoffs, ["source"]).filter(num_repeats > 0)
    repeated = sampled.withColumn(
        "epoch", explode(sequence(lit(0), num_repeats.cast("int") - 1))
    )
    truncated_text = regexp_substr(
        text, format_string(r"^(?:\s*+\S++){%d}+", "cut_words")
    )
    is_cutoff = expr("epoch = epochs AND draw = cut_draw")
    return unwrap_row(
        repeated,
        text=when(is_cutoff, truncated_text).otherwise(text),
        epoch=col("epoch"),
    )
