"""PII detection and redaction using weak supervision.

Regexes generate candidate spans. Valid email addresses, IPv4 addresses, card numbers and international phone numbers
are marked `certain`. Pattern, gazetteer and context labelers vote on every candidate. Their accuracies are estimated
from the corpus, and a classifier trained on the weighted votes decides which uncertain spans to accept. An additional
context labeler is learned from the corpus: it votes for candidates that follow a cue word, one that usually precedes PII.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    inline_outer,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from lotwise.llm import pii_labelers, weak_supervision
from lotwise.llm.columns import bind, identity, unwrap_row, wrap_row
from lotwise.llm.pii_candidates import KINDS, find_candidates
from lotwise.runtime.scratch import Scratch

# A cue word must precede at least this many accepted spans, and at least twice as many accepted as rejected ones.
_MIN_CUE_SPANS = 5


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate, omitting the matched value. A text with none gets one row with a null `kind`.

    `row_id` distinguishes duplicate rows. It is nondeterministic, so the result must be materialized before use.
    """
    with_row_ids = docs.select(
        monotonically_increasing_id().alias("row_id"),
        identity(col("doc_id"), col("text")).alias("document"),
        find_candidates(col("text")).alias("candidates"),
    )
    return with_row_ids.select("row_id", "document", inline_outer("candidates")).select(
        *("row_id", "document", "detector", "ordinal", "kind", "certain", "gap"),
        length("value").alias("length"),
        array(*pii_labelers.labeler_votes().values()).alias("votes"),
        when(col("kind").isNotNull(), array(*pii_labelers.candidate_features())).alias(
            "traits"
        ),
        pii_labelers.context().alias("context"),
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    model = weak_supervision.train(candidates.filter("kind IS NOT NULL"))
    return candidates.withColumn(
        "score", model.probability(col("kind"), col("votes"), col("traits"))
    )


def _with_learnt_vote(
    candidates: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Learn cue words from the spans accepted by the other labelers, and append their vote to `votes`."""
    num_accepted = count_if(col("certain") | (col("score") >= threshold))
    is_cue = (num_accepted >= _MIN_CUE_SPANS) & (3 * num_accepted >= 2 * count("*"))
    context_votes = (
        _score_candidates(candidates)
        .groupBy("context")
        .agg(is_cue.cast("int").alias("vote"))
    )
    with_cues = candidates.join(
        scratch.keep(context_votes.filter("vote = 1")), "context", "left"
    )
    return with_cues.withColumn("votes", array_append("votes", zeroifnull("vote")))


def _overlaps_certain_span() -> Column:
    """Check whether this span overlaps a `certain` span, whichever of the two starts first."""
    is_certain = col("certain")
    asc_window = Window.partitionBy("row_id").orderBy("start")
    desc_window = Window.partitionBy("row_id").orderBy(desc("start"))
    overlaps_earlier = F.max(when(is_certain, col("end"))).over(asc_window) > col(
        "start"
    )
    overlaps_later = F.min(when(is_certain, col("start"))).over(desc_window) < col(
        "end"
    )
    return coalesce(overlaps_earlier | overlaps_later, lit(False))


def _lies_in_earlier_span() -> Column:
    """Check whether an earlier accepted span contains this one, ordering by start, then longest, then detector."""
    window = Window.partitionBy("row_id").orderBy("start", desc("end"), "detector")
    max_prev_end = F.max(when(col("found"), col("end"))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(max_prev_end >= col("end"), lit(False))


def _detect_spans(docs: DataFrame, threshold: float) -> DataFrame:
    scratch = Scratch(docs.sparkSession)
    candidates = _score_candidates(
        _with_learnt_vote(scratch.keep(_extract_candidates(docs)), threshold, scratch)
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("row_id", "detector").orderBy("ordinal")
    )
    with_offsets = candidates.repartition("row_id").withColumn("end", end)
    with_offsets = with_offsets.withColumn("start", col("end") - col("length"))
    labeled = with_offsets.withColumn(
        "found",
        col("certain") | ((col("score") >= threshold) & ~_overlaps_certain_span()),
    )
    labeled = labeled.withColumn(
        "found", col("certain") | (col("found") & ~_lies_in_earlier_span())
    )

    rank = array_position(lit(list(KINDS)), col("kind")).alias("rank")
    accepted = collect_list(
        when(col("found"), struct(rank, "kind", "start", "end", "certain", "score"))
    )
    spans = transform(sort_array(accepted), lambda span: span.dropFields("rank"))
    return (
        labeled.groupBy("row_id", "document").agg(spans.alias("spans")).drop("row_id")
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, as structs of `kind`, `start`, `end`, `certain` and `score`.

    Offsets are in code points, and `end` is exclusive. Spans are sorted by kind, in `KINDS` order, then by start.
    Spans marked `certain` are always kept, even if they overlap. Any other span is accepted if its score is at least
    `threshold`, it overlaps no `certain` span, and no accepted span contains it. Null or empty text has no spans, and
    duplicate rows are preserved.

    The texts are scanned once. Neither the texts nor the matched values are shuffled or written anywhere.
    """
    return _detect_spans(docs, threshold).select("document.doc_id", "spans")


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders in a single pass, regardless of the number of spans.

    A span overlaps none of the n spans before it if and only if the n-th smallest end is at or before its start.
    """

    def replace_spans(inputs: Column) -> Column:
        characters = inputs["characters"]
        ends = inputs["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, (start + 1).cast("int"), (end - start).cast("int")),
                "",
            )

        def redact_span(span: Column, index: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                ends[index] <= span["start"],
                concat(slice_text(ends[index], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), size(characters))
        return concat(array_join(transform(inputs["spans"], redact_span), ""), suffix)

    inputs = struct(
        split(text, "").alias("characters"),
        sort_array(
            arrays_zip(*(spans[name].alias(name) for name in ("start", "end", "kind")))
        ).alias("spans"),
        array_prepend(sort_array(spans["end"]), lit(0).cast("long")).alias("ends"),
    )
    return bind(inputs, replace_spans)


def redact_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all rows with each PII span replaced by a placeholder such as `[EMAIL]`. Overlapping spans share one."""
    detections = (
        _detect_spans(docs, threshold)
        .filter(size("spans") > 0)
        .dropDuplicates(["document"])
    )
    text, spans = col("row.text"), col("spans")
    keyed = wrap_row(docs).withColumn("document", identity(col("row.doc_id"), text))
    with_spans = keyed.join(
        Scratch(docs.sparkSession).keep(detections), "document", "left"
    )
    return unwrap_row(
        with_spans, text=when(spans.isNull(), text).otherwise(_redact(text, spans))
    )
