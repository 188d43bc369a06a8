"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Frequent phrases are mined one length at a time using set-oriented mining (SETM; Houtsma and Swami, 1995): write the
sorted occurrence table, count its groups, semi-join it with the frequent groups, and merge-join the remaining rows to
build the table for the next length. Every subphrase of a frequent phrase is also frequent, so no phrase is missed, and
all counts are exact.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from lotwise.llm.occurrences import (
    OccurrenceTable,
    block_groups,
    extended_occurrences,
    word_occurrences,
)
from lotwise.operators.rows import union_all
from lotwise.runtime.scratch import Scratch
from lotwise.runtime.session import default_settings

UNKNOWN_LANGUAGE = "und"
_RANKING_SALT_BUCKETS = 1024
# Each pass shuffles about one group per this many corpus words, which keeps the shuffle smaller than the text.
_WORDS_PER_SHUFFLED_GROUP = 8
# Every step is materialised, so its shuffle files can be deleted immediately without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class PhraseCounts(NamedTuple):
    """Counts per `lang`: each frequent `phrase` with its `length` in words and `count`, and the word total `n`."""

    phrases: DataFrame
    totals: DataFrame


def _frequent_groups(
    table: OccurrenceTable, min_count: int, word_count: int, scratch: Scratch
) -> DataFrame:
    """Return the block groups of frequent phrases, with each phrase's `count` across all blocks and its `phrase_id`.

    A window computes each total and attaches it to the block groups in one shuffle, whereas a join would need two.
    Shuffled groups are several times larger than stored ones, so phrases are counted one hash bucket at a time.
    """
    by_phrase = Window.partitionBy(*reversed(table.key))
    group_id = col("block") + col("number")
    totals = {
        "count": F.sum("count").over(by_phrase),
        "phrase_id": F.min(group_id).over(by_phrase),
    }
    num_passes = max(
        1, round(_WORDS_PER_SHUFFLED_GROUP * table.group_count / max(1, word_count))
    )
    buckets = (
        block_groups(table).filter(pmod(xxhash64(*table.key), num_passes) == n)
        for n in range(num_passes)
    )
    return union_all(
        scratch.keep(bucket.withColumns(totals).filter(col("count") >= min_count))
        for bucket in buckets
    )


def _with_phrase_text(groups: DataFrame, previous_level: DataFrame) -> DataFrame:
    """Add `lang` and `phrase` to each group by looking up its head and tail ids in the previous level."""
    heads = previous_level.selectExpr("phrase_id AS head", "lang", "phrase")
    tails = previous_level.selectExpr(
        "phrase_id AS tail", "substring_index(phrase, ' ', -1) AS last_word"
    )
    joined = groups.join(heads, "head").join(tails, "tail")
    return joined.withColumn("phrase", concat_ws(" ", "phrase", "last_word")).drop(
        "last_word"
    )


def _mine_frequent_phrases(
    texts: DataFrame, min_count: int, max_words: int
) -> PhraseCounts:
    results = Scratch(texts.sparkSession)
    scratch = Scratch(texts.sparkSession)
    is_first = "phrase_id = block + number"
    occurrences = unigrams = word_occurrences(texts, scratch)
    totals = results.keep(
        block_groups(unigrams).groupBy("lang").agg(F.sum("count").alias("n"))
    )
    frequent = _frequent_groups(unigrams, min_count, unigrams.tuple_count, scratch)
    levels = [
        results.keep(
            frequent.filter(is_first).withColumn("phrase", col("word").cast("string"))
        )
    ]
    while len(levels) < max_words and not levels[-1].isEmpty():
        previous_scratch = scratch
        scratch = Scratch(texts.sparkSession)
        with previous_scratch:
            occurrences = extended_occurrences(occurrences, frequent, scratch)
        frequent = _frequent_groups(
            occurrences, min_count, unigrams.tuple_count, scratch
        )
        levels.append(
            results.keep(_with_phrase_text(frequent.filter(is_first), levels[-1]))
        )
    with scratch:
        phrases = (
            level.selectExpr("lang", "phrase", f"{n} AS length", "count")
            for n, level in enumerate(levels, 1)
        )
        return PhraseCounts(union_all(phrases), totals)


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5
) -> PhraseCounts:
    """Count all phrases of 1 to `max_words` words that occur at least `min_count` times in a language.

    ASCII letters are lowercased. Phrases never span any of `.,;:!?` or a line break, and words are delimited by spaces
    and tabs. Overlapping occurrences and duplicate rows are all counted. Null or empty text has no words, a null
    language becomes `und`, and ids are ignored. The texts are read once, and at most two occurrence tables are stored
    at a time.
    """
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _mine_frequent_phrases(texts, min_count, max_words)


def _first_words(count_expr: str) -> Column:
    return expr(f"substring_index(phrase, ' ', {count_expr})")


def _last_words(count_expr: str) -> Column:
    return expr(f"substring_index(phrase, ' ', -({count_expr}))")


def _drop_subsumed_phrases(candidates: DataFrame, covered_pct: int) -> DataFrame:
    """Drop candidates subsumed by a longer one. Checking the phrases that are one word longer is sufficient."""
    subphrase = explode(
        array(_first_words("length - 1"), _last_words("length - 1"))
    ).alias("phrase")
    extension_counts = candidates.filter("length > 2").select(
        "lang", subphrase, "count"
    )
    max_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("most")
    )
    is_subsumed = 100 * col("most") >= covered_pct * col("count")
    return (
        candidates.join(max_counts, ["lang", "phrase"], "left")
        .filter(isnull("most") | ~is_subsumed)
        .drop("most")
    )


def _score_candidates(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    """Score each candidate at its lowest-scoring split. Products use 38-digit decimals to avoid rounding."""
    splits = candidates.withColumn("cut", explode(sequence(lit(1), col("length") - 1)))
    splits = splits.withColumns(
        {"left": _first_words("cut"), "right": _last_words("length - cut")}
    )
    for side in ("left", "right"):
        parts = counts.phrases.select(
            "lang", col("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        splits = splits.join(parts, ["lang", side])
    joint_count, n, left, right = (
        col(c).cast("decimal(19,0)")
        for c in ("count", "n", "left_count", "right_count")
    )
    score = call_function("div", joint_count * n * 1000, left * right).alias("score")
    min_split = F.min(struct(score, "cut", "left_count", "right_count", "n")).alias(
        "weakest"
    )
    group_cols = ("lang", "phrase", "count")
    return (
        splits.join(counts.totals, "lang")
        .groupBy(*group_cols)
        .agg(min_split)
        .select(*group_cols, "weakest.*")
    )


def score_collocations(counts: PhraseCounts, covered_pct: int = 100) -> DataFrame:
    """Score frequent phrases of two or more words by the ratio of their observed to expected frequency.

    Splitting a phrase after `cut` words gives parts that occur `left_count` and `right_count` times among `n` words,
    and a `score` of floor(1000 * count * n / (left_count * right_count)). The lowest score is used, with ties broken
    by the earliest split. A phrase is dropped if a longer frequent phrase containing it occurs at least `covered_pct`
    percent as often.
    """
    return _score_candidates(
        _drop_subsumed_phrases(counts.phrases.filter("length > 1"), covered_pct), counts
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language with their `rank`, ordered by score, count, then phrase bytes.

    Phrases are first ranked within salt buckets, so a language's final task sorts only the top rows of each bucket.
    """

    def top_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= limit
        )

    return top_per_group(
        top_per_group(
            scored, "lang", pmod(xxhash64("phrase"), lit(_RANKING_SALT_BUCKETS))
        ),
        "lang",
    )
