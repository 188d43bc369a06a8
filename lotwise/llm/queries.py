"""Predefined queries that run each operator with its production parameters over a full table in a folder.

Where an operator returns texts or token ids, its query returns their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from lotwise.llm import (
    collocations,
    corpus,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    whitening,
)
from lotwise.llm.columns import long_to_hex, null_to_empty
from lotwise.llm.corpus import read_documents
from lotwise.llm.notices import CORE_NOTICES
from lotwise.runtime.scratch import Scratch


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 4-word-shingle SimHash and the smallest id in its connected component (Hamming <= 4)."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, folder), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", long_to_hex(col("fingerprint")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 20 or more characters that occur in 3 or more documents, and return counts and a text digest."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    deduplicated = line_dedup.drop_repeated_lines(docs, min_documents=3, min_length=20)
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics, flagging fixed-rule failures and outliers for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = quality_rules.judge_quality(read_documents(spark, folder))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 4,096-token context window."""
    docs = read_documents(spark, folder).select(
        "doc_id",
        "text",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
    )
    counts = token_counts.with_token_counts(
        docs, corpus.tokenizer_path(corpus.COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > 4096).alias("over_limit")
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards (3 regions of 2 racks), and its shard after adding a 25th.

    `size` covers the text plus an 8-byte id. `law` names the placement guarantee: the shard depends only on the key.
    """
    tree = sharding.regular_tree(regions=3, racks_per_region=2, shards_per_rack=4)
    content = null_to_empty("text").cast("binary")
    digests = read_documents(spark, folder).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    assignments = sharding.assign_shards(
        Scratch(spark).keep(digests), tree, shuffle_by=digests.columns
    )
    new_shard = sharding.locate_shard(col("doc_id"), sharding.add_shard(tree))[
        "shard"
    ].alias("grown_shard")
    return assignments.select(
        *digests.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        new_shard,
        "region",
        "rack",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words taken from each document under the default source mix."""
    docs = read_documents(spark, folder)
    allocations = mixing.allot_words(docs, corpus.default_mix_config(docs))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", sha2(null_to_empty("text"), 256).alias("text_sha256")
    )
    marked = exact_dedup.mark_exact_duplicates(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest of those marked `certain`."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_personal_data(read_documents(spark, folder))
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["certain"])
    ).select(
        "doc_id",
        *map(count_certain_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(col("certain")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1,024-token training sequences."""
    chunks = corpus.training_pieces(read_documents(spark, folder))
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), corpus.SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and prediction, trained on the positive labels outside the 20% holdout."""
    scored = quality_classifier.score_quality(
        read_documents(spark, folder), corpus.read_trusted_ids(spark, folder)
    )
    predicted = (
        (col("score") >= corpus.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", corpus.held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise valid embeddings in steps of 1/256 and whiten them along the first four principal components.

    `deviation` is the vector's exact squared distance from the mean, times the square of the number `n` of distinct
    vectors. It is null if it overflows a long.
    """
    embeddings = corpus.read_embeddings(spark, folder).filter(
        whitening.is_valid_vector(col("embedding"))
    )
    quantised = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    model = whitening.fit_whitening(vectors, components=4)

    n = lit(model.count).cast("long")
    total = lit(model.total).try_cast("array<bigint>")
    padded = whitening.resize_vector(col("embedding"), len(model.total))
    offsets = zip_with(
        padded, total, lambda x, dim_sum: try_subtract(try_multiply(n, x), dim_sum)
    )
    deviation = aggregate(
        offsets, n * 0, lambda acc, offset: try_add(acc, try_multiply(offset, offset))
    )
    whitened = whitening.whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    # With a non-outer explode, Spark would project every vector a second time just to check that it is non-empty.
    coordinates = whitened.select(
        "vec_id", "deviation", posexplode_outer("whitened").alias("index", "whitened")
    )
    return coordinates.dropna(subset="index").select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("index")].alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words among those that occur at least 100 times.

    `a` is the phrase count, and `l` and `r` are the counts of the left and right parts of its weakest split.
    """
    counts = collocations.count_phrases(
        read_documents(spark, folder), min_count=100, max_words=5
    )
    top_phrases = collocations.top_collocations(
        collocations.score_collocations(counts, covered_pct=100), limit=2000
    )
    return top_phrases.selectExpr(
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n",
        "score",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses and notice spans, with a separate summary of exact core-license matches."""

    def is_exact_core(span: Column) -> Column:
        return (span["edits"] == 0) & span["phrase"].isin(
            [notice.phrase for notice in CORE_NOTICES]
        )

    def format_span(span: Column) -> Column:
        return concat_ws(
            ":", *(span[name] for name in ("label", "start", "end", "edits"))
        )

    scanned = licenses.scan_licenses(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return scanned.withColumn("base", F.filter("notices", is_exact_core)).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
        array_join(transform("notices", format_span), ",").alias("spans"),
    )
