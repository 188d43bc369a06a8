"""Document quality scoring with positive-unlabelled learning, which needs no negative labels."""

import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from math import log, sqrt
from operator import eq

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from lotwise.llm import positive_unlabelled, spelling
from lotwise.llm.positive_unlabelled import LinearModel
from lotwise.runtime.scratch import Scratch

# Character classes whose relative frequencies are used as features.
_CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&",
    "|<>{}[]\\^~=_",
    "\n",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, chars in enumerate(_CHARACTER_KINDS) if chr(byte) in chars), 255
    )
    for byte in range(256)
)
_DIMENSIONS = 8 + len(_CHARACTER_KINDS)


@dataclass(frozen=True)
class QualityModel:
    """The character bigram vocabulary of trusted texts, and a classifier over text statistics and spelling."""

    familiar_pairs: tuple[int, ...]
    classifier: LinearModel


def _compute_text_statistics(
    text: bytes, compressor: zstandard.ZstdCompressor
) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    kinds = text.translate(_KIND_OF_BYTE)
    return [
        log(len(words)),
        log(len(text) / len(words)),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(eq, words, words[1:])) / len(words),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        max(0, 1 - len(compressor.compress(text)) / len(text)) ** 2,
        *(sqrt(kinds.count(kind) / len(text)) for kind in range(len(_CHARACTER_KINDS))),
    ]


def _extract_raw_features(texts: pa.Array) -> pa.Array:
    """Extract each full text's `statistics` (length, repetition, characters; null if no words) and bigram `pairs`."""
    compressor = zstandard.ZstdCompressor(level=1)

    def build_column(extractor: Callable, dtype: pa.DataType) -> pa.Array:
        return pa.array(
            [extractor(text.as_py() or b"", compressor) for text in texts], dtype
        )

    columns = [
        build_column(_compute_text_statistics, pa.list_(pa.float32())),
        build_column(spelling.pair_counts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["statistics", "pairs"])


def _features(
    source: Column, known_bigrams: tuple[int, ...], extractor: Callable = lambda x: x
) -> Column:
    """Combine the statistics and unknown-bigram ratio. `source` holds raw features, or the input to `extractor`."""

    @arrow_udf("array<float>")
    def features(values: pa.Array) -> pa.Array:
        statistics, bigrams = extractor(values).flatten()
        rows = zip(
            statistics.to_pylist(),
            spelling.unknown_bigram_ratios(bigrams, known_bigrams),
        )
        return pa.array(
            [stats and [*stats, ratio] for stats, ratio in rows], pa.list_(pa.float32())
        )

    return features(source)


def _score(classifier: LinearModel, features: Column) -> Column:
    return coalesce(classifier.probability(features), lit(0.0))


def _train(
    docs: DataFrame, trusted: DataFrame, prior: float | None, result_scratch: Scratch
) -> tuple[DataFrame, QualityModel]:
    """Return each row's `doc_id` and `score`, along with the trained model. The texts are read once."""
    extract_udf = arrow_udf(
        _extract_raw_features, "struct<statistics: array<float>, pairs: binary>"
    )
    raw_features = docs.select(
        "doc_id", extract_udf(col("text").cast("binary")).alias("description")
    )
    with Scratch(docs.sparkSession) as scratch:
        labels = scratch.keep(
            trusted.select("doc_id", lit(True).alias("positive")).distinct()
        )
        labelled = scratch.keep(
            raw_features.join(labels, "doc_id", "left").fillna({"positive": False})
        )
        known_bigrams = spelling.familiar_pairs(
            labelled.filter("positive").select("description.pairs")
        )
        features = _features(col("description"), known_bigrams).alias("features")
        examples = result_scratch.keep(labelled.select("doc_id", "positive", features))
    classifier = positive_unlabelled.fit(
        examples.filter("features IS NOT NULL"), _DIMENSIONS, prior
    )
    scored = examples.select(
        "doc_id", _score(classifier, col("features")).alias("score")
    )
    return scored, QualityModel(known_bigrams, classifier)


def score_quality(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `score`: the probability that it matches the quality of the `trusted` documents.

    Trusted documents are the positives and all others are unlabelled; nothing is sampled. `prior`, the fraction of
    good documents, is estimated if not provided. Scores depend only on the text, so identical texts score the same.

    Null texts and texts without words score 0 and are excluded from training. Duplicate rows each count. Trusted ids
    may contain duplicates; null or unknown ids are ignored, and if none remain, every text with words scores 0.5.
    """
    scored, _ = _train(docs, trusted, prior, Scratch(docs.sparkSession))
    return scored


def train_quality_model(
    docs: DataFrame, trusted: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train the `score_quality` model (a few hundred numbers) so that new documents can be scored consistently."""
    with Scratch(docs.sparkSession) as scratch:
        _, model = _train(docs, trusted, prior, scratch)
    return model


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score a text with a trained model. Null texts and texts without words score 0."""
    return _score(
        model.classifier,
        _features(text.cast("binary"), model.familiar_pairs, _extract_raw_features),
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, threshold: float, prior: float | None = None
) -> DataFrame:
    """Return the rows, unchanged, whose `score_quality` score is at least `threshold`.

    Features are extracted a second time, because joining against the rejected ids would shuffle all the texts.
    """
    return docs.filter(
        quality_score(col("text"), train_quality_model(docs, trusted, prior))
        >= threshold
    )
