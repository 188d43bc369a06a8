"""Count the BPE tokens in a text without materialising them."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, when
from sentencepiece import SentencePieceProcessor
from tokenizers.pre_tokenizers import ByteLevel

from lotwise.llm.pair_merging import MergeRules, count_symbols
from lotwise.llm.token_pieces import read_byte_level_tokenizer_config
from lotwise.llm.word_batches import (
    get_offsets_and_bytes,
    split_words,
    iter_text_slices,
)

_SPACE_MARKER = "▁"
# Detects unsupported models: one that normalises, lacks byte fallback or is not BPE handles this text differently.
_PROBE_TEXT = (
    "  Unbelievably\tﬁne   Ａ\u0301 tokenisations of 2024: \U0010fffd中文 <s>\r\n"
)
# With any of these options set, the merges alone no longer determine a byte-level model's tokens.
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """The prefix a tokenizer prepends to every text, and a function that counts the tokens of each word in an array."""

    prefix: str
    count_words: Callable[[pa.Array], np.ndarray]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text. The texts must already start with the prefix."""
        words = split_words(texts)
        tokens_per_word = self.count_words(words.distinct)
        return np.diff(
            np.cumulative_sum(tokens_per_word[words.sequence], include_initial=True)[
                words.bounds
            ]
        )


def _count_character_bpe_tokens(words: pa.Array, rules: MergeRules) -> np.ndarray:
    characters = (
        get_offsets_and_bytes(words)[1].tobytes().decode().replace(" ", _SPACE_MARKER)
    )
    return count_symbols(
        rules.symbols(characters), pc.utf8_length(words).to_numpy(), rules
    )


def _count_byte_bpe_tokens(
    words: pa.Array, rules: MergeRules, added_token: re.Pattern
) -> np.ndarray:
    """Count the byte-level BPE tokens in each word.

    Each added token counts as one. The segments between them are pre-tokenized, with one character per byte.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    counts = np.zeros(len(words), np.int64)
    word_indices = []
    pre_tokens = []
    for word_index, segments in enumerate(map(added_token.split, words.to_pylist())):
        counts[word_index] = len(segments) - 1
        word_pre_tokens = [
            pre_token for segment in segments for pre_token, _ in pre_tokenize(segment)
        ]
        pre_tokens += word_pre_tokens
        word_indices += [word_index] * len(word_pre_tokens)
    lengths = np.fromiter(map(len, pre_tokens), np.int64)
    np.add.at(
        counts,
        np.array(word_indices, np.int64),
        count_symbols(rules.symbols("".join(pre_tokens)), lengths, rules),
    )
    return counts


def _load_sentencepiece(path: str) -> Vocabulary:
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        token_id
        for token_id in range(len(model))
        if not any(check(token_id) for check in reserved_checks)
    )
    scores = {
        model.id_to_piece(token_id): model.get_score(token_id)
        for token_id in regular_ids
    }
    vocabulary = Vocabulary(
        " ", partial(_count_character_bpe_tokens, rules=MergeRules.from_scores(scores))
    )
    if (
        any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in scores)
        or model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARKER)
        or len(model.encode(_PROBE_TEXT))
        != vocabulary.count(pa.array([f" {_PROBE_TEXT}"]))[0]
    ):
        raise ValueError(
            f"{path} is not a BPE model of single words, with byte fallback and no normalisation"
        )
    return vocabulary


def _load_byte_level(path: str) -> Vocabulary:
    config = read_byte_level_tokenizer_config(path)
    model = config["model"]
    if (
        "merges" not in model
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
        or not all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    ):
        raise ValueError(f"{path} is not a plain BPE model with a token for every byte")
    pairs = (
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in model["merges"]
    )
    rules = MergeRules(model["vocab"], {pair: rank for rank, pair in enumerate(pairs)})
    tokens_longest_first = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    added_token_pattern = re.compile(
        "|".join(map(re.escape, tokens_longest_first)) or "(?!)"
    )
    return Vocabulary(
        "",
        partial(_count_byte_bpe_tokens, rules=rules, added_token=added_token_pattern),
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level `tokenizers` model from a `.json` path, or otherwise a SentencePiece model with byte fallback.

    The model must be BPE with no normalisation. Other tokenizers are rejected because their counts would be wrong.
    """
    return (
        _load_byte_level(path) if path.endswith(".json") else _load_sentencepiece(path)
    )


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, without adding BOS or EOS tokens. Returns 0 for a null or empty text.

    Special tokens are handled as in the tokenizer's own library: SentencePiece treats `<s>` as plain text, while an
    added token in a `.json` file is one token. BPE merges run once per distinct word, vectorised across the batch.
    """

    @arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            counts[row_slice] = vocabulary.count(texts[row_slice])
        return pa.array(counts)

    return count_tokens(when(text != "", concat(lit(vocabulary.prefix), text)))


def with_token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an `n_tokens` column computed by `token_count`. The model file is needed only on the driver.

    Duplicate rows are each counted. An existing `n_tokens` column is overwritten; all other columns pass through.
    """
    return docs.withColumn(
        "n_tokens", token_count(col("text"), load_vocabulary(model_path))
    )
