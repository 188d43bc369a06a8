"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Edge cases: null and empty text, whitespace, Unicode and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "One  Two\tTHREE",
    "ÉCOLE école İstanbul ǅ straße ΣΊΣΥΦΟΣ",
    "no\u00a0break\u2003em\u0085next\u2028line\x1cfile \u3000 wide\u00a0 end",
    "😀 😀 😀 😀 𝒳 中文没有空格 \x00 \ufeff \ufffd \U0010ffff",
    "  leading and trailing  \r\n\r\n  ",
    "a <|endoftext|> b\n\n <|endoftext|><s> </s> <unk> <0x41> ▁ ▁▁x▁ it's  'll",
]

_SYLLABLES = (
    "an",
    "be",
    "cor",
    "di",
    "en",
    "fal",
    "gu",
    "hi",
    "ist",
    "lo",
    "mer",
    "nu",
    "op",
    "ra",
    "sti",
    "ter",
)


def generate_text(seed: int, length: int) -> str:
    """Generate `length` synthetic words, formatted as sentences and paragraphs."""
    rng, parts = Random(seed), []
    for _ in range(length):
        word = "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 2, 2, 3))))
        starts_sentence = not parts or "." in parts[-1]
        (separator,) = rng.choices((" ", ", ", ". ", ".\n"), (42, 3, 4, 1))
        parts.append((word.title() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def make_documents(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts of column values. `doc_id` defaults to the 0-based row index."""
    records = []
    for doc_id, row in enumerate(rows):
        record = {"doc_id": doc_id, "lang": "en", "source": "web"} | (
            row if isinstance(row, dict) else {"text": row}
        )
        records.append(
            record
            | {"n_chars": None if record["text"] is None else len(record["text"])}
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def edge_case_rows() -> list[dict]:
    """Return rows covering edge-case texts, nulls in every column, duplicate ids and fully duplicated rows."""
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        {"doc_id": 100 + seed, "text": generate_text(seed, 80), "source": "books"}
        for seed in range(6)
    ]
    rows += [{"doc_id": 200, "text": generate_text(7, 60)}] * 2 + [
        {"doc_id": 200, "text": generate_text(8, 60), "lang": None}
    ]
    rows += [{"doc_id": None, "text": generate_text(9, 70), "source": None}]
    return [*rows, {"doc_id": None, "text": None, "lang": None, "source": None}]
