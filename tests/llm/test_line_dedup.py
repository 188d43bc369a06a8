"""Tests for line-level deduplication across documents."""

from collections import defaultdict
from random import Random

from lotwise.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents
from tests.support.compare import assert_same_rows, collect_rows

FOOTER = "twenty code points é"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def test_keeps_common_line_only_in_document_with_largest_id(spark):
    short_line = "nineteen characters"
    rare_line = "a line that only two documents hold"
    texts = [
        f"first\n{FOOTER}\n\n{short_line}\n{FOOTER}\n{rare_line}\n{rare_line}\n",
        f" \tTWENTY code points é\r\n{short_line}",
        FOOTER,
        f"{FOOTER}\n{short_line}\n{rare_line}\n{FOOTER}",
        f"twenty code points É\n\u00a0{FOOTER}",
        None,
        "",
    ]
    assert_same_rows(
        drop_repeated_lines(make_documents(spark, texts)).select(*RESULT_COLUMNS),
        [
            (0, f"first\n\n{short_line}\n{rare_line}\n{rare_line}\n", 8, 2),
            (1, short_line, 2, 1),
            (2, "", 1, 1),
            (3, texts[3], 4, 0),
            (4, texts[4], 2, 0),
            (5, None, 1, 0),
            (6, "", 1, 0),
        ],
    )


def test_line_dedup_matches_brute_force_on_random_texts(spark):
    rng = Random(1)
    doc_ids_by_key = defaultdict(set)
    expected = []
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(
            "".join(rng.choices("aAéÉ \t\r\n\n", k=rng.randrange(60)))
            for _ in range(300)
        ),
    ]
    keyed_lines = [
        [(line, line.encode().strip().lower().decode()) for line in text.split("\n")]
        for text in texts
    ]
    for doc_id, lines in enumerate(keyed_lines):
        for _, key in lines:
            doc_ids_by_key[key].add(doc_id)
    for doc_id, lines in enumerate(keyed_lines):
        kept_lines = [
            line
            for line, key in lines
            if len(key) < 3
            or len(doc_ids_by_key[key]) < 3
            or max(doc_ids_by_key[key]) == doc_id
        ]
        expected.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    assert sum(row[-1] for row in expected) > 50
    assert_same_rows(
        drop_repeated_lines(make_documents(spark, texts), min_length=3).select(
            *RESULT_COLUMNS
        ),
        expected,
    )


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    docs = make_documents(
        spark, ({"doc_id": doc_id, "text": FOOTER} for doc_id in (1, 1, None, None))
    )
    assert set(collect_rows(drop_repeated_lines(docs), "n_dropped")) == {(0,)}
    deduplicated = drop_repeated_lines(docs, min_documents=2).select(*RESULT_COLUMNS)
    assert_same_rows(deduplicated, [(1, FOOTER, 1, 0), (None, "", 1, 1)] * 2)


def test_preserves_line_order_in_long_documents(spark):
    def make_text(doc_id: int, include_common: bool = True) -> str:
        pairs = (
            (f"own {doc_id} {n}", f"a line that all documents hold, {n}")
            for n in range(30_000)
        )
        return "\n".join(line for pair in pairs for line in pair[: 1 + include_common])

    deduplicated = drop_repeated_lines(
        make_documents(spark, map(make_text, range(3)))
    ).select(*RESULT_COLUMNS)
    expected = [
        (0, make_text(0, False), 60_000, 30_000),
        (1, make_text(1, False), 60_000, 30_000),
        (2, make_text(2), 60_000, 0),
    ]
    assert_same_rows(deduplicated, expected)
