"""Tests for sequence packing plans and the resulting sequence ids and offsets of pieces."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.llm.packing import assemble_sequences, pack_pieces
from lotwise.llm.packing_plan import PackingPattern, plan_sequences
from tests.llm.brute_force import best_fit_decreasing
from tests.support.compare import assert_same_rows, collect_rows


def sequences_needed(lengths: list[int], capacity: int) -> int:
    return sum(pattern.count for pattern in plan_sequences(Counter(lengths), capacity))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_plan_packs_every_piece_once_within_capacity(counts):
    packed_counts = Counter()
    patterns = plan_sequences(counts, 40)
    for pattern in patterns:
        assert pattern.count > 0 and 0 < sum(pattern.lengths) <= 40
        for length in pattern.lengths:
            packed_counts[length] += pattern.count
    assert packed_counts == counts and len(patterns) <= 6 * len(counts)


def test_fills_remaining_capacity_exactly_with_up_to_three_pieces():
    assert plan_sequences({100: 2, 70: 5, 30: 5}, 100) == [
        PackingPattern((100,), 2),
        PackingPattern((70, 30), 5),
    ]
    assert plan_sequences({44: 6, 28: 12}, 100) == [PackingPattern((44, 28, 28), 6)]
    assert plan_sequences({37: 6, 21: 18}, 100) == [PackingPattern((37, 21, 21, 21), 6)]
    assert best_fit_decreasing([44] * 6 + [28] * 12, 100) == 7


@pytest.mark.parametrize(
    "shortest, longest", [(1, 1024), (200, 500), (1, 100), (400, 800)]
)
def test_plan_uses_at_most_one_more_sequence_than_best_fit_decreasing(
    shortest, longest
):
    rng = Random(longest)
    lengths = [rng.randint(shortest, longest) for _ in range(2000)]
    assert sequences_needed(lengths, 1024) <= best_fit_decreasing(lengths, 1024) + 1


def test_packing_is_contiguous_and_independent_of_partitioning(spark):
    length_expr = "if(id % 3 = 0, 5, 1 + pmod(hash(id DIV 2), 32))"
    pieces = spark.range(3000, numPartitions=3).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id",
        "0 AS piece",
        f"bigint({length_expr}) AS length",
    )
    pieces = pieces.selectExpr(
        "*", "binary(repeat(lpad(string(coalesce(doc_id, 7)), 4), int(length))) AS ids"
    )
    packed = pack_pieces(pieces, 32)
    assert_same_rows(packed.select(*pieces.columns), collect_rows(pieces))
    assert_same_rows(pack_pieces(pieces.repartition(5), 32), collect_rows(packed))

    sequences: dict[int, bytes] = {}
    for sequence_id, offset, ids in sorted(
        collect_rows(packed, "sequence_id", "offset", "ids")
    ):
        assert len(sequences.setdefault(sequence_id, b"")) == 4 * offset
        sequences[sequence_id] += ids
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 32
    )
    assert len(sequences) <= best_fit_decreasing(
        [length for (length,) in collect_rows(pieces, "length")], 32
    )
    assert (
        dict(collect_rows(assemble_sequences(packed), "sequence_id", "ids"))
        == sequences
    )


def test_rejects_piece_longer_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequences({9: 1}, 8)
