from itertools import permutations

import pytest

from motifwalk.functions.hashing import HASH_RANGE, sample_threshold
from motifwalk.functions.patterns import (
    PatternError,
    automorphism_count,
    check_pattern,
    compile_pattern,
    cycle,
    star,
    tree6,
    triangle,
)


def test_named_patterns():
    assert triangle() == [[1], [2], [0]]
    assert star(3) == [[1, 2, 3], [], [], []]
    assert cycle(4) == [[1], [2], [3], [0]]


@pytest.mark.parametrize(
    "pattern, expected",
    [
        ([[1], [2], [0]], (None, 3, 3)),
        ([[2], [3], [1], []], ("unbound_slot", 4, 3)),
        ([[0]], (None, 1, 1)),
        ([[1], [5]], ("out_of_range", 2, 2)),
        ([], ("empty", 0, 0)),
        ([[], [], []], ("empty", 0, 0)),
        ([[1], [-1]], ("out_of_range", 2, 2)),
        ([[2], [], [1]], (None, 3, 2)),
    ],
)
def test_check_pattern(pattern, expected):
    assert check_pattern(pattern) == expected


def test_compile_tree_ignores_unused_slot():
    cp = compile_pattern(tree6())
    assert cp.slots == (0, 1, 2, 3, 4, 5)
    assert cp.sibling_groups == ((1, 2), (3, 4))
    assert [s.draws for s in cp.steps] == [(1, 2), (3, 4), (5,)]


def test_second_mention_is_a_closing_edge():
    cp = compile_pattern([[1, 2], [3], [3], []])
    assert [(s.slot, s.draws, s.closes) for s in cp.steps] == [(0, (1, 2), ()), (1, (3,), ()), (2, (), (3,))]


def test_invalid_pattern_raises():
    with pytest.raises(PatternError):
        compile_pattern([[2], [3], [1], []])


def test_automorphisms():
    assert automorphism_count(triangle()) == 6
    assert automorphism_count(cycle(4)) == 8
    assert automorphism_count(triangle(), directed=True) == 3
    assert automorphism_count(star(3)) == 6


def test_sample_threshold_bounds():
    assert sample_threshold(1.0) == HASH_RANGE
    assert sample_threshold(0.0) == 0
    for bad in (-0.1, 1.5, None):
        with pytest.raises(ValueError):
            sample_threshold(bad)


def _shift(r, earlier):
    for p in sorted(earlier):
        if r >= p:
            r += 1
    return r


@pytest.mark.parametrize("d", range(1, 8))
def test_rank_shifting_draws_every_ordered_selection_once(d):
    for m in range(1, min(d, 5) + 1):
        seen = []
        ranges = [range(d - s) for s in range(m)]

        def walk(prefix):
            if len(prefix) == m:
                picks = []
                for r in prefix:
                    picks.append(_shift(r, picks))
                seen.append(tuple(picks))
                return
            for r in ranges[len(prefix)]:
                walk(prefix + [r])

        walk([])
        assert sorted(seen) == sorted(permutations(range(d), m))
