"""Small query patterns: validation, walk order and symmetry.

A pattern is a list of target lists: entry ``i`` lists the slots that slot ``i``
points to, and slot 0 is where a walk starts. Slots are visited in index order.
At slot ``i`` each target ``j`` is either a *draw* (``j`` is still unbound, so the
walk picks a random neighbour of ``v_i`` for it) or a *closing edge* (``j`` is
already bound, so the walk only checks that the edge ``v_i -> v_j`` exists).
Targets drawn at the same slot are *siblings* and always receive different
vertices. Slots that neither have nor receive targets take no part.

Everything here runs on the driver over a handful of integers; it plans the
Spark joins but touches no data.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import permutations

Pattern = list[list[int]]


class PatternError(ValueError):
    """Raised for a pattern that cannot be walked."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


def triangle() -> Pattern:
    return [[1], [2], [0]]


def wedge() -> Pattern:
    return [[1, 2], [], []]


def star(k: int) -> Pattern:
    """Slot 0 with ``k`` distinct neighbours; ``star(2)`` is the wedge."""
    if k < 1:
        raise ValueError("a star needs at least one leaf")
    return [list(range(1, k + 1))] + [[] for _ in range(k)]


def path(n_edges: int) -> Pattern:
    return [[i + 1] for i in range(n_edges)] + [[]]


def cycle(n: int) -> Pattern:
    """Closed walk or cycle through ``n`` slots: 0 -> 1 -> ... -> n-1 -> 0."""
    if n < 3:
        raise ValueError("a cycle needs at least three slots")
    return [[i + 1] for i in range(n - 1)] + [[0]]


def tree6() -> Pattern:
    """The two-level branching tree of the accuracy runs, with its unused seventh slot."""
    return [[1, 2], [3, 4], [5], [], [], [], []]


@dataclass(frozen=True)
class SlotStep:
    """What a walk does at one slot."""

    slot: int
    n_targets: int
    draws: tuple[int, ...]
    closes: tuple[int, ...]


@dataclass(frozen=True)
class CompiledPattern:
    """A validated pattern in walk order."""

    targets: tuple[tuple[int, ...], ...]
    steps: tuple[SlotStep, ...]
    slots: tuple[int, ...]
    edges: tuple[tuple[int, int], ...]
    sibling_groups: tuple[tuple[int, ...], ...] = field(default=())

    @property
    def n_slots(self) -> int:
        return len(self.slots)

    @property
    def width(self) -> int:
        """Length of the ``path`` array: one entry per listed slot."""
        return len(self.targets)

    def min_degree(self, slot: int) -> int:
        return len(self.targets[slot])


def check_pattern(pattern) -> tuple[str | None, int, int]:
    """Return ``(reason, n_slots, n_edges)``; reason is None for a valid pattern.

    Reasons, first that applies: ``empty`` (no targets at all), ``out_of_range``
    (a target below 0 or not below the list length), ``unbound_slot`` (a slot
    with targets that is neither slot 0 nor targeted by an earlier slot).
    """
    targets = [list(t or []) for t in (pattern or [])]
    n = len(targets)
    n_edges = sum(len(t) for t in targets)
    touched = {i for i, t in enumerate(targets) if t}
    touched |= {j for t in targets for j in t if 0 <= j < n}
    if n_edges > 0:
        touched.add(0)
    n_slots = len(touched)
    if n_edges == 0:
        return "empty", n_slots, n_edges
    if any(j < 0 or j >= n for t in targets for j in t):
        return "out_of_range", n_slots, n_edges
    reached = {0}
    for i, t in enumerate(targets):
        if t and i not in reached:
            return "unbound_slot", n_slots, n_edges
        reached.update(t)
    return None, n_slots, n_edges


def compile_pattern(pattern) -> CompiledPattern:
    """Validate ``pattern`` and lay out its draws and closing edges in walk order."""
    reason, _, _ = check_pattern(pattern)
    if reason is not None:
        raise PatternError(reason, f"invalid pattern {pattern!r}: {reason}")
    targets = tuple(tuple(int(j) for j in (t or [])) for t in pattern)
    bound = {0}
    steps = []
    groups = []
    for i, t in enumerate(targets):
        if not t:
            continue
        draws, closes = [], []
        for j in t:
            if j in bound:
                closes.append(j)
            else:
                draws.append(j)
                bound.add(j)
        steps.append(SlotStep(i, len(t), tuple(draws), tuple(closes)))
        if len(draws) > 1:
            groups.append(tuple(draws))
    edges = tuple((i, j) for i, t in enumerate(targets) for j in t)
    return CompiledPattern(
        targets=targets,
        steps=tuple(steps),
        slots=tuple(sorted(bound)),
        edges=edges,
        sibling_groups=tuple(groups),
    )


def automorphisms(pattern, directed: bool = False) -> list[dict[int, int]]:
    """The slot permutations that map the pattern's edge set onto itself.

    Edges are taken as a set; with ``directed=False`` they are unordered pairs.
    """
    cp = compile_pattern(pattern)

    def norm(a, b):
        return (a, b) if directed else (min(a, b), max(a, b))

    edge_set = {norm(a, b) for a, b in cp.edges}
    mappings = (dict(zip(cp.slots, perm)) for perm in permutations(cp.slots))
    return [m for m in mappings if {norm(m[a], m[b]) for a, b in edge_set} == edge_set]


def automorphism_count(pattern, directed: bool = False) -> int:
    """Number of automorphisms; a triangle has 6 and a 4-cycle 8 if undirected."""
    return len(automorphisms(pattern, directed))
