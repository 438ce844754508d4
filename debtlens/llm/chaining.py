"""Collinear chaining of seed matches between two texts, and alignment along a chain."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

Anchor = tuple[int, int]  # A seed's start position in the target and in the source.

# A chain's score is its matched bytes minus a gap penalty for bytes skipped in either text.
_SEED_BYTES = 48
_GAP_COST = 0.1
_MAX_STEP_BYTES = 256
# Maximum consecutive words skipped, and the X-drop threshold in edits below the best score.
_MAX_SKIP, _DROP_EDITS = 4, 8
_SKIPS = sorted(
    (max(a, b), a, b) for a in range(_MAX_SKIP + 1) for b in range(_MAX_SKIP + 1)
)[1:]
_MAX_GAP_WORDS = 16
_STRIDE = (
    16  # Words compared at a time when extending forward through long exact matches.
)


class Alignment(NamedTuple):
    """A match of target words `start` to `end` to a source span, with at most `edits` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int


class _PrefixMaxTree:
    """A Fenwick tree for exclusive prefix-maximum queries over (score, index) pairs."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        position += 1
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def before(self, position: int) -> tuple[float, int]:
        best = self._NOTHING
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def chain_anchors(anchors: Sequence[Anchor]) -> Iterator[list[Anchor]]:
    """Split anchors, sorted by target position, into collinear chains, highest score first.

    The gap penalty is linear, so a run's best predecessor is a prefix maximum: O(n log n) overall.
    """
    runs = _group_diagonal_runs(anchors)
    source_ends = sorted(run[-1][1] for run in runs)
    tree = _PrefixMaxTree(len(runs))
    scores, parents = [], []
    for run_idx, run in enumerate(runs):
        first, last = run[0], run[-1]
        best_score, parent = tree.before(bisect_left(source_ends, first[1]))
        prefix_score = best_score - _GAP_COST * sum(first)
        scores.append(last[0] - first[0] + _SEED_BYTES + max(prefix_score, 0))
        parents.append(parent if prefix_score > 0 else -1)
        tree.offer(
            bisect_left(source_ends, last[1]),
            (scores[-1] + _GAP_COST * sum(last), run_idx),
        )

    unvisited = set(range(len(runs)))
    for run_idx in sorted(unvisited, key=scores.__getitem__, reverse=True):
        path = []
        while run_idx in unvisited:
            unvisited.remove(run_idx)
            path.append(runs[run_idx])
            run_idx = parents[run_idx]
        if path:
            yield [anchor for run in reversed(path) for anchor in run]


def _group_diagonal_runs(anchors: Sequence[Anchor]) -> list[list[Anchor]]:
    """Group neighbouring anchors that have no insertion or deletion between them."""
    runs: list[list[Anchor]] = []
    last_target = last_source = -math.inf
    for target, source in anchors:
        if not target - last_target == source - last_source <= _MAX_STEP_BYTES:
            runs.append([])
        runs[-1].append((target, source))
        last_target, last_source = target, source
    return runs


def align(
    target: list[int], source: list[int], chain: Sequence[Anchor], min_identity: float
) -> list[Alignment]:
    """Return local alignments of two word-hash sequences along a chain of word positions.

    Each anchor not yet covered is extended in both directions, then merged with the previous
    alignment if the gap is short. The edit cost is set so that an alignment at `min_identity`
    scores 0, so every alignment satisfies matches / (matches + edits) >= `min_identity`.
    """
    edit_cost = min_identity / max(1 - min_identity, 1e-9)
    alignments: list[Alignment] = []
    diagonals: set[int] = set()
    for target_pos, source_pos in chain:
        if (
            alignments
            and target_pos < alignments[-1].end
            and target_pos - source_pos in diagonals
        ):
            continue
        diagonals = set()
        left = _extend_xdrop(
            target, source, target_pos - 1, source_pos - 1, -1, edit_cost, diagonals
        )
        right = _extend_xdrop(
            target, source, target_pos, source_pos, 1, edit_cost, diagonals
        )
        alignment = Alignment(
            left[0] + 1,
            right[0],
            left[1] + 1,
            right[1],
            left[2] + right[2],
            left[3] + right[3],
        )
        if alignments and (
            merged := _merge_alignments(alignments[-1], alignment, edit_cost)
        ):
            alignments[-1] = merged
        else:
            alignments.append(alignment)
    return alignments


def _merge_alignments(
    first: Alignment, second: Alignment, edit_cost: float
) -> Alignment | None:
    """Merge two alignments. Return None if they overlap, are too far apart, or score below 0."""
    gaps = second.start - first.end, second.source_start - first.source_end
    matches = first.matches + second.matches
    edits = first.edits + second.edits + max(gaps)
    if min(gaps) < 0 or max(gaps) > _MAX_GAP_WORDS or matches < edit_cost * edits:
        return None
    return Alignment(
        first.start, second.end, first.source_start, second.source_end, matches, edits
    )


def _extend_xdrop(
    target: list[int],
    source: list[int],
    i: int,
    j: int,
    step: int,
    edit_cost: float,
    diagonals: set[int],
) -> tuple[int, int, int, int]:
    """Run greedy X-drop extension in direction `step`, adding visited diagonals to `diagonals`.

    Returns the positions just past the best-scoring end, and the match and edit counts up to it.
    """
    target_range = range(len(target))
    source_range = range(len(source))

    def is_match(a: int, b: int) -> bool:
        return a in target_range and b in source_range and target[a] == source[b]

    matches = edits = best_score = 0
    best = i, j, 0, 0
    while True:
        diagonals.add(i - j)
        while (
            step > 0
            and (block := target[i : i + _STRIDE])
            and block == source[j : j + _STRIDE]
        ):
            i = i + len(block)
            j = j + len(block)
            matches = matches + len(block)
        while i in target_range and j in source_range and target[i] == source[j]:
            i, j, matches = i + step, j + step, matches + 1
        score = matches - edit_cost * edits
        if score > best_score:
            best, best_score = (i, j, matches, edits), score
        elif score < best_score - edit_cost * _DROP_EDITS:
            return best
        for skip_edits, target_skip, source_skip in _SKIPS:
            a, b = i + step * target_skip, j + step * source_skip
            if is_match(a, b) and is_match(a + step, b + step):
                i, j, edits = a, b, edits + skip_edits
                break
        else:
            return best
