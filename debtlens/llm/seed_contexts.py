"""Exact alignment of a seed's context against the contexts of its earlier occurrences.

A context is an array of word hashes indexed by side (before, after) and distance from the seed,
zero-padded beyond the text. Alignment is skipped only when an upper bound rules out a passage.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np

from debtlens.llm.arrays import (
    lengths_to_offsets,
    chunk_by_cost,
    mix64,
    parent_indices,
    ranges,
)

_NEG_INF = -(2**50)
_MASK_BITS = 64
_HITS_AT_ONCE = 2**19
_PAIRS_AT_ONCE = 1024
_CONTEXTS_AT_ONCE = 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TARGET_HITS = (
    4  # Look up enough words to require several hits, which filters out chance matches.
)


@dataclass(frozen=True)
class ContextAligner:
    """Finds the best alignment through a seed that satisfies `min_words` and `min_identity`.

    In both directions, an alignment must end on a match with another match among the two preceding
    words. Otherwise any common word near a shorter duplicate would extend it to passage length.
    """

    seed_words: int
    min_words: int
    min_identity: float

    @property
    def reach(self) -> int:
        """The number of context words per side: the maximum source length for `min_words` words."""
        return int(self.min_words / self.min_identity)

    @cached_property
    def _prices(self) -> tuple[int, int]:
        """The match gain and edit cost, chosen so that an alignment at `min_identity` scores 0."""
        identity = Fraction(self.min_identity).limit_denominator(10_000)
        return identity.denominator - identity.numerator, identity.numerator

    def screen(
        self,
        group: np.ndarray,
        doc_id: np.ndarray,
        is_target: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the targets that may contain a passage.

        This prefilter has no false negatives and is much cheaper than `passages`. A bigram that no
        earlier document in the group has on the same side must be broken by an edit. Editing a word
        breaks two bigrams, and a gap between words breaks one.
        """
        gain, cost = self._prices
        rank = lengths_to_offsets(
            (group[1:] != group[:-1]) | (doc_id[1:] != doc_id[:-1])
        )
        rank = rank.astype(np.min_scalar_type(len(rank)))
        bits = _slot_bits(4 * contexts.size)
        min_rank = np.full(2**bits, len(rank), rank.dtype)
        is_seen = contexts != 0
        for chunk in _parts(contexts):
            bigrams = contexts[chunk].copy()
            bigrams[:, :, 1:] += bigrams[:, :, :-1] * _HASH_MULTIPLIER
            slots = _hash_to_slots(group[chunk], bigrams, bits)
            np.minimum.at(
                min_rank, slots.ravel(), np.repeat(rank[chunk], contexts[0].size)
            )
            is_seen[chunk] &= min_rank.take(slots) < rank[chunk, None, None]
        is_candidate = is_target.copy()
        upper_bound = self._best(
            is_seen[is_target], 2 * gain, min(gain + cost, 2 * cost)
        )
        is_candidate[is_target] = upper_bound >= 0
        return is_candidate

    def passages(
        self,
        group: np.ndarray,
        doc_id: np.ndarray,
        is_target: np.ndarray,
        contexts: np.ndarray,
    ) -> np.ndarray:
        """Return (target, source, words before, words after, matches, edits) per matched target.

        Contexts must be sorted by `group` and `doc_id`. Each target is compared with a growing set
        of earlier documents in its group, until one yields a passage or all are exhausted. A word
        repeated in a target is looked up once, and its hits are weighted by its frequency.
        """
        index, first_run, totals, freqs = _build_inverted_index(
            group, doc_id, is_target, contexts
        )
        pending, min_hits, count = self._rarest_words(totals, len(group))
        count *= freqs > 0
        targets = np.flatnonzero(is_target)
        codes = _byte_codes(contexts)
        limit = 1
        matched_source = np.full(len(group), -1)
        while len(pending):
            fetch_counts = np.minimum(count[pending], limit)
            for chunk in chunk_by_cost(fetch_counts.sum(axis=(1, 2)), _HITS_AT_ONCE):
                queries = pending[chunk]
                chunk_counts = fetch_counts[chunk]
                row, source, lengths, hit_freqs = index.hits(
                    first_run[queries], chunk_counts, freqs[queries]
                )
                pairs, hits, matches = _sum_by_pair(
                    row * len(group) + source,
                    lengths * hit_freqs,
                    np.minimum(lengths, hit_freqs),
                )
                row, source = np.divmod(pairs, len(group))
                # Any word whose posting list was not fully fetched may also match.
                unfetched = (freqs[queries] * (chunk_counts < totals[queries])).sum(
                    axis=(1, 2)
                )
                is_candidate = (hits >= min_hits[queries][row]) & self._are_enough(
                    matches + unfetched[row]
                )
                target, source = self._promising(
                    codes, targets[queries][row[is_candidate]], source[is_candidate]
                )
                while len(target):
                    hit_target, hit_source = self._passing(
                        contexts, target[:_PAIRS_AT_ONCE], source[:_PAIRS_AT_ONCE]
                    )
                    matched_source[hit_target] = hit_source
                    remaining = _PAIRS_AT_ONCE + np.flatnonzero(
                        matched_source[target[_PAIRS_AT_ONCE:]] < 0
                    )
                    target = target[remaining]
                    source = source[remaining]
            has_more = count[pending].max(axis=(1, 2)) > limit
            pending = pending[has_more & (matched_source[targets[pending]] < 0)]
            limit *= 16
        matched = np.flatnonzero(matched_source >= 0)
        alignments = [np.empty((0, 6), np.int64)]
        for offset in range(0, len(matched), _PAIRS_AT_ONCE):
            target = matched[offset : offset + _PAIRS_AT_ONCE]
            alignments.append(self._aligned(contexts, target, matched_source[target]))
        return np.concatenate(alignments)

    def _are_enough(self, matches: np.ndarray) -> np.ndarray:
        """Check whether `matches` plus the seed are enough for `min_words` at `min_identity`."""
        gain, cost = self._prices
        return (matches + self.seed_words) * (gain + cost) >= self.min_words * cost

    def _promising(
        self, codes: np.ndarray, target: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate pairs by shared word count, maximum span and minimum edit count.

        A word missing from the source counts as an edit. Other words are scored as in `screen`.
        """
        gain, cost = self._prices
        width = codes.shape[2]
        selected = [np.empty(0, np.intp)]
        if width >= _MASK_BITS:
            return target, source
        for offset in range(0, len(target), _PAIRS_AT_ONCE):
            chunk = slice(offset, offset + _PAIRS_AT_ONCE)
            position_masks = _target_position_masks(codes, target[chunk], source[chunk])
            overlap = (
                (position_masks != 0).sum(axis=(1, 2), dtype=np.uint8).astype(np.int64)
            )
            candidates = np.flatnonzero(self._are_enough(overlap))
            masks = _shared_masks(position_masks[candidates])
            max_span = np.frexp(masks[2])[1].sum(axis=1) + self.seed_words
            long_enough = np.flatnonzero(max_span >= self.min_words)
            if not len(long_enough):
                continue
            mask_bytes = masks.take(long_enough, axis=1)[..., None].view(np.uint8)
            flags = np.unpackbits(mask_bytes, axis=-1, count=width, bitorder="little")
            is_shared, bigram_match, may_end = flags.view(bool)
            bigram_match[:, :, 1:] |= ~is_shared[:, :, :-1]
            match_levels = (bigram_match & is_shared).view(np.int8) - ~is_shared
            upper_bound = self._best(
                match_levels, 2 * gain, min(gain + cost, 2 * cost), may_end
            )
            selected.append(offset + candidates[long_enough[upper_bound >= 0]])
        selected = np.concatenate(selected)
        return target[selected], source[selected]

    def _rarest_words(
        self, count: np.ndarray, num_contexts: int
    ) -> tuple[np.ndarray, ...]:
        """Select each target's rarest words for index lookup.

        Return the targets that may contain a passage, the minimum number of selected words a source
        must have, and `count` with all other words zeroed out.

        Highly repeated words have more than `num_contexts` occurrences. They are looked up only if
        they can form a passage on their own.
        """
        targets = np.flatnonzero(self._shortfall(count > 0) == 0)
        min_hits, limits = np.zeros((2, len(count)), np.int64)
        pending, limit = targets, 1
        while len(pending):
            shortfall = self._shortfall(count[pending] > limit)
            is_better = shortfall > min_hits[pending]
            min_hits[pending[is_better]], limits[pending[is_better]] = (
                shortfall[is_better],
                limit,
            )
            within_budget = (shortfall == 0) | (limit < 8 * limits[pending])
            pending = pending[
                (shortfall < _TARGET_HITS) & within_budget & (limit < num_contexts)
            ]
            limit *= 2
        remaining = targets[min_hits[targets] == 0]
        limits[remaining] = num_contexts
        limits[remaining[self._suffice(count[remaining] > num_contexts)]] = count.max(
            initial=0
        )
        return targets, min_hits, np.where(count <= limits[:, None, None], count, 0)

    def _shortfall(self, may_match: np.ndarray) -> np.ndarray:
        """Return how many more matches a passage needs if every word in `may_match` matches."""
        gain, cost = self._prices
        return np.maximum(
            -(self._best(may_match, gain, gain + cost) // (gain + cost)), 0
        )

    def _suffice(self, may_match: np.ndarray) -> np.ndarray:
        """Check whether the words in `may_match` alone can form a passage with valid endpoints."""
        gain, cost = self._prices
        may_end = may_match.copy()
        may_end[:, :, 2:] &= may_match[:, :, 1:-1] | may_match[:, :, :-2]
        return self._best(may_match, gain, gain + cost, may_end) >= 0

    def _best(
        self,
        match_levels: np.ndarray,
        gain: int,
        penalty: int,
        may_end: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the best score of any span of at least `min_words` around each seed.

        Each word scores `gain - penalty * (1 - level)`, where its match level is 1, 0 or -1.
        """
        width = match_levels.shape[2]
        neg_inf = -(gain + 2 * penalty) * (width + self.seed_words + 1)
        dtype = np.min_scalar_type(2 * neg_inf).type
        # Put contexts on the last axis so that each step is vectorised across all of them.
        scores = np.zeros((width + 1, 2, len(match_levels)), dtype)
        scores[1:] = np.ascontiguousarray(match_levels.T) * dtype(penalty) + dtype(
            gain - penalty
        )
        for inner, outer in pairwise(scores):
            outer += inner
        if may_end is not None:
            scores[1:] = (scores[1:] - neg_inf) * np.ascontiguousarray(
                may_end.T
            ) + neg_inf
        for outer, inner in pairwise(scores[::-1, 1]):
            np.maximum(inner, outer, out=inner)
        min_after = np.maximum(
            self.min_words - self.seed_words - np.arange(width + 1), 0
        )
        best = (scores[:, 0] + scores[min_after, 1]).max(axis=0)
        return best.astype(np.int64) + gain * self.seed_words

    def _totals(self, scores: np.ndarray) -> np.ndarray:
        """Return the best two-sided score for each left extension length, given `min_words`."""
        size = scores.shape[2]
        suffix_max = np.maximum.accumulate(scores[:, 1, ::-1], axis=1)[:, ::-1]
        min_after = np.maximum(self.min_words - self.seed_words - np.arange(size), 0)
        return scores[:, 0] + suffix_max[:, min_after]

    def _passing(
        self, contexts: np.ndarray, target: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first pair that contains a passage for each target."""
        gain, cost = self._prices
        for score_fn in (_ceilings, _extensions):
            if len(target):
                scores = self._totals(
                    score_fn(contexts[target], contexts[source], gain, cost)
                )
                meets_threshold = scores.max(axis=1) + gain * self.seed_words >= 0
                target = target[meets_threshold]
                source = source[meets_threshold]
        target, first_idx = np.unique(target, return_index=True)
        return target, source[first_idx]

    def _aligned(
        self, contexts: np.ndarray, target: np.ndarray, source: np.ndarray
    ) -> np.ndarray:
        (gain, cost), width = self._prices, contexts.shape[2]
        # Pack the score and match count into one integer: score * scale + matches.
        scale = 2 * width + self.seed_words + 1
        packed = _extensions(
            contexts[target], contexts[source], gain * scale + 1, cost * scale
        )
        totals = self._totals(packed)
        before = totals.argmax(axis=1)
        is_long_enough = (
            before[:, None] + self.seed_words + np.arange(width + 1) >= self.min_words
        )
        after = np.where(is_long_enough, packed[:, 1], _NEG_INF).argmax(axis=1)
        score, matches = np.divmod(
            totals.max(axis=1) + self.seed_words * (gain * scale + 1), scale
        )
        edits = (gain * matches - score) // cost
        return np.column_stack([target, source, before, after, matches, edits])


@dataclass(frozen=True)
class _WordIndex:
    """Run-length encoded posting lists.

    Run `n` of a word is in context `holders[n]` and starts at occurrence `bounds[n]`.
    """

    holders: np.ndarray
    bounds: np.ndarray

    def hits(
        self, first_run: np.ndarray, fetch_counts: np.ndarray, freqs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Fetch `fetch_counts` occurrences of each word, starting at its `first_run`.

        Return the query row, source context, length and query word frequency for each run.
        """
        words = np.flatnonzero(fetch_counts > 0)
        first_run = first_run.take(words)
        end = self.bounds[first_run] + fetch_counts.take(words)
        run_counts = np.searchsorted(self.bounds, end) - first_run
        run = ranges(first_run, run_counts)
        word = np.repeat(words, run_counts)
        lengths = (
            np.minimum(self.bounds[run + 1], np.repeat(end, run_counts))
            - self.bounds[run]
        )
        return (
            word // fetch_counts[0].size,
            self.holders[run],
            lengths,
            freqs.take(word),
        )


def _byte_codes(contexts: np.ndarray) -> np.ndarray:
    """Reduce each word hash to one byte. Equal words get equal codes, and only padding gets 0."""
    return np.maximum(contexts.astype(np.uint8), contexts != 0)


def _target_position_masks(
    codes: np.ndarray, target: np.ndarray, source: np.ndarray
) -> np.ndarray:
    """Return a bitmask per source word; bit `n` is set if target word `n` on its side may match."""
    _, sides, width = codes.shape
    unique_targets, inverse = np.unique(target, return_inverse=True)
    table_offsets = 256 * np.arange(len(unique_targets) * sides).reshape(-1, sides, 1)
    masks = np.zeros(256 * table_offsets.size, np.uint64)
    bits = np.tile(1 << np.arange(width, dtype=np.uint64), table_offsets.size)
    np.add.at(masks, (table_offsets + codes[unique_targets]).ravel(), bits)
    masks[table_offsets] = 0
    return masks.take(table_offsets[inverse] + codes[source])


def _shared_masks(places: np.ndarray) -> np.ndarray:
    """Reduce the position masks in `places` to three bitmasks per pair and side.

    Each has one bit per target word, set if the source may contain that word anywhere, after the
    same preceding word, or at a valid passage endpoint, respectively.
    """
    match_masks = np.ascontiguousarray(np.moveaxis(places, 2, 0))
    has_prior_match = np.ones_like(match_masks)
    np.left_shift(match_masks[:-1], 1, out=has_prior_match[1:])
    bigram_mask = np.bitwise_or.reduce(match_masks & has_prior_match)
    has_prior_match <<= 1
    end_mask = bigram_mask | np.bitwise_or.reduce(
        match_masks[1:] & has_prior_match[:-1]
    )
    return np.stack([np.bitwise_or.reduce(match_masks), bigram_mask, end_mask]).astype(
        "<u8", copy=False
    )


def _sum_by_pair(pairs: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and the per-pair sum of each array in `weights`."""
    bits = len(pairs).bit_length()
    packed = np.sort(pairs << bits | np.arange(len(pairs)))
    pairs = packed >> bits
    order = packed & (2**bits - 1)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], *(
        np.add.reduceat(values.take(order), starts) for values in weights
    )


def _ceilings(
    targets: np.ndarray, sources: np.ndarray, gain: int, cost: int
) -> np.ndarray:
    """Compute bit-parallel upper bounds on the `_extensions` scores, with one bit per source word.

    Up to a candidate endpoint, the match count is at most the longest common subsequence (Hyyro,
    2004), and each remaining word of the longer text is an edit. If the context is too wide for
    the bitmask, every word is assumed to match.
    """
    num_pairs, sides, width = targets.shape
    if width >= _MASK_BITS:
        return np.tile(gain * np.arange(width + 1), (num_pairs, sides, 1))
    match_masks = _equality_masks(
        targets.reshape(-1, width).T, sources.reshape(-1, width).T
    )
    unmatched = np.empty_like(match_masks)
    state = ~np.zeros_like(match_masks[0])
    for i, mask in enumerate(match_masks):
        matched_bits = state & mask
        state = unmatched[i] = (state + matched_bits) | (state - matched_bits)
    has_prior_match = np.ones_like(match_masks)
    has_prior_match[1:] = match_masks[:-1] << 1
    has_prior_match[1:] |= has_prior_match[:-1] << 1
    match_masks &= has_prior_match
    end_idx = np.flatnonzero(match_masks != 0)
    ends = match_masks.ravel()[end_idx]
    min_end = np.bitwise_count(ends ^ (ends - 1))
    max_end = np.frexp(ends)[1].astype(np.uint64)
    matches = np.bitwise_count(
        ~unmatched.ravel()[end_idx] & ((1 << max_end) - 1)
    ).astype(np.int64)
    longer_length = np.maximum(min_end, end_idx // (num_pairs * sides) + 1)
    scores = np.full((width + 1, num_pairs * sides), _NEG_INF)
    scores[0] = 0
    np.put(scores[1:], end_idx, (gain + cost) * matches - cost * longer_length)
    return scores.T.reshape(num_pairs, sides, width + 1)


def _equality_masks(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Return a mask per target word; bit `n` is set if source word `n` in its column may match."""
    is_word = targets != 0
    targets, sources = (
        words.astype(np.uint16, order="C") for words in (targets, sources)
    )
    planes = np.zeros((_MASK_BITS // 8, *targets.shape), np.uint8)
    for i in reversed(range(len(sources))):
        plane = planes[i // 8]
        plane += plane
        plane += (targets == sources[i]).view(np.uint8)
    masks = np.stack(planes, axis=-1).view("<u8")[..., 0]
    masks *= is_word
    return masks


def _extensions(
    targets: np.ndarray, sources: np.ndarray, gain: int, cost: int
) -> np.ndarray:
    """Run Needleman-Wunsch outward from a seed and return the best score per target length.

    Each cell stores its score plus `cost` per word consumed in either text, which cancels the gap
    penalty in the recurrence.
    """
    num_pairs, sides, width = targets.shape
    targets, sources = (
        words.reshape(-1, width).T.copy() for words in (targets, sources)
    )
    dtype = np.min_scalar_type((gain + 3 * cost) * (width + 1)).type
    row, best = np.zeros((2, width + 1, num_pairs * sides), dtype)
    remaining_cost = (cost * np.arange(width, 0, -1)).astype(dtype)[:, None]
    prev_match, has_prior_match = np.zeros((2, *row.shape), bool)
    prev_match[0] = has_prior_match[0] = True
    for i, word in enumerate(targets):
        is_match = (sources == word) & (word != 0)
        diagonal = is_match * dtype(gain + cost)
        diagonal += row[:-1]
        diagonal += dtype(cost)
        best[i + 1] = (
            (diagonal + remaining_cost) * (is_match & has_prior_match[:-1])
        ).max(axis=0)
        np.maximum(row[1:], diagonal, out=row[1:])
        for power in range(width.bit_length()):
            row[2**power :] = np.maximum(row[2**power :], row[: -(2**power)])
        has_prior_match[1:] = is_match | prev_match[:-1]
        prev_match[1:] = is_match
        prev_match[0] = has_prior_match[0] = False
    scores = best.astype(np.int64) - cost * (width + 1 + np.arange(width + 1))[:, None]
    scores[best == 0] = _NEG_INF
    scores[0] = 0
    return scores.T.reshape(num_pairs, sides, width + 1)


def _parts(contexts: np.ndarray) -> Iterator[slice]:
    """Split `contexts` into slices small enough to fit in the CPU cache."""
    return chunk_by_cost(np.ones(len(contexts), np.int64), _CONTEXTS_AT_ONCE)


def _slot_bits(num_slots: int) -> int:
    return min(num_slots.bit_length(), 24)


def _hash_to_slots(group: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash in each context to a hash table slot, keyed by (group, side, hash)."""
    salts = mix64(2 * group[:, None, None] + np.arange(2)[:, None]).astype(np.uint32)
    return ((hashes + salts) * _HASH_MULTIPLIER >> (32 - bits)).astype(np.intp)


def _find_run_boundaries(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the first and last position of each run of identical words."""
    is_boundary = np.ones((*contexts.shape[:2], contexts.shape[2] + 1), bool)
    np.not_equal(contexts[:, :, 1:], contexts[:, :, :-1], out=is_boundary[:, :, 1:-1])
    return is_boundary[:, :, :-1], is_boundary[:, :, 1:]


def _find_target_word_runs(
    group: np.ndarray, is_target: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the runs of words that occur in a target of the same group.

    Return their start positions in the flattened `contexts`, and their lengths indexed by position.
    Hash collisions may add a few false positives.
    """
    targets = contexts[is_target]
    bits = _slot_bits(16 * targets.size)
    is_target_slot = np.zeros(2**bits, bool)
    is_candidate = contexts != 0
    is_target_slot[_hash_to_slots(group[is_target], targets, bits)] = True
    for chunk in _parts(contexts):
        is_candidate[chunk] &= is_target_slot.take(
            _hash_to_slots(group[chunk], contexts[chunk], bits)
        )
    starts, ends = (
        np.flatnonzero(is_candidate & is_boundary)
        for is_boundary in _find_run_boundaries(contexts)
    )
    lengths = np.zeros(contexts.size, np.min_scalar_type(contexts.shape[2]))
    lengths[starts] = ends - starts + 1
    return starts, lengths


def _build_inverted_index(
    group: np.ndarray, doc_id: np.ndarray, is_target: np.ndarray, contexts: np.ndarray
) -> tuple[_WordIndex, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index and return it with `first_run`, `count` and `freqs` per target word.

    The `count` occurrences starting at `first_run` are those on the same side in the contexts of
    earlier documents in the target's group.

    `freqs` holds a word's frequency within a side at its first position, and 0 at the others.
    """
    _, sides, width = contexts.shape
    positions, lengths = _find_target_word_runs(group, is_target, contexts)
    # Pack word, side and position into one integer, since sorting is much faster than an argsort.
    keys = contexts.take(positions).astype(np.int64) << 32
    keys |= (positions // width & 1) << 31 | positions
    keys.sort()
    positions, keys = keys & (2**31 - 1), keys >> 31
    context_idx = positions // (sides * width)
    lengths = lengths.take(positions)
    index = _WordIndex(context_idx, lengths_to_offsets(lengths))

    target_runs = np.flatnonzero(is_target[context_idx])
    is_start = np.ones(len(keys), bool)
    starts = []
    is_start[1:] = keys[1:] != keys[:-1]
    for values in (group.take(context_idx), doc_id.take(context_idx), context_idx):
        is_start[1:] |= values[1:] != values[:-1]
        starts.append(
            np.maximum.accumulate(np.arange(len(keys), dtype=np.int32) * is_start)[
                target_runs
            ]
        )
    first_run, doc_start, context_start = starts
    first_in_context = np.flatnonzero(context_start == target_runs)
    freqs = np.zeros(len(target_runs), np.int32)
    freqs[first_in_context] = np.add.reduceat(lengths[target_runs], first_in_context)
    word_tables = np.zeros((3, is_target.sum(), sides, width), np.int32)
    positions = (
        positions[target_runs]
        - sides * width * lengths_to_offsets(~is_target)[context_idx[target_runs]]
    )
    for table, values in zip(
        word_tables,
        (first_run, index.bounds[doc_start] - index.bounds[first_run], freqs),
    ):
        table.put(positions, values)
    count = word_tables[1].ravel()
    run_starts = np.flatnonzero(_find_run_boundaries(contexts[is_target])[0])
    count[:] = np.repeat(count[run_starts], np.diff(run_starts, append=len(count)))
    return index, *word_tables
