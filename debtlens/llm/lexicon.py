"""Fuzzy lexicon matching using Levenshtein automata intersected with a trie."""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from debtlens.llm.arrays import parent_indices, ranges

STEM_WILDCARD = "*"  # A term ending in this wildcard is matched as a prefix.
MAX_TERM_LENGTH = 40
NO_MATCH = 255


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for a term. Short terms get 0 to avoid false positives."""
    return (
        0
        if term.endswith(STEM_WILDCARD) or len(term) < 5
        else 1 if len(term) < 9 else 2
    )


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    reach: int = 0  # Maximum edit distance allowed by any term in this subtree.
    edits: int | None = None  # Edit distance allowed by the term ending at this node.
    is_stem: bool = False


class Lexicon:
    """Lowercase `terms`, with an allowlist of `harmless` words excluded from fuzzy matching."""

    def __init__(self, terms: Iterable[str], harmless: Iterable[str] = ()):
        self.terms = sorted(set(terms))
        self.harmless = sorted(set(harmless))
        self._root = _Node()
        for term in self.terms:
            letters = term.removesuffix(STEM_WILDCARD)
            if not 0 < len(letters) <= MAX_TERM_LENGTH:
                raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} letters: {term!r}")
            node = self._root
            for letter in letters:
                node = node.children.setdefault(ord(letter), _Node())
                node.reach = max(node.reach, max_edit_distance(term))
            if letters == term:
                node.edits = max_edit_distance(term)
            else:
                node.is_stem = True

    def distances(self, words: pa.Array) -> np.ndarray:
        """Return each word's edit distance to the nearest term within its limit, or `NO_MATCH`.

        A fuzzy match must keep the first letter or mask it with a digit or symbol, since a
        different first letter nearly always makes a different word. All words traverse the trie
        together, each with its own automaton, and are pruned from a branch once no state is active.
        """
        min_distances = np.full(len(words), NO_MATCH, np.uint8)
        width = max(map(len, self.terms), default=0) + 3
        automata = _Automata.of(words, width)
        first_chars = pc.utf8_slice_codeunits(words, 0, 1)
        is_masked = ~pc.utf8_is_alpha(first_chars).to_numpy(zero_copy_only=False)
        for letter, node in self._root.children.items():
            candidate_idx = np.flatnonzero(
                is_masked | (automata.letters[:, 0] == letter)
            )
            _traverse_trie(
                node,
                automata.only(candidate_idx).step(letter, node.reach),
                min_distances,
            )
        misspelled = np.flatnonzero((min_distances > 0) & (min_distances < NO_MATCH))
        is_allowlisted = pc.is_in(
            words.take(misspelled), pa.array(self.harmless, words.type)
        )
        min_distances[misspelled[is_allowlisted.to_numpy(zero_copy_only=False)]] = (
            NO_MATCH
        )
        return min_distances


@dataclass(frozen=True)
class _Automata:
    """Bit-parallel Levenshtein automata (Wu and Manber, 1992), one for each word in `alive`.

    Bit `i` of `states[e]` is set if the first `i` letters of the word are within `e` edits of the
    letters read so far.
    """

    letters: np.ndarray
    final: np.ndarray
    alive: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, width: int) -> "_Automata":
        """Build automata for words truncated to `width`, a length only prefix terms can match."""
        prefixes = pc.utf8_slice_codeunits(words, 0, width).cast(pa.string())
        lengths = pc.utf8_length(prefixes).to_numpy()
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(prefixes)], prefixes), ""
        )[0].as_py()
        letters = np.zeros((len(words), width), np.uint32)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        letters[parent_indices(lengths), ranges(0, lengths)] = code_points
        states = np.broadcast_to(np.array([[0b1], [0b11], [0b111]]), (3, len(words)))
        return cls(
            letters, 1 << lengths.astype(np.int64), np.arange(len(words)), states
        )

    def only(self, indices: np.ndarray) -> "_Automata":
        return _Automata(
            self.letters, self.final, self.alive[indices], self.states[:, indices]
        )

    def step(self, letter: int, max_edits: int) -> "_Automata":
        """Consume one letter and keep the words that are still within `max_edits`."""
        match_mask = (self.letters[self.alive] == letter) @ (
            2 << np.arange(self.letters.shape[1])
        )
        prev_states = self.states[: max_edits + 1]
        next_states = (prev_states << 1) & match_mask
        for edits in range(1, max_edits + 1):
            next_states[edits] |= (
                prev_states[edits - 1]
                | (prev_states[edits - 1] | next_states[edits - 1]) << 1
            )
        next_states &= 2 * self.final[self.alive] - 1
        return _Automata(self.letters, self.final, self.alive, next_states).only(
            next_states[-1].nonzero()[0]
        )


def _traverse_trie(node: _Node, automata: _Automata, min_distances: np.ndarray) -> None:
    word_idx = automata.alive
    if not len(word_idx):
        return
    if node.is_stem:
        min_distances[word_idx[automata.states[0] != 0]] = 0
    if node.edits is not None:
        for edits in range(node.edits + 1):
            accepted = word_idx[automata.states[edits] & automata.final[word_idx] != 0]
            min_distances[accepted] = np.minimum(min_distances[accepted], edits)
    for letter, child in node.children.items():
        _traverse_trie(child, automata.step(letter, child.reach), min_distances)
