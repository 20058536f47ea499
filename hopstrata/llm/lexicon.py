"""Fuzzy matching of words against a lexicon.

Terms are stored in a trie and matched with a Levenshtein automaton. Each state is the set of trie
nodes reachable from the input so far, with their edit distances. A branch is pruned as soon as its
distance exceeds the limit of every term below it. The DFA is built lazily, so each transition is
computed once and cached for all words that use it.

An edit is an insertion, deletion, substitution, or transposition of two adjacent characters.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

NO_TERM = -1
MAX_EDITS = 2

_ANY_LETTER, _NO_LETTER = -1, -2
_LETTER_BITS = 21
_DEAD, _START = 0, 1
_MAX_REMEMBERED_STEPS = 300_000


@dataclass(frozen=True)
class Term:
    """A lowercase lexicon entry, matched as a prefix if ``stem`` is set."""

    text: str
    weight: float = 1.0
    stem: bool = False

    @property
    def max_edits(self) -> int:
        """The edit distance limit. Short terms allow only ``slips``, to avoid false positives."""
        return 0 if len(self.text) < 5 else 1 if len(self.text) < 9 else MAX_EDITS

    @property
    def slips(self) -> set[str]:
        """Single-edit typos that double a character or transpose two adjacent ones."""
        text, length = self.text, len(self.text)
        doubled = {text[: i + 1] + text[i:] for i in range(length)}
        transposed = {
            text[:i] + text[i + 1] + text[i] + text[i + 2 :]
            for i in range(1, length - 1)
        }
        return (doubled | transposed) - {text}


@dataclass(eq=False)
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    # (term index, edits already in the spelling) for each spelling that ends at this node.
    terms: list[tuple[int, int]] = field(default_factory=list)
    max_edits: int = 0


class LexiconAutomaton:
    """Finds the closest term to a word, within each term's edit distance limit.

    The first character must match, which prevents "closer" from matching "loser". Ties are broken
    by highest weight, then lowest term index.
    """

    def __init__(self, terms: Sequence[Term]):
        self.terms = terms
        self._root = _Node()
        for term_index, term in enumerate(terms):
            self._insert(term_index, term.text, 0)
            if not term.max_edits:
                for typo in term.slips:
                    self._insert(term_index, typo, 1)
        # Beyond this many characters only stems can match, and they accept any suffix.
        self._decisive_letters = (
            max((len(term.text) for term in terms), default=0) + MAX_EDITS + 1
        )
        self._forget_steps()

    def match(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the term index (or ``NO_TERM``) and edit distance for each word in the input.

        Matching is vectorized: all words advance one character per iteration and are dropped once
        no term is reachable.
        """
        if len(self._steps) > _MAX_REMEMBERED_STEPS:
            self._forget_steps()
        states = np.full(len(starts), _START)
        active = np.arange(len(starts))
        for depth in range(self._decisive_letters):
            offsets = starts[active] + depth
            keys = pa.array(
                states[active] << _LETTER_BITS | code_points[offsets]
            ).dictionary_encode()
            unique_keys = keys.dictionary.to_numpy().tolist()
            targets = np.fromiter(map(self._step, unique_keys), np.int64)[
                keys.indices.to_numpy()
            ]
            states[active] = targets
            active = active.compress((targets != _DEAD) & (offsets + 1 < ends[active]))
        return np.take(self._accepted_terms, states), np.take(
            self._accepted_edits, states
        )

    def _insert(self, term_index: int, spelling: str, edits: int) -> None:
        node, term = self._root, self.terms[term_index]
        for char in spelling:
            node = node.children.setdefault(ord(char), _Node())
            node.max_edits = max(node.max_edits, term.max_edits)
        node.terms.append((term_index, edits))
        if term.stem:
            wildcard = node.children.setdefault(_ANY_LETTER, _Node())
            wildcard.children[_ANY_LETTER] = wildcard
            wildcard.max_edits = max(wildcard.max_edits, term.max_edits)
            wildcard.terms.append((term_index, edits))

    def _forget_steps(self) -> None:
        self._steps: dict[int, int] = {}
        self._numbers: dict[frozenset, int] = {}
        self._states: list[frozenset] = []
        self._accepted_terms: list[int] = []
        self._accepted_edits: list[int] = []
        self._number({})
        self._number({(self._root, _NO_LETTER): 0})

    def _step(self, key: int) -> int:
        if key not in self._steps:
            state, code_point = divmod(key, 1 << _LETTER_BITS)
            self._steps[key] = self._number(
                self._advance(self._states[state], code_point)
            )
        return self._steps[key]

    def _advance(
        self, state: frozenset, code_point: int
    ) -> dict[tuple[_Node, int], int]:
        """Return the nodes reachable after one more character, with their minimum edit distances.

        Midway through a transposition, a node is paired with the character needed to complete it
        (``owed``).
        """
        reachable = {}

        def visit(node: _Node, edits: int, owed: int = _NO_LETTER) -> None:
            if edits < reachable.get((node, owed), node.max_edits + 1):
                reachable[node, owed] = edits
                if owed == _NO_LETTER:
                    for skipped_child in node.children.values():
                        visit(skipped_child, edits + 1)

        for (node, owed), edits in state:
            if owed != _NO_LETTER:
                if owed == code_point:
                    visit(node, edits)
                continue
            can_edit = node is not self._root
            if can_edit:
                visit(node, edits + 1)
            for expected, child in node.children.items():
                if expected in (code_point, _ANY_LETTER):
                    visit(child, edits)
                elif can_edit:
                    visit(child, edits + 1)
                    if code_point in child.children:
                        visit(child.children[code_point], edits + 1, owed=expected)
        return reachable

    def _number(self, reachable: dict[tuple[_Node, int], int]) -> int:
        state = frozenset(reachable.items())
        if state not in self._numbers:
            candidates = (
                (edits + base_edits, -self.terms[term_index].weight, term_index)
                for (node, owed), edits in state
                for term_index, base_edits in node.terms
                if owed == _NO_LETTER and edits <= self.terms[term_index].max_edits
            )
            edits, _, term_index = min(candidates, default=(0, 0, NO_TERM))
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._accepted_terms.append(term_index)
            self._accepted_edits.append(edits)
        return self._numbers[state]
