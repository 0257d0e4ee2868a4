"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Sequence

from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

# An automaton state: the reachable trie nodes, each paired with its minimum edit count.
_NfaStateSet = frozenset[tuple[int, int]]


class TermAutomaton:
    """A Levenshtein automaton intersected with the trie of a lexicon.

    DFA states are built lazily and cached, after which each letter costs one lookup regardless of
    lexicon size. The cache is cleared once it exceeds `max_states`. The first letter of a word must
    match exactly, which avoids most false positives such as "crash" and "closer".
    """

    def __init__(self, terms: Sequence[tuple[str, int]], max_states: int = 50_000):
        """Build the trie from `terms`, given as (term, maximum edit distance) pairs."""
        self._max_states = max_states
        self._children: list[dict[str, int]] = [{}]
        self._most_edits_below = [0]
        self._term_at: dict[int, tuple[int, int]] = {}
        for term_index, (term, max_edits) in enumerate(terms):
            self._term_at.setdefault(
                self._insert(term, max_edits), (term_index, max_edits)
            )
        self._forget_states()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return (edit distance, term index) of the best match, or None. Ties go to the lowest index."""
        if len(self._reaches) > self._max_states:
            self._forget_states()
        state, transitions = 1, self._moves
        for letter in word:
            next_state = transitions[state].get(letter)
            if next_state is None:
                nfa_states = self._advance(self._reaches[state], letter)
                next_state = transitions[state][letter] = self._number(nfa_states)
            if not next_state:
                return None
            state = next_state
        return self._matches[state]

    def _insert(self, term: str, max_edits: int) -> int:
        node = 0
        for letter in term:
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._most_edits_below.append(0)
            self._most_edits_below[node] = max(self._most_edits_below[node], max_edits)
        return node

    def _forget_states(self) -> None:
        """Reset the state cache to the dead state (0) and the start state (1)."""
        self._numbers: dict[_NfaStateSet, int] = {}
        self._reaches: list[_NfaStateSet] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[tuple[int, int] | None] = []
        self._number(frozenset())
        self._number(frozenset({(0, 0)}))

    def _number(self, nfa_states: _NfaStateSet) -> int:
        if nfa_states not in self._numbers:
            terminals = [
                (edits, *self._term_at[node])
                for node, edits in nfa_states
                if node in self._term_at
            ]
            matches = [
                (edits, term_index)
                for edits, term_index, max_edits in terminals
                if edits <= max_edits
            ]
            self._numbers[nfa_states] = len(self._reaches)
            self._reaches.append(nfa_states)
            self._moves.append({})
            self._matches.append(min(matches, default=None))
        return self._numbers[nfa_states]

    def _advance(self, nfa_states: _NfaStateSet, letter: str) -> _NfaStateSet:
        """Consume a letter as an insertion, match or substitution, then follow deletion transitions."""
        pending = [(node, edits + 1) for node, edits in nfa_states]
        for node, edits in nfa_states:
            for label, child in self._children[node].items():
                if node or label == letter:
                    pending.append((child, edits + (label != letter)))

        min_edits: dict[int, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits < min_edits.get(node, self._most_edits_below[node] + 1):
                min_edits[node] = edits
                pending.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        return frozenset(min_edits.items())
