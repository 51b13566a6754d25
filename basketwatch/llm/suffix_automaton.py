"""A generalised suffix automaton over the word sequences of multiple items (based on Blumer et al., 1985)."""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Matches a word stream against item windows: ``window_size`` consecutive words, or the whole item if shorter.

    Each state represents the substrings that share a set of end positions, and its suffix link points to the state of
    their longest suffix with more end positions. A state that contains a window is called a target. The finished
    automaton is stored in a few flat arrays so that it is cheap to send to every task.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_size: int):
        builder = _AutomatonBuilder()
        prefix_states = [
            list(accumulate(item, builder.extend, initial=ROOT))[1:] for item in items
        ]
        self._longest = array("i", builder.longest)
        self._link = array("i", builder.link)

        # Outgoing edges of each state, sorted by word.
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._edge_words = array(
            "i", (word for edges in builder.edges for word in sorted(edges))
        )
        self._edge_ends = array(
            "i", (edges[word] for edges in builder.edges for word in sorted(edges))
        )

        # Nearest target along the suffix links (possibly the state itself), or the root if there is none.
        self._window = window_size
        self._target = array("i", [ROOT]) * len(builder.edges)
        short_item_states = {
            states[-1] for states in prefix_states if 0 < len(states) < window_size
        }
        for state in sorted(
            range(1, len(builder.edges)), key=builder.longest.__getitem__
        ):
            link = builder.link[state]
            is_target = (
                builder.longest[link] < window_size <= builder.longest[state]
                or state in short_item_states
            )
            self._target[state] = state if is_target else self._target[link]

        target_item_pairs = sorted(
            {
                (self._target[state], item_index)
                for item_index, states in enumerate(prefix_states)
                for state in states[min(window_size, len(states)) - 1 :]
            }
        )
        self._held_targets = array("i", (target for target, _ in target_item_pairs))
        self._holders = array("i", (item_index for _, item_index in target_item_pairs))

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, target, match_length)`` for the longest window ending at each word, if any.

        ``match_length`` is the length of the longest match ending there, which may exceed the window size.
        """
        first_edge = self._first_edge
        edge_words = self._edge_words
        edge_ends = self._edge_ends
        longest = self._longest
        link = self._link
        targets = self._target
        window_size = self._window
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while True:
                edge_limit = first_edge[state + 1]
                edge = bisect_left(edge_words, word, first_edge[state], edge_limit)
                if edge < edge_limit and edge_words[edge] == word:
                    state = edge_ends[edge]
                    match_length = match_length + 1
                    break
                if state == ROOT:
                    break
                state = link[state]
                match_length = longest[state]
            if target := targets[state]:
                if match_length < min(window_size, longest[target]):
                    target = targets[link[target]]
                if target:
                    yield end - min(
                        window_size, longest[target]
                    ), end, target, match_length

    def items_at(self, target: int) -> Iterator[int]:
        """Yield the indices of items that contain the target's window or are a suffix of it."""
        while target:
            yield from self._holders[
                bisect_left(self._held_targets, target) : bisect_right(
                    self._held_targets, target
                )
            ]
            target = self._target[self._link[target]]


class _AutomatonBuilder:
    """Builds the automaton incrementally, one word at a time."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]

    def extend(self, last_state: int, word: int) -> int:
        """Append ``word`` to the item prefix at ``last_state`` and return the state of the extended prefix."""
        if word in self.edges[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, self.longest[last_state] + 1, ROOT)
        state = last_state
        while state >= 0 and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        successor = self.edges[state][word]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add_state(
            dict(self.edges[successor]), self.longest[state] + 1, self.link[successor]
        )
        self.link[successor] = clone
        while state >= 0 and self.edges[state].get(word) == successor:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[int, int], longest: int, link: int) -> int:
        self.edges.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.edges) - 1
