"""Suffix automaton of several sequences: recognises every run of items that one of them holds."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """States by number; 0 is the empty run.

    ``length`` is a state's longest run, and ``link`` leads to the longest suffix that stands in more places.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()):
        self.steps: list[dict[Hashable, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            last = 0
            for item in sequence:
                last = self._extend(last, item)

    def _state(self, steps: dict[Hashable, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _target(self, state: int, item: Hashable) -> int:
        """Where ``item`` leads from ``state``, with a state of its own for just that run."""
        target = self.steps[state][item]
        if self.length[target] == self.length[state] + 1:
            return target
        twin = self._state(dict(self.steps[target]), self.link[target], self.length[state] + 1)
        self.link[target] = twin
        while state >= 0 and self.steps[state].get(item) == target:
            self.steps[state][item] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, item: Hashable) -> int:
        if item in self.steps[last]:
            return self._target(last, item)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and item not in self.steps[last]:
            self.steps[last][item] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._target(last, item)
        return new

    def matches(self, items: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """For each item: the state, and the length of the longest run that ends there and that a sequence holds."""
        steps, link, length = self.steps, self.link, self.length
        state = size = 0
        for item in items:
            while item not in steps[state]:
                state = link[state]
                if state < 0:
                    state = size = 0
                    break
                size = length[state]
            else:
                state = steps[state][item]
                size += 1
            yield state, size

    def suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` items of a run that ends in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state
