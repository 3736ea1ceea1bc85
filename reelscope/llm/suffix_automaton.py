"""A generalised suffix automaton over token sequences, and matching statistics."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of tokens that occurs in any of the added sequences.

    Each state keeps one place where its runs occur: the sequence and the position of the
    run's last token.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.place = [-1], [0], [(-1, -1)]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, token in enumerate(sequence):
                last = self._extend(last, token, (number, at))

    def _state(self, following: dict[int, int], link: int, length: int, place: tuple[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.place.append(place)
        return len(self.next) - 1

    def _split(self, state: int, token: int) -> int:
        """The state after ``token`` whose longest run is one longer than ``state``'s."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.place[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: int, place: tuple[int, int]) -> int:
        if token in self.next[last]:  # an earlier sequence has this run
            return self._split(last, token)
        new = self._state({}, 0, self.length[last] + 1, place)
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, token)
        return new

    def longest_matches(self, tokens: list[int], least: int) -> list[tuple[int, int, int, int]]:
        """Maximal runs of at least ``least`` tokens that occur in a sequence, as (start,
        end, sequence, start there): the peaks of the matching statistics."""
        found, state, length = [], 0, 0
        for at, token in enumerate(tokens):
            if token not in self.next[state]:
                if length >= least:
                    found.append(self._match(at, state, length))
                while state > 0 and token not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if token not in self.next[state]:
                    length = 0
                    continue
            state, length = self.next[state][token], length + 1
        if length >= least:
            found.append(self._match(len(tokens), state, length))
        return found

    def _match(self, end: int, state: int, length: int) -> tuple[int, int, int, int]:
        sequence, last = self.place[state]
        return end - length, end, sequence, last - length + 1
