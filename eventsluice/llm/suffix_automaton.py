"""Build the suffix automaton of a sequence (Blumer et al., 1985) and compute matching statistics against it."""

from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """A suffix automaton as per-state lists: transitions, suffix link, longest string length and first end position."""

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]

    @classmethod
    def of(cls, symbols: list[int]) -> "SuffixAutomaton":
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_ends = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        return cls(transitions, links, lengths, first_ends)

    def match(self, symbols: list[int], min_length: int) -> list[int]:
        """Scan ``symbols``, tracking the length of the longest match that ends at each position.

        For each position, return where the last ``min_length`` symbols first end in the automaton's sequence, or -1
        if the match is shorter than ``min_length``.
        """
        transitions, links, lengths, first_ends = self
        ends, state, match_length = [], 0, 0
        for symbol in symbols:
            while (target := transitions[state].get(symbol)) is None and state:
                state = links[state]
                match_length = lengths[state]
            if target is not None:
                state = target
                if match_length < min_length:
                    match_length += 1
                elif lengths[links[state]] >= min_length:
                    state = links[state]
            ends.append(first_ends[state] if match_length >= min_length else -1)
        return ends
