"""Suffix automaton of a word sequence, and matching statistics against it."""

from __future__ import annotations


class SuffixAutomaton:
    """All substrings of a sequence of words, in space that grows with its length."""

    def __init__(self, words: list[int]) -> None:
        following: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for word in words:
            new = len(following)
            following.append({})
            length.append(length[last] + 1)
            link.append(0)
            state = last
            while state >= 0 and word not in following[state]:
                following[state][word] = new
                state = link[state]
            if state >= 0:
                target = following[state][word]
                if length[target] == length[state] + 1:
                    link[new] = target
                else:
                    copy = len(following)
                    following.append(following[target].copy())
                    length.append(length[state] + 1)
                    link.append(link[target])
                    link[target] = link[new] = copy
                    while state >= 0 and following[state].get(word) == target:
                        following[state][word] = copy
                        state = link[state]
            last = new
        self.following, self.link, self.length = following, link, length

    def match_lengths(self, words: list[int]) -> list[int]:
        """For each word, how many words up to and with it occur in the sequence as they stand."""
        following, link, length = self.following, self.link, self.length
        state = size = 0
        sizes = []
        for word in words:
            target = following[state].get(word)
            if target is None:
                while state > 0 and word not in following[state]:
                    state = link[state]
                    size = length[state]
                target = following[state].get(word)
            if target is None:
                size = 0
            else:
                state, size = target, size + 1
            sizes.append(size)
        return sizes
