"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    known_pairs: Sequence[Pair] = (),
) -> list[Pair]:
    """Return index pairs of matching words, including `known_pairs`, ascending in both indices.

    Words that occur exactly once in both the text and the template are anchors, and their longest
    common subsequence is kept. Each gap between anchors is aligned the same way, since a word that
    repeats overall may be unique within a gap. Existing matches are first extended to adjacent
    equal words.
    """
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    pairs = list(known_pairs)
    gaps = list(pairwise([start_sentinel, *known_pairs, end_sentinel]))
    while gaps:
        (i, j), (end_i, end_j) = gap_start, gap_end = gaps.pop()
        while gap_start != start_sentinel and i + 1 < end_i and j + 1 < end_j:
            if text[i + 1] != template[j + 1]:
                break
            i, j = i + 1, j + 1
            pairs.append((i, j))
        while gap_end != end_sentinel and i + 1 < end_i and j + 1 < end_j:
            if text[end_i - 1] != template[end_j - 1]:
                break
            end_i, end_j = end_i - 1, end_j - 1
            pairs.append((end_i, end_j))
        text_pos, template_pos = _unique_word_positions(
            text, i + 1, end_i
        ), _unique_word_positions(template, j + 1, end_j)
        anchors = longest_increasing_subsequence(
            [(pos, template_pos[w]) for w, pos in text_pos.items() if w in template_pos]
        )
        if anchors:
            pairs.extend(anchors)
            gaps.extend(pairwise([(i, j), *anchors, (end_i, end_j)]))
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    """Map each word that occurs exactly once in the range to its position, preserving order."""
    positions = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
