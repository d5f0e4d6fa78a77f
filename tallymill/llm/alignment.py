"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return index pairs of matching words, strictly increasing in both sequences.

    Words that occur exactly once in each sequence are paired, and the longest increasing subsequence of those pairs
    provides the anchors. Each gap between anchors is aligned the same way, since more words are unique within it. A gap
    with no unique matches falls back to all matching pairs, which yields its longest common subsequence.
    """
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_range, template_range = gaps.pop()
        template_positions, text_counts = defaultdict(list), Counter(
            text[i] for i in text_range
        )
        for j in reversed(template_range):
            template_positions[template[j]].append(j)
        unique = [
            i
            for i in text_range
            if text_counts[text[i]] == len(template_positions[text[i]]) == 1
        ]
        anchors = longest_increasing_subsequence(
            [(i, j) for i in unique or text_range for j in template_positions[text[i]]]
        )
        aligned += anchors
        if unique:
            bounds = [
                (text_range.start - 1, template_range.start - 1),
                *anchors,
                (text_range.stop, template_range.stop),
            ]
            new_gaps = (
                (range(a[0] + 1, b[0]), range(a[1] + 1, b[1]))
                for a, b in zip(bounds, bounds[1:])
            )
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs whose second elements are strictly increasing.

    Uses patience sorting. Ties go to the subsequence that ends first.
    """
    pile_tops, pile_nodes, best_node = [], [], None
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        node = pair, pile_nodes[pile - 1] if pile else None
        if pile == len(pile_tops):
            best_node = node
        pile_tops[pile : pile + 1], pile_nodes[pile : pile + 1] = [pair[1]], [node]
    reversed_pairs = []
    while best_node:
        pair, best_node = best_node
        reversed_pairs.append(pair)
    return reversed_pairs[::-1]
