"""Suffix arrays by linear grouping."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Starts of the suffixes of ``symbols`` in lexicographic order, in linear time.

    The first phase sorts suffixes into groups by their longest Lyndon prefix. It takes the
    groups in descending order; the pointer of each member leads to the nearest suffix on
    its left in a lower group, whose prefix thereby grows and moves it to a higher group of
    its own. The second phase fills the groups in ascending order: what follows a suffix's
    Lyndon prefix has been placed before it, which settles the order inside a group.
    """
    # Position 0 stands for the end of the text, smaller than all; the text is at 1 to n,
    # followed by that end again.
    size = len(symbols) + 1
    text = [0, *symbols]
    left, right = list(range(-1, size)), list(range(1, size + 2))
    members: list[list[int]] = [[] for _ in range(len(set(symbols)))]
    rank = {symbol: i for i, symbol in enumerate(sorted(set(symbols)))}
    group = [-1] * size
    for at in range(1, size):
        group[at] = rank[text[at]]
        members[group[at]].append(at)
    lower = list(range(-1, len(members) - 1))  # next lower group
    above = list(range(1, len(members) + 1))  # next higher group
    pointer = [0] * size
    order: list[int] = []
    now = len(members) - 1
    while now >= 0:
        own = [at for at in members[now] if group[at] == now]
        if own:
            order.append(now)
            counts: dict[int, int] = {}
            for at in own:
                to = left[at]
                if to > 0 and group[to] == now:
                    to = pointer[to]
                pointer[at] = to
                if to > 0:
                    counts[to] = counts.get(to, 0) + 1
            for at in own:
                right[left[at]] = right[at]
                left[right[at]] = left[at]
            by_count: dict[int, list[int]] = {}
            for to, count in counts.items():
                by_count.setdefault(count, []).append(to)
            for count in sorted(by_count, reverse=True):
                fresh: dict[int, int] = {}
                for to in by_count[count]:
                    old = group[to]
                    new = fresh.get(old)
                    if new is None:
                        new = fresh[old] = len(members)
                        members.append([])
                        lower.append(old)
                        above.append(above[old])
                        lower[above[old]] = new
                        above[old] = new
                    group[to] = new
                    members[new].append(to)
        now = lower[now]

    free, start = [0] * len(members), 0
    for own_group in reversed(order):
        free[own_group] = start
        start += sum(1 for at in members[own_group] if group[at] == own_group)
    result = [0] * (size - 1)
    placed = [True] + [False] * (size - 1)
    following = size  # the end of the text comes first
    for i in range(size):
        at = following - 1
        while not placed[at]:
            result[free[group[at]]] = at
            free[group[at]] += 1
            placed[at] = True
            at = pointer[at]
        if i < size - 1:
            following = result[i]
    return [at - 1 for at in result]
