"""Suffix arrays by linear-time grouping.

Suffixes are grouped by their longest Lyndon prefix and the groups are handled in
descending order.  When a group is handled, each member looks up the nearest
earlier suffix of a lower group; that suffix's prefix grows by the group's prefix,
once for each member that points to it, so it moves to a higher place within its
old group.  After the last group, one pass from the smallest suffix upwards emits
every group's order.  Nothing is renamed or sorted recursively.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: list[int]) -> list[int]:
    """Starts of all suffixes in ascending order.  The last value must be smaller than all others."""
    n = len(text)
    members: list[list[int]] = []
    group = [0] * n
    by_value = defaultdict(list)
    for i, value in enumerate(text):
        by_value[value].append(i)
    for value in sorted(by_value):
        for i in by_value[value]:
            group[i] = len(members)
        members.append(by_value[value])
    # A doubly linked list keeps the groups' order while new ones come between them.
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    higher[-1] = -1
    length = [1] * n
    smaller = list(range(n))  # handled suffixes point to an earlier one, the others to themselves
    previous = [-1] * n
    handled: list[list[int]] = []
    size = [len(x) for x in members]

    def raised(old: int, suffixes: list[int]) -> None:
        """Move some suffixes into a new group right above their old one."""
        new, above = len(members), higher[old]
        members.append(suffixes)
        size.append(len(suffixes))
        size[old] -= len(suffixes)
        lower.append(old)
        higher.append(above)
        higher[old] = new
        if above >= 0:
            lower[above] = new
        for j in suffixes:
            group[j] = new

    current = len(members) - 1
    while current >= 0:
        own = members[current]
        if size[current] < len(own):
            own = [i for i in own if group[i] == current]
        if own:
            handled.append(own)
            for i in own:
                smaller[i] = i - 1
            step, grown = length[own[0]], {}
            for i in own:
                root = i - 1
                while root >= 0 and smaller[root] != root:
                    root = smaller[root]
                at = i
                while at > root:  # later look-ups take the short way
                    smaller[at], at = root, smaller[at]
                previous[i] = root
                if root >= 0:
                    length[root] += step
                    grown[root] = grown.get(root, 0) + 1
            if len(grown) == 1:
                (root,) = grown
                if size[old := group[root]] > 1:
                    raised(old, [root])
            elif grown:
                moved: dict[int, dict[int, list[int]]] = {}
                for j, times in grown.items():
                    moved.setdefault(group[j], {}).setdefault(times, []).append(j)
                for old, by_times in moved.items():
                    # More repeats stand higher, and each set goes right above what is left of its old group.
                    for times in sorted(by_times, reverse=True):
                        if len(by_times[times]) < size[old]:
                            raised(old, by_times[times])
        current = lower[current]
    order = [0] * n
    place = 0
    free = [0] * len(members)
    for own in reversed(handled):
        free[group[own[0]]] = place
        place += len(own)
    if n:
        order[0] = n - 1
    for rank in range(n):
        j = order[rank]
        i = j - 1
        while i >= 0 and i + length[i] == j:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            i = previous[i]
    return order


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """Length of the common prefix of each suffix and its predecessor in `order`; zero for the first."""
    n = len(text)
    rank, common = [0] * n, [0] * n
    for r, i in enumerate(order):
        rank[i] = r
    height = 0
    for i in range(n):
        if r := rank[i]:
            j = order[r - 1]
            while i + height < n and j + height < n and text[i + height] == text[j + height]:
                height += 1
            common[r] = height
            height -= height > 0
        else:
            height = 0
    return common
