"""Linear-time suffix sorting by grouping suffixes on their longest Lyndon prefix."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence) -> list[int]:
    """Starts of the suffixes of `text` in ascending order; a prefix sorts first.

    First the suffixes are grouped.  Groups start as the suffixes sharing a first
    symbol and are settled in descending order.  While a group is settled, each
    member points to the nearest earlier suffix of a lower group; that suffix's
    Lyndon prefix continues with the member's, so it moves to a new group just above
    its old one (further up, the more members follow it).  Then the suffixes are
    emitted in ascending order: the chain of pointers before an emitted suffix names
    the next suffix of each group on it.  Every suffix is placed once; no names are
    recomputed.
    """
    n = len(text)
    symbols = sorted(set(text))
    first = {s: g for g, s in enumerate(symbols)}
    group = [first[s] for s in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    lower = list(range(-1, len(symbols) - 1))
    higher = list(range(1, len(symbols) + 1))
    smaller = [-1] * n
    jump = [-1] * n  # like `smaller`, shortened while more groups are settled
    settled = [False] * n
    order = []
    g = len(symbols) - 1
    while g >= 0:
        own = [i for i in members[g] if group[i] == g]
        order.append(own)
        for i in own:
            settled[i] = True
        followers: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and settled[p]:
                p = jump[p]
            smaller[i] = jump[i] = p
            q = i - 1
            while q > p:
                jump[q], q = p, jump[q]
            if p >= 0:
                followers[p] = followers.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, count in followers.items():
            moves.setdefault((-count, group[p]), []).append(p)
        for count, old in sorted(moves):  # most followers first: later ones go in below them
            new = len(members)
            members.append(moves[count, old])
            for p in members[new]:
                group[p] = new
            lower.append(old)
            higher.append(higher[old])
            lower[higher[old]] = new
            higher[old] = new
        g = lower[g]

    free = [0] * len(members)
    at = 0
    for own in reversed(order):
        if own:
            free[group[own[0]]] = at
            at += len(own)
    result = [0] * n
    placed = [False] * n
    for k in range(-1, n):
        j = (n if k < 0 else result[k]) - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            result[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return result
