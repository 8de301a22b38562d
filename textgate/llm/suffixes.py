"""Suffix sorting by Lyndon-prefix groups, in linear time and without recursion or renaming."""

from __future__ import annotations


def suffix_order(symbols: bytes) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in lexicographic order, the empty suffix first.

    Suffixes are grouped by their first symbol. Groups are taken in descending order. Each member points to the nearest
    earlier suffix of a lower group (its previous smaller suffix), and the suffixes pointed to move into new groups
    directly above their old ones, those with more pointers higher. In the end a group holds the suffixes that begin
    with the same Lyndon word. Then one ascending pass gives every suffix its place within its group, along the pointers.
    """
    n = len(symbols) + 1
    order = [n - 1, *sorted(range(n - 1), key=symbols.__getitem__)]
    group, size = [0] * n, [0] * n
    first, last = 0, -1
    for at in range(1, n):
        symbol = symbols[order[at]]
        if symbol != last:
            first, last = at, symbol
        group[order[at]] = first
        size[first] += 1
    size[0] = 1
    place = [0] * n
    for at, i in enumerate(order):
        place[i] = at
    smaller, done = [-1] * n, [False] * n
    skip = list(range(-1, n - 1))  # shortcuts to the left over suffixes that are done

    end = n
    while end > 0:
        start = group[order[end - 1]]
        members = order[start:end]
        for i in members:
            done[i] = True
        pointed: dict[int, int] = {}
        for i in members:
            j = skip[i]
            while j >= 0 and done[j]:
                j = skip[j]
            smaller[i] = skip[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        for count in sorted(set(pointed.values()), reverse=True) if len(pointed) > 1 else pointed.values():
            moved = [j for j, c in pointed.items() if c == count]
            for j in moved:
                g = group[j]
                size[g] -= 1
                at, to = place[j], g + size[g]
                other = order[to]
                order[at], order[to], place[other], place[j] = other, j, at, to
            for j, new in [(j, group[j] + size[group[j]]) for j in moved]:
                group[j] = new
                size[new] += 1
        end = start

    slot, placed = list(range(n)), [False] * n
    result = [n - 1] * n
    placed[n - 1] = True
    for at in range(n):
        j = result[at] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[slot[g]] = j
            slot[g] += 1
            placed[j] = True
            j = smaller[j]
    return result
