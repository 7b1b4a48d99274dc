"""Tandem repeat (square) detection using a suffix automaton and a link-cut tree of suffix links.

Each state is labelled with the last end position of its substrings. Appending a symbol assigns its
position to every state from the new one up to the root. States with the same label form a path, so
this is the link-cut tree *access* operation, which visits an amortised O(log n) previous labels.
"""

from collections.abc import Hashable, Iterator, Sequence


def find_tandem_repeats(symbols: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(end, period, length)`` for each square ``ww`` where ``w`` is not itself a repetition.

    ``end`` is exclusive, and the ``length`` symbols before it have the given period.
    Results are ordered by ``end``.
    """
    size = 2 * len(symbols) + 1
    # Suffix automaton. State 0 is the root, state n is the prefix of length n, and clones follow.
    transitions: list[dict | None] = [{}, *[None] * size]
    max_length = list(range(size))
    suffix_link = [-1] * size
    clone = len(symbols)
    # One splay tree per path, where 0 means no child. A tree's root stores its negated label in
    # ``parent``, and ``path_parent`` maps each label to the parent state of its path.
    left = [0] * size
    right = [0] * size
    parent = [0] * size
    path_parent = [0] * size

    for end, symbol in enumerate(symbols, 1):
        transitions[end], state = {}, end - 1
        while (
            state >= 0 and (target := transitions[state].setdefault(symbol, end)) == end
        ):
            state = suffix_link[state]
        if state < 0:
            suffix_link[end], parent[end] = 0, -end
            continue
        if max_length[target] != max_length[state] + 1:
            clone += 1
            transitions[clone], max_length[clone] = (
                transitions[target].copy(),
                max_length[state] + 1,
            )
            suffix_link[clone], suffix_link[target] = suffix_link[target], clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_link[state]
            # The clone inherits the original's end positions, so insert it just above on that path.
            if parent[target] > 0:
                _splay(target, left, right, parent)
            left[clone], right[clone], parent[clone] = (
                left[target],
                target,
                parent[target],
            )
            parent[left[target]] = parent[target] = clone
            left[target] = 0
            target = clone
        suffix_link[end] = state = target

        splay_root = end
        while state:
            if parent[state] > 0:
                _splay(state, left, right, parent)
            prev_end = -parent[state]
            if end - prev_end <= max_length[state]:
                yield end, end - prev_end, end - prev_end + max_length[state]
            parent[right[state]] = -prev_end
            right[state], parent[splay_root] = splay_root, state
            splay_root = state
            state, path_parent[prev_end] = path_parent[prev_end], state
        parent[splay_root] = -end


def _splay(node: int, left: list[int], right: list[int], parent: list[int]) -> None:
    """Rotate a node to the root of its tree."""
    while (parent_node := parent[node]) > 0:
        if (grandparent := parent[parent_node]) > 0:
            is_zig_zig = (left[grandparent] == parent_node) == (
                left[parent_node] == node
            )
            _rotate(parent_node if is_zig_zig else node, left, right, parent)
        _rotate(node, left, right, parent)


def _rotate(node: int, left: list[int], right: list[int], parent: list[int]) -> None:
    parent_node = parent[node]
    grandparent = parent[parent_node]
    same_side, opposite_side = (
        (left, right) if left[parent_node] == node else (right, left)
    )
    inner_child = opposite_side[node]
    same_side[parent_node], opposite_side[node] = inner_child, parent_node
    parent[inner_child], parent[parent_node], parent[node] = (
        parent_node,
        node,
        grandparent,
    )
    if grandparent > 0:
        (left if left[grandparent] == parent_node else right)[grandparent] = node
