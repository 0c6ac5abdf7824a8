"""Find runs (maximal repetitions) in a word sequence using a suffix automaton and a link-cut tree.

Each automaton state represents a set of suffixes with the same end positions, and is coloured with the
latest of those positions. Appending a word recolours the suffix-link path from the new state to the root.
That path consists of a few single-colour segments, which are the preferred paths of a link-cut tree
(Sleator and Tarjan, 1983), so one access both reports and recolours them in amortised polylogarithmic time.

If the distance to the previous occurrence of a segment's suffix is at most the suffix length, the two
occurrences are adjacent or overlap, so a square (tandem repeat) with that distance as its period ends here.
The period is minimal, since a shorter one would imply a more recent occurrence. The suffix is the longest
with that previous end position, so the repetition cannot be extended to the left, and each later square
with the same start and period extends it to the right.
"""

from collections.abc import Hashable, Iterator, Sequence

_NONE, _ROOT = 0, 1


def find_maximal_runs(words: Sequence[Hashable]) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for every maximal repetition spanning at least two periods.

    Results are sorted by start, then by period.
    """
    run_ends = {}
    for end, previous_end, length in _last_occurrences(words):
        if (period := end - previous_end) <= length:
            run_ends[previous_end - length, period] = end
    return [
        (start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


def _last_occurrences(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Group each prefix's suffixes by their last occurrence, yielding (end, previous end, max length) per group."""
    max_length = [0, 0]
    suffix_link = [_NONE, _NONE]
    transitions = [{}, {}]
    tree = ColouredTree(2 * len(words) + 2)
    last = _ROOT
    for end, word in enumerate(words, 1):
        state, last = last, len(max_length)
        max_length.append(end)
        suffix_link.append(_ROOT)
        transitions.append({})
        while state and word not in transitions[state]:
            transitions[state][word] = last
            state = suffix_link[state]
        if state:
            suffix_link[last] = target = transitions[state][word]
            if max_length[target] > max_length[state] + 1:
                clone = len(max_length)
                max_length.append(max_length[state] + 1)
                suffix_link.append(suffix_link[target])
                transitions.append(transitions[target].copy())
                while state and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_link[state]
                suffix_link[last] = suffix_link[target] = clone
                tree.insert_above(target, clone)
        for state, previous_end in tree.attach(last, suffix_link[last], end):
            yield end, previous_end, max_length[state]


class ColouredTree:
    """A link-cut tree with one colour per preferred path. Nodes are numbered from 1.

    Each path is a splay tree keyed by depth. Its root stores the colour, and the root's ``up`` is the path-parent.
    """

    def __init__(self, size: int):
        self.left, self.right, self.up, self.colour = ([_NONE] * size for _ in range(4))

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the same colour as ``node``."""
        self._splay(node)
        left_child = self.left[node]
        self.left[new_node], self.up[left_child] = left_child, new_node
        self.left[node], self.up[new_node] = new_node, node

    def attach(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Add a leaf and recolour its path to the root. Return (deepest node, old colour) for each path segment."""
        right = self.right
        up = self.up
        colours = self.colour
        segments, child, up[leaf] = [], leaf, parent
        while node := up[child]:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node], child = child, node
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        left, right, up = self.left, self.right, self.up
        while (is_left := left[parent := up[node]] == node) or right[parent] == node:
            if (parent_is_left := left[up[parent]] == parent) or right[
                up[parent]
            ] == parent:
                self._rotate(parent if is_left == parent_is_left else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left, right, up = self.left, self.right, self.up
        parent = up[node]
        grandparent = up[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = up[inner_child] = parent
        up[parent], up[node] = node, grandparent
        self.colour[node] = self.colour[parent]
