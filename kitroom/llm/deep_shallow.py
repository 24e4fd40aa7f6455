"""Deep-shallow suffix sorting for a single bucket.

Multikey quicksort is fast when suffixes differ early but slow on long common prefixes, so it stops
at a shallow depth. Each remaining group of ties is sorted with a blind trie, which stores only the
depths at which suffixes diverge and needs a single full comparison per insertion.
"""

from collections.abc import Sequence
from dataclasses import dataclass

_KEY_BYTES = 8
_SHALLOW_DEPTH = 24


@dataclass(slots=True)
class _Fork:
    """An internal node of a blind trie. Each leaf is a list of the indices of equal suffixes."""

    depth: int
    branches: dict[bytes, "_Fork | list[int]"]


def sort_suffixes(suffixes: Sequence[bytes], bucket: Sequence[int]) -> list[int]:
    """Return the indices in ``bucket``, sorted lexicographically by suffix."""
    order, stack = [], [(bucket, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= _SHALLOW_DEPTH:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (less if key < pivot else equal if key == pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (difference.bit_length() + 7) // 8


def _blind_sort(suffixes: Sequence[bytes], group: Sequence[int]) -> list[int]:
    # The root is a sentinel at depth -1, before the first byte, so it has a single branch.
    root = _Fork(-1, {b"": [group[0]]})
    for index in group[1:]:
        _trie_insert(root, suffixes, index)
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Fork):
            stack += (
                node.branches[byte] for byte in sorted(node.branches, reverse=True)
            )
        else:
            order += node
    return order


def _trie_insert(root: _Fork, suffixes: Sequence[bytes], index: int) -> None:
    suffix, path, node = suffixes[index], [], root
    while isinstance(node, _Fork):
        path.append(node)
        node = node.branches.get(_byte_at(suffix, node.depth)) or next(
            iter(node.branches.values())
        )
    leaf_suffix = suffixes[node[0]]
    if suffix == leaf_suffix:
        node.append(index)
        return

    depth = common_prefix_length(suffix, leaf_suffix)
    fork = next(fork for fork in reversed(path) if fork.depth <= depth)
    if fork.depth < depth:
        parent = fork
        branch = _byte_at(suffix, fork.depth)
        fork = _Fork(depth, {_byte_at(leaf_suffix, depth): parent.branches[branch]})
        parent.branches[branch] = fork
    fork.branches[_byte_at(suffix, depth)] = [index]


def _byte_at(suffix: bytes, depth: int) -> bytes:
    """Return the byte at ``depth``, or empty bytes (which sort first) if out of bounds."""
    return suffix[depth : depth + 1]
