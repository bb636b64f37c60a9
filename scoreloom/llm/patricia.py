"""A compressed radix trie over byte strings that can spill whole subtrees to limit its memory usage."""

from collections.abc import Iterator

import numpy as np

# Python object overhead per entry, excluding the key's own bytes: up to two nodes and a value.
ENTRY_BYTES = 500


class _Node:
    """A trie node whose incoming edge is labelled ``label``. Only terminal nodes, where a key ends, have a ``value``."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value = None


class PatriciaTrie[Value]:
    """A mapping from byte strings to values. ``n_bytes`` is a conservative estimate of its memory usage."""

    def __init__(self):
        self._root = _Node(b"")
        self._spilled_from: bytes | None = None
        self.n_bytes = 0

    def covers(self, key: bytes) -> bool:
        """Return whether ``key`` sorts before all spilled subtrees, so any entry inserted for it is still present."""
        return self._spilled_from is None or key < self._spilled_from

    def setdefault(self, key: bytes, value: Value) -> Value:
        """Return the value for ``key``, inserting ``value`` if the key is new. Every byte of the key is compared."""
        node, pos = self._root, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = _Node(key[pos:])
            elif not key.startswith(child.label, pos):
                prefix_length = _common_prefix_length(
                    child.label, key[pos : pos + len(child.label)]
                )
                split_node = node.children[key[pos]] = _Node(
                    child.label[:prefix_length]
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]], child = child, split_node
            node, pos = child, pos + len(child.label)
        if node.value is None:
            node.value = value
            self.n_bytes += len(key) + ENTRY_BYTES
        return node.value

    def items(self) -> Iterator[tuple[bytes, Value]]:
        return _iter_entries(self._root, b"")

    def spill(self, max_bytes: int) -> Iterator[tuple[bytes, Value]]:
        """Evict the subtrees beyond the first ``max_bytes`` in key order and return an iterator over their entries.

        The smallest key is always retained, regardless of its size.
        """
        n_bytes = 0
        for key, _ in self.items():
            if n_bytes and n_bytes + len(key) + ENTRY_BYTES > max_bytes:
                self.n_bytes, self._spilled_from = n_bytes, key
                return (
                    entry
                    for subtree in self._detach_from(key)
                    for entry in _iter_entries(*subtree)
                )
            n_bytes += len(key) + ENTRY_BYTES
        return iter(())

    def _detach_from(self, key: bytes) -> list[tuple[_Node, bytes]]:
        """Detach the node for ``key`` and all subtrees to the right of its path, returning (subtree, prefix) pairs."""
        node, pos, detached = self._root, 0, []
        while pos < len(key):
            child = node.children[key[pos]]
            cutoff_byte = (
                key[pos] if pos + len(child.label) == len(key) else key[pos] + 1
            )
            detached += [
                (node.children.pop(byte), key[:pos])
                for byte in list(node.children)
                if byte >= cutoff_byte
            ]
            node, pos = child, pos + len(child.label)
        return detached


def _iter_entries(subtree: _Node, prefix: bytes) -> Iterator[tuple]:
    """Yield the subtree's (key, value) pairs in key order."""
    stack = [(subtree, prefix)]
    while stack:
        node, prefix = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack += [
            (node.children[byte], key) for byte in sorted(node.children, reverse=True)
        ]


def _common_prefix_length(label: bytes, segment: bytes) -> int:
    """Return the length of the common prefix. ``segment`` must be non-empty and no longer than ``label``."""
    mismatches = np.frombuffer(label, np.uint8, len(segment)) != np.frombuffer(
        segment, np.uint8
    )
    first_mismatch = int(mismatches.argmax())
    return first_mismatch if mismatches[first_mismatch] else len(segment)
