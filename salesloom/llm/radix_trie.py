"""A compressed radix (Patricia) trie over byte strings that spills whole subtrees to files."""

import io
import pickle
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Generic, TypeVar

import pyarrow as pa
from pyarrow import fs

Value = TypeVar("Value")

# Estimated Python object overhead per insertion, excluding the key bytes.
_INSERT_OVERHEAD_BYTES = 600
_COMPARE_CHUNK_BYTES = 64
_FILE_BUFFER_BYTES = 2**16


@dataclass(slots=True)
class _Node(Generic[Value]):
    label: bytes
    value: Value | None = None
    children: dict[int, "_Node[Value]"] = field(default_factory=dict)


class RadixTrie(Generic[Value]):
    """Maps byte strings to values, combining the values of duplicate keys with `merge`.

    When memory use exceeds `max_bytes`, the largest subtree spills to a file in `spill_folder`,
    and later keys in that subtree are appended to it. `drain` rebuilds spilled subtrees one at a
    time. A trie with only one subtree never spills, so leading key bytes should be evenly
    distributed.
    """

    def __init__(
        self, merge: Callable[[Value, Value], Value], max_bytes: int, spill_folder: str
    ):
        self._merge = merge
        self._max_bytes = max_bytes
        self._spill_folder = spill_folder
        self._root: _Node[Value] = _Node(b"")
        self._held_bytes = 0
        self._subtree_bytes: Counter[bytes] = Counter()
        self._spilled: dict[bytes, _SpillFile] = {}

    def insert(self, key: bytes, value: Value) -> None:
        branch = key[:1]
        if branch in self._spilled:
            self._spilled[branch].append(key[1:], value)
            return
        node = self._terminal(key)
        added_bytes = _INSERT_OVERHEAD_BYTES + (len(key) if node.value is None else 0)
        node.value = value if node.value is None else self._merge(node.value, value)
        if branch:
            self._subtree_bytes[branch] += added_bytes
            self._held_bytes += added_bytes
            can_spill = len(self._root.children) + len(self._spilled) > 1
            if self._held_bytes > self._max_bytes and can_spill:
                self._spill_largest_subtree()

    def drain(self) -> Iterator[Value]:
        """Empty the trie, yielding the merged value of each distinct key."""
        yield from (value for _, value in _iter_entries(self._root))
        self._root = _Node(b"")
        while self._spilled:
            subtree = RadixTrie(self._merge, self._max_bytes, self._spill_folder)
            for key, value in self._spilled.popitem()[1].read_back():
                subtree.insert(key, value)
            yield from subtree.drain()

    def _terminal(self, key: bytes) -> _Node[Value]:
        """Return the terminal node for `key`, splitting an edge or adding a leaf if needed."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(child.label, key, depth)
                suffix_node = _Node(
                    child.label[prefix_length:], child.value, child.children
                )
                child.label, child.value = child.label[:prefix_length], None
                child.children = {suffix_node.label[0]: suffix_node}
            node, depth = child, depth + len(child.label)
        return node

    def _spill_largest_subtree(self) -> None:
        [(branch, _)] = self._subtree_bytes.most_common(1)
        self._held_bytes -= self._subtree_bytes.pop(branch)
        self._spilled[branch] = _SpillFile(self._spill_folder)
        for key, value in _iter_entries(self._root.children.pop(branch[0])):
            self._spilled[branch].append(key[1:], value)


class _SpillFile:
    """A temporary file of key-value entries, deleted once it has been fully read."""

    def __init__(self, folder: str):
        self._system, parent_dir = fs.FileSystem.from_uri(folder)
        self._system.create_dir(parent_dir)
        self._path = f"{parent_dir}/subtree-{uuid.uuid4().hex}"
        self._stream: pa.NativeFile = self._system.open_output_stream(
            self._path, buffer_size=_FILE_BUFFER_BYTES
        )
        self._count = 0

    def append(self, key: bytes, value: object) -> None:
        self._stream.write(pickle.dumps((key, value)))
        self._count += 1

    def read_back(self) -> Iterator[tuple[bytes, object]]:
        self._stream.close()
        source = self._system.open_input_file(self._path)
        with io.BufferedReader(source, _FILE_BUFFER_BYTES) as stream:
            for _ in range(self._count):
                yield pickle.load(stream)
        self._system.delete_file(self._path)


def _iter_entries(root: _Node[Value]) -> Iterator[tuple[bytes, Value]]:
    stack = [(b"", root)]
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((key, child) for child in node.children.values())


def _common_prefix_length(label: bytes, key: bytes, depth: int) -> int:
    """Return the length of the common prefix of `label` and `key[depth:]`.

    `label` must not itself be a prefix of `key[depth:]`.
    """
    length = 0
    for step in (_COMPARE_CHUNK_BYTES, 1):
        while key.startswith(label[length : length + step], depth + length):
            length += step
    return length
