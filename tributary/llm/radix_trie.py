"""A compressed radix trie of byte strings that can give up whole subtrees when it grows too large."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

#: About what a node takes beside its bytes.
NODE_BYTES = 400


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    low, high = 0, min(len(a), len(b))
    while low < high:  # the first low bytes are equal, and no more than high are
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    __slots__ = ("edge", "children", "value", "gone")

    def __init__(self, edge: bytes, value: Any = None) -> None:
        self.edge, self.value = edge, value
        self.children: dict[int, Node] = {}
        self.gone = False


class RadixTrie:
    """Values by byte string; a string that is there already has its values merged.

    ``held`` is about the memory in use, ``strings`` the number of distinct keys.  ``value_bytes`` says what a value takes.
    """

    def __init__(self, merge: Callable[[Any, Any], Any], value_bytes: Callable[[Any], int]) -> None:
        self.merge, self.value_bytes = merge, value_bytes
        self.root, self.held, self.strings = Node(b""), 0, 0

    def insert(self, key: bytes, value: Any) -> bool:
        """Add a value; false, with nothing added, if the key belongs to a subtree that was given up."""
        node, at = self.root, 0
        while not node.gone:
            if at == len(key):
                self.strings += node.value is None
                node.value = value if node.value is None else self.merge(node.value, value)
                self.held += self.value_bytes(value)
                return True
            child = node.children.get(key[at])
            if child is None:
                node.children[key[at]] = Node(key[at:], value)
                self.strings += 1
                self.held += len(key) - at + NODE_BYTES + self.value_bytes(value)
                return True
            if not key.startswith(child.edge, at):
                same = shared_length(child.edge, key[at:at + len(child.edge)])
                upper = Node(child.edge[:same])
                child.edge = child.edge[same:]
                upper.children[child.edge[0]] = child
                node.children[key[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child.edge)
        return False

    def _sizes(self) -> dict[int, int]:
        """Memory of every subtree, by the id of its node."""
        order, sizes = [self.root], {}
        for node in order:
            order.extend(node.children.values())
        for node in reversed(order):
            own = len(node.edge) + NODE_BYTES + (0 if node.value is None else self.value_bytes(node.value))
            sizes[id(node)] = own + sum(sizes[id(c)] for c in node.children.values())
        return sizes

    def give_up_half(self, forget: bool) -> list[tuple[bytes, Any]]:
        """The strings and values of the largest subtrees that make up about half of the memory.

        Some other string is left, if there was one.  With ``forget`` the
        strings can be added anew; else they are refused from then on, so that
        all copies of a string are either here or elsewhere.
        """
        sizes = self._sizes()
        parent, prefix = self.root, b""
        subtrees = sorted(parent.children.values(), key=lambda c: -sizes[id(c)])
        while subtrees and subtrees[0].children and 2 * sizes[id(subtrees[0])] >= self.held:
            parent = subtrees[0]
            prefix += parent.edge
            subtrees = sorted(parent.children.values(), key=lambda c: -sizes[id(c)])
        out, aim = [], self.held / 2
        if forget and parent.value is not None:  # it may be what takes the memory
            out.append((prefix, parent.value))
            self.held -= self.value_bytes(parent.value)
            parent.value = None
        for node in subtrees[:max(1, len(subtrees) - 1)]:
            out += self._under(node, prefix + node.edge)
            self.held -= sizes[id(node)]
            if forget:
                del parent.children[node.edge[0]]
            else:
                node.children, node.value, node.gone = {}, None, True
                self.held += len(node.edge) + NODE_BYTES
            if self.held <= aim:
                break
        self.strings -= len(out)
        return out

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return self._under(self.root, b"")

    @staticmethod
    def _under(node: Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
        waiting = [(node, prefix)]
        while waiting:
            node, prefix = waiting.pop()
            if node.value is not None:
                yield prefix, node.value
            waiting.extend((child, prefix + child.edge) for child in node.children.values())
