"""Tokenizing each distinct word once: a bounded table from marked words to their packed token ids."""

from __future__ import annotations

from collections.abc import Callable


class ChunkTable:
    """Packed token ids of every distinct chunk met so far, joined back in the order of the text.

    ``split`` cuts a text where no token can cross; ``encode`` gives the packed
    ids of a list of chunks.  The table starts anew once its chunks and ids take
    ``limit`` bytes, so memory is bounded however many words a corpus has.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[bytes]],
                 limit: int = 170_000_000) -> None:
        self.split, self.encode, self.limit = split, encode, limit
        self.table: dict[str, bytes] = {}
        self.held = 0

    def pack(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as the bytes of little-endian integers."""
        if self.held > self.limit:
            self.table, self.held = {}, 0
        cut = [self.split(text) for text in texts]
        new = list(set().union(*cut).difference(self.table))
        for chunk, ids in zip(new, self.encode(new), strict=True):
            self.table[chunk] = ids
            self.held += len(chunk) + len(ids) + 150
        get = self.table.__getitem__
        return [b"".join(map(get, chunks)) for chunks in cut]
