"""Words of texts as bytes."""

from __future__ import annotations

from collections.abc import Iterator

# Word lists are made from this many bytes at once, which bounds the memory of very long texts.
BYTES_AT_ONCE = 1 << 20


def word_lists(data: bytes) -> Iterator[list[bytes]]:
    """The words between ASCII white space, some at a time; no word is cut."""
    start = 0
    while len(data) - start > BYTES_AT_ONCE:
        end = data.find(b" ", start + BYTES_AT_ONCE)
        if end < 0:
            break
        yield data[start:end].split()
        start = end
    yield data[start:].split()


class WordIndex(dict):
    """Words numbered in the order in which they are first asked for; ``new`` lists those since it was cleared."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number
