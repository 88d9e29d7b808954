"""Exact piece segmentation of a text in independent chunks.

A segmentation is what byte-pair merging gives exactly if every two
neighbouring pieces are what merging makes of their joined text. So the search
for it is a best-path problem over pieces: a step from one piece to the next
weighs 0 if merging allows the two, and minus infinity if not. The state at a
chunk boundary is the piece that ends at or just behind it. A chunk's transfer
matrix says which states behind it each state before it can reach; only its
zeros are kept.

No piece continues a word over a space, so a path may start anew at each word.
Only the words at a chunk's two ends need the search, and the library that
belongs to the model encodes what lies between.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import sentencepiece

SPACE = "▁"
#: A state: how far behind the boundary the piece ends, and the piece.
State = tuple[int, str]
#: For each state before a chunk, the states behind it that it leads to.
Transfer = dict[State, set[State]]
#: The state before a text.
START: State = (0, "")


def combine(first: Transfer, second: Transfer) -> Transfer:
    """Transfer over two neighbouring chunks; the grouping does not matter."""
    return {a: set().union(*(second.get(b, set()) for b in found)) for a, found in first.items()}


def boundary_states(transfers: list[Transfer]) -> list[State]:
    """The state at every boundary on the one path through all chunks."""
    forward = [{START: {START}}]
    for transfer in transfers:
        forward.append(combine(forward[-1], transfer))
    (state,) = forward[-1][START]
    states = [state]
    for transfer, before in zip(reversed(transfers), reversed(forward[:-1])):
        (state,) = [s for s in before[START] if state in transfer.get(s, set())]
        states.append(state)
    return states[::-1]


class Pieces:
    """The pieces of a SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        normal = [
            i
            for i in range(self.model.get_piece_size())
            if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))
        ]
        self.ids = {self.model.id_to_piece(i): i for i in normal}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.fits = lru_cache(1 << 16)(self._fits)

    def merged(self, text: str) -> list[str]:
        """Merge a short text: the best pair first, of equals the leftmost."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: str, piece: str) -> bool:
        return self.merged(before + piece) == ([before, piece] if before else [piece])

    def paths(self, text: str, begin: int, before: str, end: int) -> dict[int, list[str]]:
        """Pieces from ``begin`` up to the first place at or behind ``end``.

        ``before`` is the piece that ends at ``begin``. Each place has one
        segmentation at most, given by its last piece.
        """
        last = {begin: before}
        for place in range(begin, end):
            if place in last:
                for stop in range(place + 1, min(place + self.longest, len(text)) + 1):
                    piece = text[place:stop]
                    if (piece in self.ids or stop == place + 1) and self.fits(last[place], piece):
                        last[stop] = piece
        found = {}
        for stop in (p for p in last if p >= end):
            pieces, place = [], stop
            while place > begin:
                pieces.append(last[place])
                place -= len(last[place])
            found[stop] = pieces[::-1]
        return found

    def _ids(self, pieces: list[str]) -> list[int]:
        known = [[self.ids[p]] if p in self.ids else [self.model.piece_to_id(f"<0x{b:02X}>") for b in p.encode()] for p in pieces]
        return [i for part in known for i in part]

    def _words(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """First and last word start in a chunk; None if no word starts there."""
        starts = (
            next((i for i in places if text[i] == SPACE and (i == 0 or text[i - 1] != SPACE)), None)
            for places in (range(begin, end), range(end - 1, begin - 1, -1))
        )
        first, last = starts
        return None if first is None else (first, last)

    def _entries(self, text: str, begin: int) -> list[State]:
        """States that may lie at the boundary before a chunk."""
        if begin == 0:
            return [START]
        found = []
        for stop in range(begin, min(begin + self.longest, len(text) + 1)):
            for start in range(max(0, stop - self.longest), begin):
                piece = text[start:stop]
                if piece in self.ids or stop == start + 1:
                    found.append((stop - begin, piece))
        return found

    def transfer(self, text: str, begin: int, end: int) -> Transfer:
        """Transfer of the chunk from ``begin`` to ``end``.

        ``text`` has spaces as the model writes them, and shows at least the
        longest piece's length on both sides of the chunk, or the text's end.
        """
        words = self._words(text, begin, end)

        def ways(offset: int, before: str, stop: int) -> dict[int, list[str]]:
            start = begin + offset
            return self.paths(text, start, before, stop) if start < stop else {start: [before]}

        if words is None:
            return {
                s: {(stop - end, path[-1]) for stop, path in ways(*s, end).items()} for s in self._entries(text, begin)
            }
        first, last = words
        behind = {(stop - end, path[-1]) for stop, path in self.paths(text, last, "", end).items()}
        return {s: behind for s in self._entries(text, begin) if first in ways(*s, first)}

    def trace(self, text: str, begin: int, end: int, before: State, behind: State) -> list[int]:
        """Ids of the pieces that start in the chunk, given its boundary states."""
        start, stop = begin + before[0], end + behind[0]
        words = self._words(text, begin, end)
        if words is None:
            return self._ids(self.paths(text, start, before[1], end)[stop]) if start < end else []
        first, last = words
        head = self.paths(text, start, before[1], first)[first] if start < first else []
        middle = self.model.encode(text[first + 1 : last]) if first < last else []
        return self._ids(head) + middle + self._ids(self.paths(text, last, "", end)[stop])


def encode_in_chunks(pieces: Pieces, text: str, size: int) -> list[int]:
    """Encode one text chunk by chunk, as the distributed operator does."""
    written = SPACE + text.replace(" ", SPACE)
    bounds = [(b, min(b + size, len(written))) for b in range(0, len(written), size)]
    states = boundary_states([pieces.transfer(written, *b) for b in bounds])
    ids = [pieces.trace(written, *b, *s) for b, s in zip(bounds, zip(states, states[1:]))]
    return reduce(list.__add__, ids, [])
