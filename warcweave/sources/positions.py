"""Where each record lies in its archive file, and reading single records from there.

A record of a plain archive begins at ``position``. In a gzip archive that is where its member begins, and
``skip`` counts the unpacked bytes in front of the record there, mostly none. The ``length`` bytes from
``position`` on are all that is needed to read it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

from warcweave.sources.listing import open_input
from warcweave.sources.warc import Record, byte_source, is_packed, next_start, read_records

#: Records of one gzip member whose places are held back until the member's end is known.
MOST_HELD = 2000


@dataclass
class Located:
    """A record's place, and the record without its block."""

    position: int
    skip: int
    length: int
    record: Record


class Stretch:
    """An open file that seems to end at ``end``."""

    def __init__(self, file, end: int) -> None:
        self.file, self.end = file, end
        self.seek = file.seek

    def read(self, n: int) -> bytes:
        return self.file.read(max(0, min(n, self.end - self.file.tell())))


def locate(path: str, size: int, start: int, end: int) -> Iterator[Located]:
    """Every record of a file that begins from ``start`` to before ``end``; the lengths of neighbours leave no gaps."""
    with open_input(path) as file:
        packed = is_packed(file)
        first = next_start(file, packed, start) if start else 0
        if first is None or first >= end:
            return
        following = size
        held: list[Located] = []

        def stop(part: int, offset: int) -> bool:
            nonlocal following
            if (part if packed else part + offset) < end:
                return False
            following = part if packed else part + offset
            return True

        def release(upto: int) -> Iterator[Located]:
            for x in held:
                x.length = upto - x.position
                yield x
            held.clear()

        for part, offset, (version, headers, _, error) in read_records(byte_source(file, packed, first), stop):
            position, skip = (part, offset) if packed else (part + offset, 0)
            if held and held[-1].position != position:
                yield from release(position)
            elif len(held) >= MOST_HELD:
                yield from release(file.tell())
            held.append(Located(position, skip, 0, (version, headers, b"", error)))
        yield from release(following)


def read_located(path: str, places: Iterable[tuple[int, int, int]]) -> Iterator[Record]:
    """The records at the given ``(position, skip, length)``, in that order; nothing else of the file is read.

    Neighbours of one gzip member are unpacked together if they come in their order.
    """
    with open_input(path) as file:
        packed = is_packed(file)
        for position, group in groupby(places, key=lambda x: x[0]):
            wanted = list(group)
            records = read_records(byte_source(Stretch(file, max(p + n for p, _, n in wanted)), packed, position))
            at, record = -1, None
            for _, skip, _ in wanted:
                if skip < at:
                    raise ValueError(f"places within a gzip member are out of order: {path}")
                while at < skip:
                    _, at, record = next(records)
                yield record
