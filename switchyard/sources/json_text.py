"""JSON texts read value by value, whatever their size.

One value is parsed at a time to see where it ends and whether it is valid;
callers get places in the text, so a value keeps its original spelling and
memory follows the largest value instead of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

_SPACE = re.compile(r"[ \t\n\r]*")
_STANDS_ALONE = '"[]{}'  # characters next to which values need no space between them


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _unique(members: list[tuple]) -> dict:
    found = dict(members)
    if len(found) < len(members):
        raise ValueError("repeated key")
    return found


@cache
def _value_at():
    """Parses the value at a place of a text; gives it and its end.  Made where it is used, as it can't be sent to tasks."""
    return json.JSONDecoder(parse_constant=_refuse, object_pairs_hook=_unique).raw_decode


def _skip(text: str, at: int) -> int:
    return _SPACE.match(text, at).end()


def _expect(text: str, at: int, characters: str) -> str:
    if text[at:at + 1] not in tuple(characters):
        raise ValueError(f"one of {characters} expected at {at}")
    return text[at]


def array_elements(text: str, start: int) -> Iterator[tuple[int, int]]:
    """Start and end of each element of the array that starts at ``start``.

    The last pair is the array's own end, twice.  Raises ``ValueError`` where
    the text is not JSON.
    """
    at = _skip(text, start + 1)
    if text[at:at + 1] != "]":
        while True:
            end = _value_at()(text, at)[1]
            yield at, end
            at = _skip(text, end)
            if _expect(text, at, ",]") == "]":
                break
            at = _skip(text, at + 1)
    yield at + 1, at + 1


def records(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each record of a text: one value or several back to
    back, with or without white space; an array gives its elements."""
    at = _skip(text, 0)
    while at < len(text):
        if text[at] == "[":
            for start, end in array_elements(text, at):
                if start < end:
                    yield start, end
        else:
            end = _value_at()(text, at)[1]
            yield at, end
        if end < len(text) and text[end - 1] not in _STANDS_ALONE and text[end] not in _STANDS_ALONE and _skip(text, end) == end:
            raise ValueError(f"two values run together at {end}")
        at = _skip(text, end)


def list_pieces(text: str, name: str, piece_chars: int) -> list[tuple[int, int]] | None:
    """Check a document and cut the array in its field ``name`` into pieces.

    Returns start and end of runs of whole elements, each up to about
    ``piece_chars`` long; None for a valid document without such an array.
    """
    at = _skip(text, 0)
    if text[at:at + 1] != "{":
        end, pieces = _value_at()(text, at)[1], None
    else:
        pieces, names = None, set()
        at = _skip(text, at + 1)
        while text[at:at + 1] != "}" or names:
            _expect(text, at, '"')
            key, end = _value_at()(text, at)
            if key in names:
                raise ValueError("repeated key")
            names.add(key)
            at = _skip(text, end)
            _expect(text, at, ":")
            at = _skip(text, at + 1)
            if key == name and text[at:at + 1] == "[":
                pieces, first, last = [], None, None
                for start, end in array_elements(text, at):
                    if first is not None and (start == end or end - first > piece_chars):
                        pieces.append((first, last))
                        first = None
                    first, last = start if first is None else first, end
            else:
                end = _value_at()(text, at)[1]
            at = _skip(text, end)
            if _expect(text, at, ",}") == "}":
                break
            at = _skip(text, at + 1)
        end = at + 1
    if _skip(text, end) < len(text):
        raise ValueError("more than one value")
    return pieces
