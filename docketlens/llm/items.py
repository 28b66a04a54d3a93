"""Read query items in groups of bounded size, one pass over the documents per group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ITEMS = 20_000
CHARS = 8_000_000


def bounded_groups(items: Iterable[tuple[int, str | None]]) -> Iterator[list[tuple[int, str]]]:
    """Items in order, at most ITEMS and about CHARS characters at a time; null texts are empty."""
    group: list[tuple[int, str]] = []
    chars = 0
    for item, text in items:
        group.append((item, text or ""))
        chars += len(group[-1][1])
        if len(group) >= ITEMS or chars >= CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group
