"""Plain, slow versions of the corpus rules, over lists of rows."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

BENCH_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def contamination(text: str | None, items: list[tuple[object, str | None]], size: int = 13) -> tuple[int, int, list[str], bool]:
    """(words, words hit, items found, contaminated) of one document."""
    words = BENCH_WORD.findall(lower(text))
    hit, found = set(), set()
    places: dict[tuple[str, ...], list[int]] = {}
    for length in {min(size, len(BENCH_WORD.findall(lower(body)))) for _name, body in items} - {0}:
        for at in range(len(words) - length + 1):
            places.setdefault(tuple(words[at:at + length]), []).append(at)
    for name, body in items:
        item = BENCH_WORD.findall(lower(body))
        length = min(size, len(item))
        for begin in range(len(item) - length + 1 if item else 0):
            for at in places.get(tuple(item[begin:begin + length]), []):
                hit.update(range(at, at + length))
                found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def simhash(text: str | None, size: int = 3) -> int:
    words = SPACED_WORD.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(count: int, linked) -> list[int]:
    """Smallest row number reachable from each row over pairs for which ``linked(i, j)`` holds."""
    root = list(range(count))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(count):
        for j in range(i):
            if find(i) != find(j) and linked(i, j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return [find(i) for i in range(count)]


def cut_repeats(texts: list[str | None], width: int = 200) -> list[tuple[int, int, bytes]]:
    """(bytes removed, spans removed, bytes kept) of each text."""
    bodies = [(text or "").encode() for text in texts]
    seen = Counter(body[i:i + width] for body in bodies for i in range(len(body) - width + 1))
    result = []
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - width + 1):
            if seen[body[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        spans = len(re.findall(b"\1+", bytes(gone)))
        result.append((sum(gone), spans, bytes(b for b, g in zip(body, gone, strict=True) if not g)))
    return result
