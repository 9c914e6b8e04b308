"""Plain single-process versions of the corpus operators, written from their definitions."""

from __future__ import annotations

import re
from collections import defaultdict

import xxhash


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind, end) of secrets in fixed formats."""
    words = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w)
                     for w in ("password", "passwd", "secret", "token", "api_?key"))
    out = []
    for m in re.finditer(rf"""({words})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 12:
            out.append((m.start(), 0, m.end()))
    for place, pattern, least in ((1, "AKIA[A-Z0-9]+", 18), (2, "[0-9a-f]+", 16)):
        out += [(m.start(), place, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return sorted(out)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(place of the kind, start, end) of personal data in fixed formats."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return out


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def leaks(text: str | None, items: list[tuple[object, str | None]]) -> tuple[int, int, list[str]]:
    """Words, hit words and ids of the items with an occurring window of ten words."""
    own, hit, found = words(text), set(), set()
    places = defaultdict(list)
    for i, w in enumerate(own):
        places[w].append(i)
    for key, item in items:
        all_words = words(item)
        for k in range(max(1, len(all_words) - 9) if all_words else 0):
            window = all_words[k:k + 10]
            for i in places.get(window[0], ()):
                if own[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(None if key is None else str(key))
    return len(own), len(hit), sorted(found - {None})


def simhash(text: str | None) -> int:
    own = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    shingles = [" ".join(own[i:i + 4]) for i in range(max(1, len(own) - 3))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: list[int], keys: list[int], most: int = 4) -> list[int]:
    """For each value the smallest key reachable over values that differ in at most ``most`` bits."""
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= most:
                parent[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, key in enumerate(keys):
        least[root(i)] = min(least.get(root(i), key), key)
    return [least[root(i)] for i in range(len(values))]


def url_parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return lower(host), re.match(r"[^?#]*", rest[len(host):])[0]
