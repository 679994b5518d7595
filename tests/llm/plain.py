"""Plain versions of the corpus operators, one document or pair at a time."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from itertools import permutations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return (text or "").translate(_LOWER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    words = WORD.findall(lowered(text))
    if not words:
        return set()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def near_duplicates(docs):
    """doc_id -> (set size, component id), comparing every pair that shares a shingle."""
    sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, (_, found) in enumerate(sets):
        for s in found:
            holders[s].append(i)
    shared = Counter((a, b) for held in holders.values() for k, b in enumerate(held) for a in held[:k])
    for (a, b), both in shared.items():
        if 100 * both >= 75 * (len(sets[a][1]) + len(sets[b][1]) - both):
            root[find(a)] = find(b)
    smallest = {}
    for i, (doc_id, _) in enumerate(sets):
        smallest[find(i)] = min(doc_id, smallest.get(find(i), doc_id))
    return sorted((doc_id, len(found), smallest[find(i)]) for i, (doc_id, found) in enumerate(sets))


def exact_duplicates(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[lowered(text)].append(doc_id)
    return sorted(
        (doc_id, max(groups[lowered(text)]), len(groups[lowered(text)]), sha256(lowered(text)))
        for doc_id, text in docs
    )


def secrets(text):
    """Counts and joined spans of the plain kinds."""
    text = text or ""
    key = "(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
    spans = [
        (m.start(), 0, f"assign:{m.start()}:{m.end()}")
        for m in re.finditer(key + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[1]) >= 6
    ]
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = Counter(k for _, k, _ in spans)
    return kinds[0], kinds[1], kinds[2], ",".join(s for _, _, s in sorted(spans))


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def licenses(text):
    """n_words, n_base, first_word, last_word, base_labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    places = [
        (i, label)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in places]
    return (
        len(words),
        len(at),
        min(at, default=None),
        max(at, default=None),
        ",".join(sorted({label for _, label in places})),
    )


def archived(pages):
    """page_id -> payload bytes, digest, record type and the page referred to."""
    first = {}
    for page_id, html in pages:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    rows = []
    for page_id, html in pages:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first[html] != page_id
        rows.append(
            (page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
             first[html] if revisit else None)
        )
    return sorted(rows)


def filter_steps(docs, labels):
    """Rows of every order's steps, running each order over all documents (doc_id, text, lang)."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    smallest = {}
    for i, text, _ in docs:
        smallest[text or ""] = min(i, smallest.get(text or "", i))

    def failed(i, text):
        text = text or ""
        words = WORD.findall(text)
        found = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": smallest[text] < i,
        }
        return {name for name, fails in found.items() if fails}

    parts = defaultdict(list)
    for i, text, lang in docs:
        parts[lang or ""].append((i, failed(i, text)))
    rows = []
    for part, members in parts.items():
        steps, removals = [], Counter()
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, start=1):
                out = [i for i, fails in left if name in fails]
                left = [(i, fails) for i, fails in left if name not in fails]
                all_failing = [fails for _, fails in members if name in fails]
                removals[name] += len(out)
                steps.append((
                    name, part, "".join(order), step, len(left), len(out), len(all_failing) - len(out),
                    all_failing.count({name}), len(good.intersection(out)), len(toxic.intersection(out)),
                ))
        rows += [(*values, removals[name]) for name, *values in steps]
    return sorted(rows)


def personal_data(text):
    """Counts and joined spans of the plain kinds."""
    text = text or ""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    ]
    spans = [
        (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
        for k, (kind, pattern, holds) in enumerate(kinds)
        for m in re.finditer(pattern, text)
        if holds(m[0])
    ]
    found = Counter(k for _, k, _ in spans)
    return *(found[k] for k in range(4)), ",".join(s for _, _, s in sorted(spans))


def resampled(docs, target, percent, longest, buckets):
    """doc_id, features, weight, score and rank of every document."""
    runs = lambda text: [
        " ".join(words[i : i + n]).encode()
        for words in [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))]
        for n in range(1, longest + 1)
        for i in range(len(words) - n + 1)
    ]
    bucket = lambda run: zlib.crc32(run) % buckets
    corpus = Counter(bucket(r) for _, text in docs for r in runs(text))
    wanted = Counter(bucket(r) for text in target for r in runs(text))
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = []
    for i, text in docs:
        found = [gain(bucket(r)) for r in runs(text)]
        weight = math.floor(sum(found) / len(found)) if found else 0
        u = (int(sha256(f"2024:{i}")[:8], 16) + 0.5) / 2**32
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u)))))
    able = [r for r in rows if len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(dict(docs)[r[0]]))) >= 20]
    drawn = sorted(able, key=lambda r: (-r[3], r[0]))[: percent * len(able) // 100]
    ranks = {r[0]: n for n, r in enumerate(drawn, start=1)}
    return [(*r, ranks.get(r[0])) for r in sorted(rows)]
