"""Plain-Python versions of the corpus operators, for small inputs."""

import hashlib
import re
import string
from collections import Counter

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def contamination(docs, items, window=13):
    """docs and items: id -> text. Returns id -> (n_words, n_hit, n_items, digest, contaminated)."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    owners = {}
    for item, text in items.items():
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            owners.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    sizes = {len(k) for k in owners}
    out = {}
    for doc, text in docs.items():
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if names := owners.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out[doc] = len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w)
    return out


def repeated_passages(docs, window=13):
    """docs: id -> text. Returns id -> (n_words, n_removed, digest of the words that stay)."""
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs.items()}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - window + 1):
            first.setdefault(tuple(words[d][i:i + window]), d)
    out = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    front = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    rest_a, rest_b = a[front:], b[front:]
    return rest_a[1:] == rest_b[1:] or rest_a[1:] == rest_b or rest_a == rest_b[1:]


def without_repeated_lines(docs, least_words=6):
    """docs: id -> text. Returns id -> text without the lines that an earlier line equals or nearly equals."""
    first = {}
    for d in sorted(docs):
        for i, line in enumerate((docs[d] or "").split("\n")):
            first.setdefault(tuple(line.translate(LOWER).split()), (d, i))
    by_size, near = {}, set()
    for line in first:
        by_size.setdefault(len(line), []).append(line)
    for line in first:
        if len(line) >= least_words:
            others = (x for n in (-1, 0, 1) for x in by_size.get(len(line) + n, ()) if len(x) >= least_words)
            if any(first[x] < first[line] and _one_edit(x, line) for x in others):
                near.add(line)
    out = {}
    for d, text in docs.items():
        lines = (text or "").split("\n")
        keys = [tuple(x.translate(LOWER).split()) for x in lines]
        kept = [x for i, (x, k) in enumerate(zip(lines, keys)) if not k or (first[k] == (d, i) and k not in near)]
        out[d] = None if text is None else "\n".join(kept)
    return out


def near_classes(docs, size=5, similar=0.8):
    """docs: id -> text. Returns id -> smallest id of the class of texts linked by weighted Jaccard similarity."""
    grams = {}
    for d, text in docs.items():
        words = text.translate(LOWER).split()
        grams[d] = Counter(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    classes = {d: d for d in docs}
    for a in docs:
        for b in docs:
            if a < b and (grams[a] & grams[b]).total() >= similar * (grams[a] | grams[b]).total():
                old, new = sorted((classes[a], classes[b]), reverse=True)
                classes = {d: new if c == old else c for d, c in classes.items()}
    return classes
