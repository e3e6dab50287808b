"""Plain-Python versions of the text operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

BLANK = " \t\n\r\x0b\x0c"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def without_repeated_passages(rows, window=35):
    """[(doc_id, n_words, n_removed, kept text)], by comparing every window with all others."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc, _), w in zip(rows, words, strict=True):
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(i, i + window)}
        out.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def _line_key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))


def without_shared_lines(rows, min_chars=20, min_docs=3):
    """[(doc_id, n_lines, n_dropped, kept text)]; ids are taken as given."""
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[_line_key(line)].add(-2**63 if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        own = -2**63 if doc is None else doc
        kept = [x for x in lines if len(k := _line_key(x)) < min_chars or len(holders[k]) < min_docs or max(holders[k]) == own]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def contamination(rows, items, window=10):
    """[(doc_id, n_words, n_hit, [item ids])]; items are (item_id, text)."""
    wanted = defaultdict(set)
    for item, text in items:
        w = plain_words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            wanted[tuple(w[i:i + n])].add(item)
    lengths = {len(w) for w in wanted}
    out = []
    for doc, text in rows:
        w, hit, found = plain_words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i:i + n])) in wanted:
                    hit.update(range(i, i + n))
                    found |= wanted[key]
        out.append((doc, len(w), len(hit), sorted(str(x) for x in found if x is not None)))
    return out


def near_duplicates(rows, size=5, threshold=0.8):
    """[(doc_id, class_id, n_links)] by comparing all pairs; ids are distinct."""
    sets = []
    for _, text in rows:
        w = plain_words(text)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    holders = defaultdict(set)
    for k, s in enumerate(sets):
        for gram in s:
            holders[gram].add(k)
    near = [set() for _ in rows]
    for k, s in enumerate(sets):
        common = Counter(o for gram in s for o in holders[gram] if o > k)
        for o, n in common.items():
            if n >= threshold * (len(s) + len(sets[o]) - n) - 1e-9:
                near[k].add(o)
                near[o].add(k)
    label = {}
    for k in sorted(range(len(rows)), key=lambda k: rows[k][0]):
        todo = [] if k in label else [k]
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = rows[k][0]
                todo += near[x]
    return [(rows[k][0], label[k], len(near[k])) for k in range(len(rows))]


def collocations(rows, min_count, top, max_words=5):
    """[(group, rank, phrase, a, l, r, n, score)] from (group, text)."""
    counts, totals = defaultdict(Counter), Counter()
    for group, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[group or "und"] += len(w)
            counts[group or "und"].update(tuple(w[i:i + n]) for n in range(1, max_words + 1) for i in range(len(w) - n + 1))
    out = []
    for group, found in counts.items():
        often = {p: a for p, a in found.items() if a >= min_count and len(p) > 1}
        hidden = {p[i:i + n] for p, a in often.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if found[p[i:i + n]] <= a}
        scored = []
        for p, a in often.items():
            if p not in hidden:
                score, k = min((1000 * a * totals[group] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(group, rank, p.decode(), -a, left, right, totals[group], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


def collapsed(rows, repeats=4, least=6):
    """[(doc_id, n_words, [(start, length, period)], kept text)] by trying every period."""
    out = []
    for doc, text in rows:
        w, found = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
        for q in range(1, len(w) // repeats + 1):
            i = 0
            while i + q < len(w):
                j = i
                while j + q < len(w) and w[j] == w[j + q]:
                    j += 1
                if j > i and j + q - i >= max(least, repeats * q):
                    found.setdefault((i, j + q), q)
                i = j + 1
        runs = sorted((a, b - a, q) for (a, b), q in found.items())
        runs.sort(key=lambda r: (r[0], r[2]))
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        out.append((doc, len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out
