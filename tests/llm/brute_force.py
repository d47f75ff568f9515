"""Plain versions of the corpus operators, for small inputs."""

import math
import re
from collections import Counter

import xxhash


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rule_counts(text):
    ws = words(text)
    windows = [tuple(ws[i : i + 3]) for i in range(len(ws) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(ws), sum(map(len, ws)), symbols, len(lines) - len(set(lines)), len(covered)


def fingerprint(text, k=3):
    ws = words(ascii_lower(text))
    if not ws:
        return 0
    shingles = [" ".join(ws[i : i + k]) for i in range(len(ws) - k + 1)] or [" ".join(ws)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fingerprints, radius=3):
    """Smallest id reachable from each of ``{id: fingerprint}``."""
    out, left = {}, dict(sorted(fingerprints.items()))
    while left:
        first = next(iter(left))
        front = [(first, left.pop(first))]
        while front:
            i, x = front.pop()
            out[i] = first
            near = [j for j, y in left.items() if (x ^ y).bit_count() <= radius]
            front += [(j, left.pop(j)) for j in near]
    return out


def phrase_places(text, phrases):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    found = [
        (i, label)
        for phrase, label in phrases
        for i in range(len(ws))
        if ws[i : i + len(p := phrase.split())] == p
    ]
    starts = [i for i, _ in found]
    return len(ws), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def shingle_similarity(a, b, k=5):
    a, b = (Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1)) for w in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def best_window_similarity(ws, item, k=5):
    """Over all whole windows, and cut ones that begin where the item would."""
    places = {}
    for at in range(len(item) - k + 1):
        places.setdefault(tuple(item[at : at + k]), []).append(at)
    starts = {max(0, i - at) for i in range(len(ws)) for at in places.get(tuple(ws[i : i + k]), [])}
    starts |= set(range(max(1, len(ws) - len(item) + 1)))
    return max(shingle_similarity(ws[a : a + len(item)], item) for a in starts)


def url_parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return ascii_lower(host), re.match(r"[^?#]*", rest[len(host) :])[0]


def url_rule(host, path, rules):
    fit = [
        (len(target), target, verdict)
        for verdict, target in rules
        for domain, _, start in [target.partition("/")]
        if ("." + host).endswith("." + domain) and path.startswith("/" + start)
    ]
    return max(fit)[1:] if fit else (None, None)


def single_word_scores(texts, learn):
    """``n_tokens, n_known, N, score`` of each text with add-one word counts."""
    tokens = [[*words(ascii_lower(t)), None] for t in texts]
    count = Counter(w for t, ok in zip(tokens, learn) if ok for w in t)
    total, distinct = count.total(), len(count)
    return [
        (len(t), sum(w in count for w in t), total, sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t))
        for t in tokens
    ]


def without_repeats(docs, n=100):
    """Remaining bytes of ``[(id, text)]`` and how many runs were removed."""
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - n + 1):
            if data[a : a + n] in seen:
                gone[a : a + n] = b"\1" * n
            seen.add(data[a : a + n])
        runs = sum(1 for a in range(len(data)) if gone[a] and not (a and gone[a - 1]))
        out[i] = (bytes(x for x, g in zip(data, gone) if not g), runs)
    return out
