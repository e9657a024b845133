"""Brute-force reference implementations of the operators, written for clarity over speed."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby, pairwise
from math import floor, hypot, log, log1p, log2, sqrt
from os.path import commonprefix

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def remove_repeated_lines(texts, min_chars, min_lines):
    """Scan texts in order, removing the longest previously seen line runs that meet both minimums."""
    seen_suffixes, result = defaultdict(list), []
    for text in texts:
        lines, removed = [] if text is None else text.split("\n"), set()
        for start, line in enumerate(lines):
            matches = (
                commonprefix([lines[start:], suffix]) for suffix in seen_suffixes[line]
            )
            run = max(matches, key=len, default=[])
            if (
                len(run) >= min_lines
                and sum(len(s.strip(" ")) for s in run) >= min_chars
            ):
                removed.update(range(start, start + len(run)))
            seen_suffixes[line].append(lines[start:])
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        result.append(None if text is None else "\n".join(remaining_lines))
    return result


def simhash(text, width=4):
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [
        words[i : i + width] for i in range(max(len(words) - width, 0) + 1) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for start in sorted(nodes):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots


def shingles_of(text, width=5):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def cosine_similarity(left_shingles, right_shingles, weight_fn):
    left, right = (
        {
            shingle: count * weight_fn(shingle)
            for shingle, count in Counter(shingles).items()
        }
        for shingles in (left_shingles, right_shingles)
    )
    dot_product = sum(value * right.get(shingle, 0) for shingle, value in left.items())
    return dot_product / hypot(*left.values()) / hypot(*right.values())


def closest_passages(texts, items):
    """Map each (text, item) index pair that shares a shingle to its highest passage similarity."""
    items = [shingles_of(item) for item in items]
    doc_freq = Counter(shingle for item in items for shingle in set(item))
    best_scores = {}
    for text_index, text in enumerate(map(shingles_of, texts)):
        for item_index, item in enumerate(items):
            if not set(item).isdisjoint(text):
                inverse_freq = {
                    shingle: len(items) / doc_freq[shingle] for shingle in item
                }
                padded = [*range(-len(item), 0), *text, *range(len(item))]
                passages = (
                    padded[i : i + len(item)] for i in range(len(item) + len(text))
                )
                best_scores[text_index, item_index] = max(
                    cosine_similarity(
                        item,
                        passage,
                        lambda shingle: log1p(inverse_freq.get(shingle, len(items))),
                    )
                    for passage in passages
                )
    return best_scores


def repeated_spans(texts, window):
    """Yield each text's repeated (start, length) spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for data in encoded:
        removed = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                removed[i : i + window] = b"\1" * window
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        )
        yield [(run[0], len(run)) for run in runs], bytes(
            b for b, r in zip(data, removed) if not r
        )


def text_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def jensen_shannon(counts, other_counts):
    def entropy(probs):
        return -sum(prob * log2(prob) for prob in probs if prob)

    p, q = (
        [count / sum(histogram) for count in histogram]
        for histogram in (counts, other_counts)
    )
    return sqrt(
        abs(entropy((a + b) / 2 for a, b in zip(p, q)) - (entropy(p) + entropy(q)) / 2)
    )


def judge_url(url, rules):
    """Return the host, path, most specific matching rule, its verdict, and the match count."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matches = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, 0, None, "allow"))[2:], len(matches)


def rank_documents(docs, query, k):
    """Score every (doc_id, text) row against the query and return the top-k (doc_id, score)."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text or "")
        )

    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    scores = []
    for doc_id, counts in term_counts:
        length_norm = 10 + 90 * counts.total() * n_docs // n_terms
        score = sum(
            floor(1000 * log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in set(tokenize(query))
        )
        scores += [(doc_id, score)] * (score > 0)
    return sorted(scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0]))[:k]


def find_violations(messages):
    """Yield the first violation for each (turn, role, text) message, or None if it is valid."""
    seen = set()
    for _, role, text in messages:
        if not WORD.search(text or ""):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if WORD.findall(text)[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest_repair(messages, costs):
    """Return the minimum-cost (cost, audit, lines), tracking a full edit script per valid prefix."""
    speakers = ("user", "assistant")

    def prune_scripts(scripts):
        best_by_prefix = {}
        for script in sorted(scripts):
            role_prefix = "".join(line[0] for line in script[2])
            if re.fullmatch("s?(ua)*u?", role_prefix):
                best_by_prefix.setdefault(role_prefix, script)
        return list(best_by_prefix.values())

    def expand_with_insertions(scripts):
        for _ in range(3):
            scripts = prune_scripts(
                [
                    (cost + costs.insert, audit + "I", [*lines, f"{role}:"])
                    for cost, audit, lines in scripts
                    for role in speakers
                ]
                + scripts
            )
        return scripts

    scripts = expand_with_insertions([(0, "", [])])
    for (_, role, text), violation in zip(messages, find_violations(messages)):
        edits, penalty = [(costs.delete, "D", [])], costs.truncated * (
            violation == "truncated"
        )
        if violation not in ("blank", "duplicate"):
            edits += [(penalty, "K", [f"{role}:{text}"])]
            edits += [
                (penalty + costs.rerole, "R", [f"{new_role}:{text}"])
                for new_role in speakers
            ]
        scripts = expand_with_insertions(
            [
                tuple(a + b for a, b in zip(script, edit))
                for script in scripts
                for edit in edits
            ]
        )
    return min(
        s
        for s in scripts
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in s[2]))
    )


def message_sort_key(turn, role, text):
    """Return a key that sorts by turn, role, text prefix and signed text hash, nulls first."""
    text_hash = int.from_bytes(
        xxhash.xxh64((text or "").encode(), 42).digest(), signed=True
    )
    return [
        (value is not None, value)
        for value in (turn, role, text and text[:32], text_hash)
    ]


def repair_report(messages, costs):
    """Return gap, violation and invalid transition counts, plus repair cost, audit and digest."""
    messages = sorted(messages, key=lambda row: message_sort_key(*row))
    turns = {row[0] for row in messages} - {None}
    violations = Counter(find_violations(messages))
    role_codes = [(role or " ")[0] for _, role, _ in messages]
    cost, audit, lines = cheapest_repair(messages, costs)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(violations[name] for name in ("blank", "duplicate", "truncated")),
        sum(
            first + second not in ("su", "ua", "au")
            for first, second in pairwise(role_codes)
        ),
        cost,
        audit,
        sha256("\n".join(lines).encode()).hexdigest(),
    )
