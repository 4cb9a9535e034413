"""Brute-force reference implementations of the operators, written directly from their definitions."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def remove_repeated_spans(rows, window):
    """Return each document's word count, removed word count and remaining text."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_into_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            len(words),
            len(removed),
            " ".join(w for pos, w in enumerate(words) if pos not in removed),
        )
    return result


def compute_quality_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    counts = Counter(word_ngrams(words, 5))
    repeated = {
        start + n
        for start, ngram in enumerate(word_ngrams(words, 5))
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def build_shingle_set(text):
    words = split_into_words((text or "").encode().lower().decode())
    return frozenset(word_ngrams(words, min(len(words), 5)) if words else ())


def find_connected_components(rows, min_percent):
    """Return each document's shingle count and its component's smallest id. An edge requires a shared shingle."""
    shingle_sets = {doc_id: build_shingle_set(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[left] & shingle_sets[right]) >= min_percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            parent[max_root] = min_root
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def leaks(rows, items, min_similarity=0.8):
    """Return the similarity and bounds of the first best span per document and item. Expects plain lowercase words."""
    shingle_sets = {
        item_id: set(word_ngrams(text.split(), 5)) for item_id, text in items
    }
    item_frequencies = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    best_matches = {}
    weights = {
        shingle: math.log1p(len(shingle_sets) / count)
        for shingle, count in item_frequencies.items()
    }
    for doc_id, text in rows:
        ngrams = word_ngrams(text.split(), 5)
        for item_id, item_text in items:
            n_words, total_weight = len(item_text.split()), sum(
                map(weights.get, shingle_sets[item_id])
            )
            hits = [
                pos
                for pos, ngram in enumerate(ngrams)
                if ngram in shingle_sets[item_id]
            ]
            for start in hits:
                window_hits = [
                    pos
                    for pos in hits
                    if start <= pos <= start + n_words + 2 * (n_words // 4) - 5
                ]
                similarity = round(
                    sum(map(weights.get, {ngrams[pos] for pos in window_hits}))
                    / total_weight,
                    9,
                )
                if (
                    similarity >= min_similarity
                    and similarity > best_matches.get((doc_id, item_id), (0,))[0]
                ):
                    best_matches[doc_id, item_id] = (
                        similarity,
                        start,
                        window_hits[-1] + 5,
                    )
    return best_matches


def find_entity_spans(text):
    """Return ``(kind, start, end)`` for emails, IPs, cards and phone numbers, sorted by start, then in that order."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_valid_card(match):
        checksum = sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(extract_digits(match)))
        )
        return 12 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0

    detectors = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
