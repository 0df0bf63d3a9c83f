"""Naive pure-Python reference implementations of the operators, used as test oracles."""

import re
from collections import Counter

import xxhash


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def runs(words, n):
    """Return all word n-grams. Input shorter than `n` yields one n-gram, and empty input none."""
    n = min(n, len(words))
    return [
        tuple(words[start : start + n]) for start in range(len(words) - n + 1) if words
    ]


def fingerprint(text, shingle_words=3):
    shingles = runs(split_on_whitespace(ascii_lower(text)), shingle_words)
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(rows, max_distance=2):
    """Yield each row's id, its fingerprint and the lowest id in its connected component."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for doc_id, simhash in fingerprints:
        component, previous_size = {simhash}, 0
        while previous_size < len(component):
            previous_size = len(component)
            component |= {
                b
                for a in component
                for _, b in fingerprints
                if (a ^ b).bit_count() <= max_distance
            }
        member_ids = [
            other_id
            for other_id, other_hash in fingerprints
            if other_hash in component and other_id is not None
        ]
        yield doc_id, simhash, min(member_ids, default=None)


def compute_base_counts(text):
    """Return the five counts used by the quality rules and whether the base rules fail."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = runs(words, 8)
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_overlaps(rows, items):
    """Yield (id, word count, matched word count, sorted item ids, contaminated) for each row."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        for ngram in runs(split_normalized_words(text), 13):
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - n + 1):
                if (ngram := tuple(words[start : start + n])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        yield doc_id, len(words), len(hit_positions), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


def find_identifier_spans(text):
    """Return (kind, start, end) for each PII identifier, ordered by start and then by kind."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
