"""Pure-Python reference implementations of the corpus operators, for small inputs."""

from __future__ import annotations

import hashlib
import math
import re
import string
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import xxhash

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokenize_words(text: str | None) -> list[str]:
    return _WORD.findall(text or "")


def compute_text_metrics(text: str | None) -> tuple:
    """Return word, word-character, symbol, duplicate-line and repeated-word counts, and a reject flag."""
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def build_shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = tokenize_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def near_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, min_jaccard_percent: int
) -> dict[int, int]:
    """Map each id to the minimum id in its connected component, comparing all pairs that share a shingle."""
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left, right), intersection_size in intersection_sizes.items():
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            100 * intersection_size >= min_jaccard_percent * union_size
            and groups[left] is not groups[right]
        ):
            groups[left] |= groups[right]
            groups.update(dict.fromkeys(groups[right], groups[left]))
    return {doc_id: min(group) for doc_id, group in groups.items()}


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_matches = re.finditer(
        _SECRET_ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII
    )
    spans = [("assign", *m.span()) for m in assignment_matches if len(m[2]) >= 6]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def find_top_k_matches(
    vectors: dict[int, list | None], query_ids, k: int, scale: int
) -> list[tuple]:
    """Return each query's top k matches by quantized dot product as (query id, rank, id, score)."""
    quantized = {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in sorted(quantized.keys() & set(query_ids)):
        candidates = sorted(
            (-sum(a * b for a, b in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(candidates[:k], 1)
        ]
    return rows


def conversation_digests(turns: list[tuple]) -> dict[int, tuple]:
    """Summarize (id, turn, role, text) rows by conversation.

    Map each id to its turn count, conversation hash, assistant text length and assistant text hash.
    """
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            turns_by_id[conv_id].append(
                (math.inf if turn is None else turn, role or "", text or "")
            )
    digests = {}
    for conv_id, conv_turns in turns_by_id.items():
        assistant_text = "".join(
            text for _, role, text in sorted(conv_turns) if role == "assistant"
        )
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(conv_turns))
        digests[conv_id] = (
            len(conv_turns),
            sha256(full_text),
            len(assistant_text),
            sha256(assistant_text),
        )
    return digests


def rank_documents(documents: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Score all documents with BM25 and return each query's top k as (query id, rank, doc id, score)."""

    def extract_terms(text: str | None) -> list[str]:
        pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
        return re.findall(pattern, (text or "").translate(_ASCII_LOWER))

    doc_stats = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if doc_id is not None
    ]
    doc_stats = [
        (doc_id, term_freqs, term_freqs.total())
        for doc_id, term_freqs in doc_stats
        if term_freqs
    ]
    num_docs = len(doc_stats)
    corpus_length = sum(doc_length for *_, doc_length in doc_stats)
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    query_terms = defaultdict(set)
    for query_id, text in queries:
        query_terms[query_id] |= set(extract_terms(text))

    def compute_bm25(terms: set[str], term_freqs: Counter, doc_length: int) -> int:
        length_norm = 10 + 90 * doc_length * num_docs // corpus_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in terms & term_freqs.keys()
        )

    return [
        (query_id, rank, doc_id, -neg_score)
        for query_id in sorted(query_terms.keys() - {None})
        for rank, (neg_score, doc_id) in enumerate(
            sorted(
                (-compute_bm25(query_terms[query_id], *stats), doc_id)
                for doc_id, *stats in doc_stats
            )[:k],
            1,
        )
        if neg_score
    ]


def without_common_lines(
    documents: list[tuple], min_chars: int, min_documents: int
) -> list[tuple]:
    """Deduplicate common lines and return (id, remaining text, line count, dropped line indices) rows."""

    def normalize_lines(text: str | None) -> list[str]:
        lines = (text or "").split("\n")
        return [line.strip(" \t\n\v\f\r").translate(_ASCII_LOWER) for line in lines]

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for key in normalize_lines(text):
            if len(key) >= min_chars and doc_id is not None:
                doc_ids_by_line[key].add(doc_id)
    drop_ids_by_line = {
        key: ids - {max(ids)}
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }

    results = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        dropped_indices = {
            n
            for n, key in enumerate(normalize_lines(text))
            if doc_id in drop_ids_by_line.get(key, ())
        }
        remaining_text = "\n".join(
            line for n, line in enumerate(lines) if n not in dropped_indices
        )
        results.append((doc_id, remaining_text, len(lines), sorted(dropped_indices)))
    return results


def phrase_counts(documents: list[tuple], max_words: int) -> dict[str, Counter]:
    """Count word n-grams per language, without crossing punctuation or line breaks."""
    counts = defaultdict(Counter)
    for lang, text in documents:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWER)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for ngram_size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    return counts


def collocations(
    documents: list[tuple], min_count: int, subsumption_percent: int, limit: int
) -> list[tuple]:
    """Return (language, rank, phrase, count, left count, right count, total words, score) rows."""
    rows = []
    for lang, counts in sorted(phrase_counts(documents, 5).items()):
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        frequent = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase, count in frequent.items()
            for start, end in combinations(range(len(phrase) + 1), 2)
            if end - start < len(phrase)
            and 100 * count >= subsumption_percent * counts[phrase[start:end]]
        }
        scored = []
        for phrase in frequent.keys() - subsumed:
            split_counts = [
                (counts[phrase[:i]], counts[phrase[i:]]) for i in range(1, len(phrase))
            ]
            scored_splits = [
                (
                    *pair,
                    total_words,
                    1000 * frequent[phrase] * total_words // math.prod(pair),
                )
                for pair in split_counts
            ]
            scored.append(
                (
                    " ".join(phrase),
                    frequent[phrase],
                    *min(scored_splits, key=lambda split: split[-1]),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return rows


def remove_repeated_passages(
    texts: list[str], whole_lines: bool, min_words: int = 25
) -> list[str]:
    """Deduplicate passages, and optionally whole lines, keeping the first occurrence in the corpus."""
    first_occurrences, results = {}, []
    for doc_index, text in enumerate(texts):
        tokens = re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text)
        words = [unicodedata.normalize("NFKD", word).lower() for word, _ in tokens]
        hashes = [xxhash.xxh3_128_digest(word.encode())[7::-1] for word in words]
        line_bounds = {
            0,
            len(words),
            *(n for n, (_, whitespace) in enumerate(tokens, 1) if "\n" in whitespace),
        }
        sentence_bounds = line_bounds | {
            n for n, (word, _) in enumerate(tokens, 1) if word[-1] in ".!?"
        }
        windows = filter(
            sentence_bounds.isdisjoint,
            (range(n, n + 12) for n in range(len(words) - 11)),
        )
        boundaries = sorted(
            sentence_bounds
            | {min(window, key=hashes.__getitem__) for window in windows}
        )

        spans = set(pairwise(sorted(line_bounds)) if whole_lines else ())
        for boundary in boundaries:
            if boundary + min_words <= len(words):
                spans.add(
                    (
                        boundary,
                        boundaries[bisect_left(boundaries, boundary + min_words)],
                    )
                )
            if boundary in sentence_bounds and boundary >= min_words:
                spans.add(
                    (
                        boundaries[bisect_right(boundaries, boundary - min_words) - 1],
                        boundary,
                    )
                )
        dropped_positions = set()
        for start, end in sorted(spans):
            first_doc_index, first_end = first_occurrences.setdefault(
                tuple(words[start:end]), (doc_index, end)
            )
            dropped_positions.update(
                range(max(start, first_end if first_doc_index == doc_index else 0), end)
            )
        remaining_tokens = (
            "".join(pair) for n, pair in enumerate(tokens) if n not in dropped_positions
        )
        results.append(
            re.match(r"[\x20\x09-\x0D]*", text)[0] + "".join(remaining_tokens)
        )
    return results
