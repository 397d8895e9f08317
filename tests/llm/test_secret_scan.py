"""All keys and passwords in this file are made up for the tests."""

import re
import string
from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pyspark
import pytest

from floodpulse.llm import queries, secret_scan
from floodpulse.llm.spelling import SpellingModel, count_letter_bigrams
from tests.llm.brute_force import find_known_secrets, sha256
from tests.llm.corpus import (
    documents_from_rows,
    documents_from_texts,
    make_edge_case_texts,
    make_prose,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import data_dir, rows_of

BASE62 = string.digits + string.ascii_letters
NON_SECRET_STRINGS = [
    "getDefaultConfigurationValueForUser",
    "AbstractSingletonProxyFactoryBean",
    "/usr/local/lib/python3/site-packages/numpy",
    "Donaudampfschifffahrtsgesellschaft",
    "my-article-about-html5-and-css3-in-2024",
    "abcABC123abcABC123abcABC123abcABC123",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijKl",
]


def make_fake_key(alphabet: str, length: int, seed: int) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def test_sample_findings_match_known_secrets(spark):
    texts = read_sample_texts("sf0.01")
    rows = rows_of(queries.summarize_secret_spans(spark, data_dir("sf0.01")))
    assert len(rows) == len(texts)
    for doc_id, *summary in rows:
        spans = find_known_secrets(texts[doc_id])
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert summary == [*counts, sha256(formatted_spans), formatted_spans]


def test_known_patterns_handle_boundaries_and_edge_case_texts(spark):
    texts = [
        "🌊 PassWord = 'abcdef'",
        "passwd:abcde",
        'API_KEY":  "a.b-c_d"',
        "apikey=\nabcdefg",
        "token=secret = abcdefgh",
        "token=ab token=abcdefg",
        "to\N{KELVIN SIGN}en=abcdefg",
        "AKIA" + "A" * 15,
        "xAKIA" + "A" * 16,
        "a" * 23,
        "g" + "a" * 24,
        "secret=" + "f" * 24,
        "AKIA" + "1" * 24,
        *make_edge_case_texts(),
        f"{make_prose(100_000)} token: abcdefg",
    ]
    result = secret_scan.scan_secrets(
        with_clashing_columns(documents_from_texts(spark, texts))
    )
    spans = [[tuple(span) for span in doc_spans] for _, doc_spans in rows_of(result)]
    assert spans == [find_known_secrets(text) for text in texts]
    assert spans[:2] == [[("assign", 2, 20)], []]


def test_detects_random_keys_and_ignores_non_secret_tokens(spark):
    alphabets = (
        BASE62,
        BASE62 + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    )
    keys = [make_fake_key(alphabets[n % 4], 24 + n % 50, n) for n in range(400)]
    texts = [f"see {token} here" for token in [*NON_SECRET_STRINGS, *keys]]
    spans = [
        doc_spans
        for _, doc_spans in rows_of(
            secret_scan.scan_secrets(documents_from_texts(spark, texts))
        )
    ]

    assert spans[: len(NON_SECRET_STRINGS)] == [[]] * len(NON_SECRET_STRINGS)
    exact_matches = [
        doc_spans == [("random", 4, 4 + len(key))]
        for doc_spans, key in zip(spans[len(NON_SECRET_STRINGS) :], keys)
    ]
    assert sum(exact_matches) >= 0.97 * len(keys)


def test_detects_key_after_long_non_secret_prefix():
    prefix = "our_service_live_production_access_"
    key = make_fake_key(BASE62, 30, 1)
    full_candidate, suffix_candidate = secret_scan.find_candidates(prefix + key)
    cutoffs = {
        (candidate.encoding, candidate.band): 20
        for candidate in (full_candidate, suffix_candidate)
    }
    thresholds = secret_scan.ScanThresholds(
        SpellingModel(), clearing=cutoffs, alarming=cutoffs
    )
    assert secret_scan.find_secrets(prefix + key, thresholds) == [
        ("random", 35, 65, 35)
    ]


def test_false_discovery_rate_on_real_identifiers_is_within_limit(spark):
    files = sorted(Path(pyspark.__file__).parent.rglob("*.py"))
    source_code = "\n".join(file.read_text(encoding="utf-8") for file in files)
    identifiers = sorted(
        set(re.findall(r"(?:def |class |\.)([A-Za-z_]\w{19,})[(:]", source_code))
    )
    keys = [make_fake_key(BASE62, 20 + n % 25, n) for n in range(300)]
    tokens = [*identifiers, *keys]
    result = secret_scan.scan_secrets(
        documents_from_texts(spark, [*tokens, make_prose(20_000)]), 0.01
    )
    flagged_tokens = {tokens[doc_id] for doc_id, spans in rows_of(result) if spans}
    assert len(identifiers) > 500
    assert len(flagged_tokens.intersection(identifiers)) <= 0.01 * len(flagged_tokens)
    assert len(flagged_tokens.intersection(keys)) >= 0.97 * len(keys)


def test_letter_bigram_counts_match_brute_force(spark):
    def encode_letter(character: str) -> int:
        return (
            string.ascii_letters.find(character) % 26 + 1 if character in letters else 0
        )

    letters = set(string.ascii_letters)
    texts = make_edge_case_texts()
    expected = Counter(
        pairwise(map(encode_letter, " ".join(["", *filter(None, texts), ""])))
    )
    actual = Counter(
        dict(np.ndenumerate(count_letter_bigrams(documents_from_texts(spark, texts))))
    )
    del expected[0, 0], actual[0, 0]
    assert actual == expected


def test_cutoffs_match_benjamini_hochberg_over_distinct_tokens(spark):
    def compute_cutoffs(score_fn) -> dict:
        scores_by_family = {}
        for token in tokens:
            for candidate in secret_scan.find_candidates(token):
                scores_by_family.setdefault(candidate[2:4], []).append(
                    score_fn(token, candidate)
                )
        return {
            family: score
            for family, scores in scores_by_family.items()
            for rank, score in enumerate(sorted(scores, reverse=True), 1)
            if 10 ** (-score / 10) <= 0.05 * rank / len(scores)
        }

    def compute_anomaly_score(token, candidate) -> int:
        is_non_random = candidate.evidence >= thresholds.clearing.get(
            candidate[2:4], np.inf
        )
        return (
            0
            if is_non_random
            else secret_scan.oddness(token, candidate.encoding, thresholds.spelling)
        )

    tokens = [
        make_fake_key(BASE62[: 62 - n % 25], 40 + 60 * (n % 2), n) for n in range(300)
    ]
    thresholds = secret_scan.fit_scan_thresholds(
        documents_from_texts(spark, tokens + tokens[:1] * 500), 0.05
    )
    assert (
        thresholds.clearing
        == compute_cutoffs(lambda token, candidate: candidate.evidence)
        != {}
    )
    assert thresholds.alarming == compute_cutoffs(compute_anomaly_score) != {}


@pytest.mark.parametrize("length", [20, 40, 200])
def test_random_tokens_rarely_fail_randomness_tests(length):
    keys = [make_fake_key(BASE62, length, seed) for seed in range(1000)]
    assert (
        sum(secret_scan.randomness_p_value(key, "base62") < 0.01 for key in keys) < 30
    )


def test_redaction_changes_only_secrets(spark):
    text_with_secrets = f'é token = "{"ab12" * 8}" and {make_fake_key(BASE62, 40, 2)}.'
    rows = [
        (1, text_with_secrets, "en", None),
        (1, text_with_secrets, "en", None),
        (None, None, None, "a"),
        (3, "", "", ""),
    ]
    documents = with_clashing_columns(documents_from_rows(spark, rows))
    redacted_df = secret_scan.redact_secrets(documents)

    expected_text = 'é token = "[REDACTED]" and [REDACTED].'
    assert redacted_df.dtypes == documents.dtypes
    assert rows_of(redacted_df, "text", "n_chars") == [
        (None, 0),
        ("", 0),
        *[(expected_text, len(expected_text))] * 2,
    ]
    assert rows_of(redacted_df.drop("text", "n_chars")) == rows_of(
        documents.drop("text", "n_chars")
    )


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan_secrets(documents_from_texts(spark, [])).isEmpty()
