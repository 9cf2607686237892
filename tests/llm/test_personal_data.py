"""Test PII detection and redaction. All addresses and numbers here are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwheel.llm import queries
from cartwheel.llm.personal_data import PII_TYPES, find_spans, personal_spans, redacted
from tests.llm.corpus import apply_to_texts, read_stored_rows
from tests.support import rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- ()a07é🍐",
    "a.b",
    "255.",
    "256.",
    "1.2",
    "41111111",
    "11111111",
    "​",
    "о",
]
FRAGMENTS += [" at ", " dot ", "[at]", " AT ", "(.)", "one ", "plus ", "＠"]

OBFUSCATED_CASES = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo dot ann at mail dot example dot org"),
    ("email", "jo(AT)example.com"),
    ("email", "jo AT example.com"),
    ("email", "jо@ехаmple.com"),
    ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("email", "ﬁona​@exam­ple.oﬀ"),
    ("ip", "one nine two dot zero dot two dot four two"),
    ("ip", "192[.]0[.]2[.]1"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 one-one-one-ONE"),
    ("card", "4O12 8888 8888 l881"),
    ("card", "𝟒111 1111 1111 1111"),
    ("phone", "plus one five five five five five five zero one zero zero"),
]


def find_reference_spans(text):
    def is_valid_match(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit << i % 2))) for i, digit in enumerate(digits)
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
            "card": 16 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 8 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind in PII_TYPES
        for match in re.finditer(PATTERNS[kind], text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_CASES)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    text = f"🍐 ﬁve​ or two [dot] then: {disguise}, and ﬂy"
    assert [(span.kind, text[span.start : span.end]) for span in find_spans(text)] == [
        (kind, disguise)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "meet at noon. One or two came",
        "the dot com era",
        "SALE AT SHOP.COM",
        "5 (at) 3.50",
    ],
)
def test_no_false_positives_in_ordinary_text(text):
    assert find_spans(text) == []


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(5000)]
    texts += [obfuscated_text for _, obfuscated_text in OBFUSCATED_CASES]
    assert apply_to_texts(spark, personal_spans, texts) == list(map(find_spans, texts))


def test_corpus_counts_and_digests_match_reference_patterns(spark, usual):
    def summarize_spans(text):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        return (
            *map(kinds.count, PII_TYPES),
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = sorted(
        (doc["doc_id"], *summarize_spans(doc["text"]))
        for doc in read_stored_rows(usual, "documents")
    )
    assert rows(queries.personal_data(spark, usual)) == expected


def test_redaction_handles_edge_cases_long_texts_and_overlapping_spans(spark):
    adversarial_text = (
        "a" * 300_000
        + " "
        + "7" * 300_000
        + ".1.1.1 "
        + "x at " * 50_000
        + "@ " * 50_000
    )
    texts = [
        None,
        "",
        "clean",
        "to 192.0.2.1@example.com!",
        adversarial_text + "; jo [at] example.com",
    ]
    assert apply_to_texts(spark, redacted, texts) == [
        None,
        "",
        "clean",
        "to [EMAIL]!",
        adversarial_text + "; [EMAIL]",
    ]
    assert apply_to_texts(spark, personal_spans, [None, ""]) == [[], []]
    assert apply_to_texts(spark, redacted, []) == []
