"""PII detection and redaction for e-mail addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, and again after a chain of transducers has normalised common
obfuscations: homoglyphs, invisible characters, spelled-out digits, and words for "@" and ".". Every
transducer records its edits, so a match in the normalised text maps back to its source offsets.

These are column functions: they need no shuffle, give duplicate rows the same result and touch no
other column. Running time is linear in the text length.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce
from pyspark.sql.pandas.types import from_arrow_type

from cartwheel.llm.text import limit_arrow_batch_size, text_or_empty

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Map Cyrillic letters, Greek letters, dashes and full stops to their ASCII look-alikes.
_HOMOGLYPHS = {
    **str.maketrans("аеорсухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅ", "aeopcyxijshdqwABEKMHOPCTYXIJS"),
    **str.maketrans("αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aikvopuABEZHIKMNOPTYX"),
    **str.maketrans("‐‒–−。", "----."),
}
_LETTERS_FOR_DIGITS = str.maketrans("OoIl", "0011")
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_DIGIT_NAME = rf"\b(?:{'|'.join(_DIGIT_NAMES)})\b"
_OBFUSCATED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| -at- | ?_at_ ?"
_OBFUSCATED_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| -dot- | ?_dot_ ?| dot "

# Prefilter that matches any text with PII, obfuscated or not. Latin-1 letters are not folded.
_CANDIDATE_PATTERN = rf"[0-9@]|[^\x00-\x7F\xC0-\xFF]| AT |(?i:{_DIGIT_NAME}|{_OBFUSCATED_AT}|{_OBFUSCATED_DOT})"

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A PII match, with zero-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def personal_spans(text: Column | str) -> Column:
    """Return the text's PII as an array of `Span` structs, ordered by `PII_TYPES`, then position.

    Plain spans are the leftmost non-overlapping matches of their type. An obfuscated span is added
    unless a plain span of the same type covers it. A null or empty text gives an empty array.
    """
    return _apply_to_candidates(text, find_spans, _SPANS_TYPE, otherwise=[])


def redacted(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as `[EMAIL]`; null stays null.

    Overlapping spans are merged into one placeholder, named after the type of the first.
    """
    return coalesce(
        _apply_to_candidates(text, _redact, pa.string(), otherwise=None), text
    )


def find_spans(text: str) -> list[Span]:
    """Find the plain and obfuscated PII spans in a single text."""
    spans = list(_detect(text))
    normalised, edit_history = text, []
    for transducer in _TRANSDUCERS:
        normalised, edits = transducer.apply(normalised)
        edit_history.append(edits)
    if normalised == text:
        return spans
    for kind, start, end, _ in _detect(normalised):
        if (
            kind == "email"
            and not normalised[start:end].rpartition(".")[2][0].isalpha()
        ):
            continue
        for edits in reversed(edit_history):
            start = _source_range(start, edits)[0]
            end = _source_range(end - 1, edits)[1]
        spans.append(Span(kind, start, end, disguised=True))
    deduplicated: list[Span] = []
    max_end = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.disguised)):
        if not span.disguised or span.end > max_end[span.kind]:
            deduplicated.append(span)
        max_end[span.kind] = max(max_end[span.kind], span.end)
    return sorted(
        deduplicated,
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _apply_to_candidates(
    text: Column | str,
    func: Callable[[str], object],
    return_type: pa.DataType,
    otherwise: object,
) -> Column:
    """Apply `func` to texts that pass a vectorised regex prefilter; the rest get `otherwise`."""
    limit_arrow_batch_size()

    @arrow_udf(from_arrow_type(return_type))
    def process_candidates(texts: pa.Array) -> pa.Array:
        results = [otherwise] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _CANDIDATE_PATTERN)):
            results[row] = func(texts[row].as_py())
        return pa.array(results, return_type)

    return process_candidates(text_or_empty(text))


def _redact(text: str) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(
        find_spans(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def _detect(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[Span]:
    """Find e-mails by expanding from each "@"; a left-to-right search is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class _Transducer(NamedTuple):
    pattern: re.Pattern
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[_Edit]]:
        """Return the rewritten text and its edits in order."""
        edits: list[_Edit] = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if not len(replacement) == len(match[0]) == 1:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


def _source_range(position: int, edits: list[_Edit]) -> tuple[int, int]:
    """Map `position` in a transducer's output back to the input range that produced it."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if n_preceding:
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _fold_to_ascii(character: str) -> str:
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    if unicodedata.category(character) in ("Cf", "Mn", "Me"):
        return ""
    folded = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return folded if folded.isascii() else character


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


# Treat a bare "at" as prose unless it is uppercase in lowercase text or an obfuscated dot follows.
_BARE_AT = rf" (?:at|@) (?=[a-z0-9.-]+(?:{_OBFUSCATED_DOT})[a-z])|(?-i:(?<=[a-z0-9]) (?:AT|@) (?=[a-z]))"

_TRANSDUCERS = (
    _Transducer(re.compile(r"[^\x00-\x7F\xC0-\xFF]"), _fold_to_ascii),
    _Transducer(
        _compile_ignore_case(
            rf"(?:(?<=[0-9])[ -])?{_DIGIT_NAME}(?:[ -](?=[0-9]|{_DIGIT_NAME}))?"
        ),
        lambda name: str(_DIGIT_NAMES.index(name.strip(" -").lower())),
    ),
    _Transducer(
        re.compile(
            r"(?<=[0-9])[OoIl]{1,3}(?![A-Za-z])|(?<![A-Za-z])[OoIl]{1,3}(?=[0-9])"
        ),
        lambda letters: letters.translate(_LETTERS_FOR_DIGITS),
    ),
    _Transducer(_compile_ignore_case(r"\bplus ?(?=[0-9])"), lambda _: "+"),
    _Transducer(_compile_ignore_case(f"{_OBFUSCATED_AT}|{_BARE_AT}"), lambda _: "@"),
    _Transducer(_compile_ignore_case(_OBFUSCATED_DOT), lambda _: "."),
)
