"""Regex rules for high-confidence secrets and for candidates that the model must classify."""

import re
from typing import NamedTuple

# A finding spans the full match, and the last group captures the secret. Spans with the same start sort in this order.
BASE_RULES = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
CANDIDATE_KINDS = ("keyed", "token")
KINDS = (*BASE_RULES, *CANDIDATE_KINDS)

# Text that doesn't match this pattern cannot contain a finding or a candidate.
PREFILTER_PATTERN = r"[0-9:=]|AKIA|[a-f]{24}|[a-z][A-Z]|(?i:bearer)"

_KEYED_PATTERN = re.compile(
    r"""(?ai)(?:pass|pwd|secret|token|key|auth|credential)\w{0,12}["']? {0,8}(?:=>|:=|[:=]) {0,8}["']?"""
    r"""(?:(?:bearer|basic) )?+([^\s"'`,;<>()\[\]{}]{6,})"""
    r"""|bearer ([\w+/=.-]{12,})"""
    r"""|://[^\s:/@]{1,64}:([^\s/@\[\]]{4,})@"""
)
_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9+/_.-]{11,}={0,2}")
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")
_CASE_CHANGE = re.compile("[a-z][A-Z]")


class Span(NamedTuple):
    """A half-open text range, measured in code points."""

    kind: str
    start: int
    end: int


def in_order(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def base_spans(text: str) -> list[Span]:
    """Return the full spans of each rule's leftmost non-overlapping matches whose secret meets the minimum length."""
    return [Span(kind, *match.span()) for kind, match in _match_base_rules(text)]


def base_values(text: str) -> list[Span]:
    """Return the span of the secret within each ``base_spans`` match, excluding the key of an assignment."""
    return [
        Span(kind, *match.span(match.re.groups))
        for kind, match in _match_base_rules(text)
    ]


def _match_base_rules(text: str) -> list[tuple[str, re.Match]]:
    return [
        (kind, match)
        for kind, (pattern, min_length) in BASE_RULES.items()
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]


def find_candidate_spans(text: str) -> list[Span]:
    """Find values that follow a credential-like key (``keyed``) and long mixed-character strings (``token``)."""
    keyed_spans = [
        Span("keyed", *match.span(match.lastindex))
        for match in _KEYED_PATTERN.finditer(text)
    ]
    token_spans = [
        Span("token", match.start(), match.start() + len(match[0].rstrip(".")))
        for match in _TOKEN_PATTERN.finditer(text)
        if (
            _LETTER.search(match[0])
            if _DIGIT.search(match[0])
            else len(_CASE_CHANGE.findall(match[0])) > 2
        )
    ]
    return keyed_spans + token_spans


def drop_contained_spans(spans: list[Span], covering_spans: list[Span]) -> list[Span]:
    """Return the ``spans`` that are not contained in another of them or in any of ``covering_spans``."""
    tagged_spans = [
        *((span, False) for span in covering_spans),
        *((span, True) for span in spans),
    ]
    result, max_end = [], 0
    for span, is_candidate in sorted(
        tagged_spans, key=lambda entry: (entry[0].start, -entry[0].end)
    ):
        if is_candidate and span.end > max_end:
            result.append(span)
        max_end = max(max_end, span.end)
    return result
