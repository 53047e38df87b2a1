"""Finding licence notices with a positional index of their rarest words, in built-in functions only."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import select_id_and_text
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate

INDEXED_WORDS, MIN_SCORE = 4, 0.7

# Anything but ASCII separators. Java matches a class that lists them one by one much faster than one with ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_SLACK_WORDS = 3


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    indexed_words: int = INDEXED_WORDS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words`` and its ``matches`` (``start``, ``label``, ``template``, ``score``).

    Words are runs of digits, letters and non-ASCII characters, in either case, and counted from 0. Each template
    is posted under up to ``indexed_words`` words, those of highest IDF in ``docs``, and is a candidate where two of its
    postings agree on its start. It matches if all its key phrases stand there and its ``score``, the IDF-weighted share
    of its words that are present, is at least ``min_score``. ``template`` is its place in ``templates``.

    One pass counts document frequencies; the second works within each row and shuffles nothing. So null and repeated
    ids pass through. Null and empty texts have no words and no matches, and no rows give none. A very long text is
    scanned whole, at the cost of its words and one sort of its votes.
    """
    if indexed_words < 2 or not all(_tokenize(template.text) for template in templates):
        raise ValueError(
            "Postings can only be intersected if two words may be indexed and no template is empty."
        )
    # Lowering letters beyond A-Z too is much faster than translating only those, and moves no word boundary.
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    files = select_id_and_text(docs).select("doc_id", words.alias("words"))
    idf = inverse_document_frequencies(
        files, sorted({word for t in templates for word in _tokenize(t.text)})
    )
    votes = files.withColumn(
        "votes", _candidate_starts(build_index(templates, idf, indexed_words))
    )
    # Equal votes stand together, so the first of two or more is known by its neighbours.
    seconded = F.expr(
        "filter(votes, (vote, at) -> vote = get(votes, at + 1) AND NOT vote <=> get(votes, at - 1))"
    )
    matches = _verify_candidates(seconded, templates, idf, min_score)
    return votes.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        matches.alias("matches"),
    )


def inverse_document_frequencies(
    files: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """The smoothed IDF of each licence word over all lists of ``words``. One row per licence word is collected."""
    # The empty string is no word; adding it to every row counts the rows in the same pass.
    present = F.array_append(F.array_intersect("words", _string_array(vocabulary)), "")
    counts = dict(
        files.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def build_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], indexed_words: int
) -> dict[str, list[tuple[int, int]]]:
    """The postings (template, place in it) of the words that are among the rarest of some template.

    Two words are enough to find a template that must stand word for word. One that is a single word is posted twice.
    """
    index: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(templates):
        by_rarity = sorted(
            enumerate(_tokenize(template.text)), key=lambda placed: -idf[placed[1]]
        )
        rarest = (
            by_rarity * 2
            if len(by_rarity) == 1
            else by_rarity[: indexed_words if template.key_phrases else 2]
        )
        for place, word in rarest:
            index.setdefault(word, []).append((number, place))
    return index


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower())


def _string_array(phrases: Sequence[str]) -> Column:
    return F.split(F.lit(",".join(phrases)), ",")


def _candidate_starts(index: Mapping[str, list[tuple[int, int]]]) -> Column:
    """For each posting of each indexed word in ``words``, the start of the template that it implies, sorted."""
    lists = {
        word: ", ".join(
            f"named_struct('template', {t}, 'place', {p})" for t, p in index[word]
        )
        for word in index
    }
    postings = F.expr(
        "map("
        + ", ".join(f"'{word}', array({entries})" for word, entries in lists.items())
        + ")"
    )
    found = F.array_compact(
        F.transform("words", lambda word, place: F.when(word.isin(*index), place))
    )

    def implied(place: Column) -> Column:
        return F.transform(
            postings[F.get("words", place)],
            lambda posting: F.struct(
                (place - posting.place).alias("start"),
                posting.template.alias("template"),
            ),
        )

    return F.sort_array(F.flatten(F.transform(found, implied)))


def _verify_candidates(
    candidates: Column,
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
    min_score: float,
) -> Column:
    catalogue = F.array(*(_template_struct(template, idf) for template in templates))

    def verify(candidate: Column) -> Column:
        entry = catalogue[candidate.template]
        first = F.greatest(candidate.start - entry.slack, F.lit(0))
        nearby = F.slice(
            "words",
            first + 1,
            candidate.start + F.size(entry.words) + entry.slack - first,
        )
        spaced = F.concat(F.lit(" "), F.array_join(nearby, " "), F.lit(" "))
        lost = F.zip_with(
            entry.words,
            entry.weights,
            lambda word, w: F.when(~F.array_contains(nearby, word), w),
        )
        coverage = F.aggregate(
            F.array_compact(lost), F.lit(1.0), lambda left, weight: left - weight
        )
        score = F.when(
            F.forall(entry.key_phrases, lambda phrase: spaced.contains(phrase)),
            coverage,
        )
        start = F.greatest(candidate.start, F.lit(0)).cast("bigint")
        fields = {
            "start": start,
            "label": entry.label,
            "template": candidate.template,
            "score": score,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.filter(
        F.transform(candidates, verify), lambda match: match.score >= min_score
    )


def _template_struct(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    words = _tokenize(template.text)
    total = sum(idf[word] for word in words)
    key_phrases = [
        f" {' '.join(_tokenize(phrase))} "
        for phrase in template.key_phrases or [template.text]
    ]
    return F.struct(
        F.lit(template.label).alias("label"),
        _string_array(words).alias("words"),
        _string_array([repr(idf[word] / total) for word in words])
        .cast("array<double>")
        .alias("weights"),
        _string_array(key_phrases).alias("key_phrases"),
        F.lit(_SLACK_WORDS if template.key_phrases else 0).alias("slack"),
    )
