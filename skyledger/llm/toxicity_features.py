"""Dense text features for the toxicity model."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.blocks import WordBuffer, lengths_to_offsets, reduce_segments

# Common insults in English, German, French and Spanish. Most of the lexicon is learned from labels instead.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fool idiot idiots imbecile jerk loser losers moron morons pathetic scum
    stupid trash ugly worthless abschaum arschloch depp dummkopf trottel versager abruti connard crétin imbécile ordure
    salaud cabrón estúpido gilipollas idiota imbécil pendejo
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = "you your you're yours yourself u du dich dir dein ihr euch tu toi vous votre tú usted ustedes".split()
# Characters substituted for letters in obfuscated spellings.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (3, 4, 5, 6, 7)
STRENGTH_TIERS = (0.45, 0.6, 0.75, 0.9)

_PUNCTUATION = " !\"#$%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
_PROXIMITY_WINDOW = 4


class Lexicon(NamedTuple):
    """Learned terms and how strongly each indicates toxicity, from 0 to 1."""

    terms: list[str]
    strengths: np.ndarray


class NormalizedWords(NamedTuple):
    """Each word's punctuation-trimmed form (``written``), normalized form (``plain``) and obfuscation flag."""

    written: pa.Array
    plain: pa.Array
    disguised: pa.Array


def normalize_words(vocabulary: pa.Array) -> NormalizedWords:
    """Lowercase words and undo leetspeak and separator obfuscation: ``1d.i0t!`` becomes ``idiot``."""
    trimmed = pc.utf8_trim(vocabulary.cast(pa.string()), _PUNCTUATION)
    lowered = pc.utf8_lower(trimmed)
    is_obfuscated = pc.match_substring_regex(
        lowered, r"(^|\pL)[013457@$!*]+\pL|^(\pL[._-]){2}"
    )
    deobfuscated = pc.replace_substring_regex(
        lowered.filter(is_obfuscated), "[._-]", ""
    )
    for leet_char, letter in LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, leet_char, letter)
    return NormalizedWords(
        trimmed,
        pc.replace_with_mask(lowered, is_obfuscated, deobfuscated),
        is_obfuscated,
    )


def extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the lexicon lookup terms: the whole word plus a trailing space, then each stem (null if too short)."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in STEM_LENGTHS
    )
    return [
        pc.if_else(
            pc.greater(lengths, 0), pc.binary_join_element_wise(words, "", " "), None
        ),
        *stems,
    ]


def compute_dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute features over each full text, keyed by feature name. All features are 0 for a text with no words."""
    words = WordBuffer(texts)
    vocabulary, word_ids = words.vocabulary()
    trimmed, normalized, is_obfuscated = normalize_words(vocabulary)

    def expand_to_words(vocab_values: pa.Array) -> np.ndarray:
        return vocab_values.to_numpy(False)[word_ids]

    lexicon_idx = pc.index_in(
        pa.concat_arrays(extract_terms(normalized)),
        pa.array(lexicon.terms, pa.string()),
    ).fill_null(-1)
    term_strengths = np.append(lexicon.strengths, 0)[lexicon_idx.to_numpy()].reshape(
        len(STEM_LENGTHS) + 1, len(normalized)
    )
    word_strengths = term_strengths.max(axis=0)[word_ids]
    is_insult = expand_to_words(pc.is_in(normalized, pa.array(INSULTS)))
    is_abusive = is_insult | (word_strengths >= STRENGTH_TIERS[1])

    count_masks = {
        "insult": is_insult,
        **{f"strength_{tier}": word_strengths >= tier for tier in STRENGTH_TIERS},
    }
    rate_masks = count_masks | {
        "aimed_at_reader": _find_nearby_matches(
            is_abusive,
            expand_to_words(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS))),
            words.bounds,
        ),
        "capitals": expand_to_words(
            pc.and_(pc.utf8_is_upper(trimmed), pc.greater(pc.utf8_length(trimmed), 1))
        ),
        "exclamation": expand_to_words(pc.match_substring_regex(vocabulary, r"!|\?\?")),
        "obfuscation": expand_to_words(is_obfuscated),
        "obfuscated_abuse": expand_to_words(is_obfuscated) & is_abusive,
    }
    totals = {
        name: np.diff(np.flatnonzero(mask).searchsorted(words.bounds))
        for name, mask in rate_masks.items()
    }
    return {
        "strongest_term": reduce_segments(word_strengths, words.bounds, np.maximum),
        **{f"{name}_count": totals[name] for name in count_masks},
        **{
            f"{name}_rate": total / np.maximum(words.counts, 1)
            for name, total in totals.items()
        },
    }


def _find_nearby_matches(
    target_mask: np.ndarray, context_mask: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a mask of the target words within ``_PROXIMITY_WINDOW`` words of a context word in the same text."""
    positions = np.flatnonzero(target_mask)
    prefix_sums = lengths_to_offsets(context_mask)
    is_near = np.zeros(len(target_mask), bool)
    text_idx = bounds.searchsorted(positions, "right") - 1
    start = np.maximum(positions - _PROXIMITY_WINDOW, bounds[text_idx])
    is_near[positions] = (
        prefix_sums[np.minimum(positions + _PROXIMITY_WINDOW + 1, bounds[text_idx + 1])]
        > prefix_sums[start]
    )
    return is_near
