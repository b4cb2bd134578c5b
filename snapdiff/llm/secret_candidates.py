"""Candidate secret detection, and feature extraction for separating real credentials from false positives."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

# Tuned for recall, since the classifier filters out false positives. Each alternative captures one value.
CANDIDATE_PATTERN = re.compile(
    r"""
    PRIVATE\ KEY-----\s* ([\w+/=][\w+/=\s]{30,}[\w+/=])                    # the body of a private key
    | ://[^\s:/@]{1,64}: ([^\s/@]{4,}) (?=@)                               # a password in an address
    | [=:][ \t]{0,8}["']? (?!//|\w{2,12}://) ([^\s"',;]{8,})               # an assigned value
    | ([\w+/-]{16} (?:[\w+/.-]*[\w+/-])? (?:={1,2}(?![ \t]{0,8}["']?\w))?)  # any long run of token characters
    """,
    re.VERBOSE | re.ASCII,
)
# Context window: characters kept on each side of a candidate, and the number of adjacent words used for features.
CONTEXT_CHARS = 48
WORDS_BEFORE = 3
WORDS_AFTER = 1
# Allowed lengths of dictionary words.
WORD_LENGTHS = range(3, 21)


class Finding(NamedTuple):
    """A candidate secret, its surrounding context, and the path or source of its document."""

    candidate: str
    before: str
    after: str
    path: str


def find_candidates(text: str, path: str) -> Iterator[tuple[int, int, Finding]]:
    """Yield ``(start, end, finding)`` for each non-overlapping candidate, in text order."""
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span(match.lastindex)
        before = text[max(0, start - CONTEXT_CHARS) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield start, end, Finding(text[start:end], before, after, path)


def neighbour_words(finding: Finding) -> list[str]:
    """Return the context words before the candidate (nearest first), followed by those after it."""
    return [
        *reversed(_split_words(finding.before)[-WORDS_BEFORE:]),
        *_split_words(finding.after)[:WORDS_AFTER],
    ]


def path_words(finding: Finding) -> list[str]:
    """Split the finding's path into words, including directories, file name and extension."""
    return _split_words(finding.path)


def extract_features(
    finding: Finding,
    dictionary: Container[str],
    neighbour_odds: Mapping[str, float],
    path_odds: Mapping[str, float],
) -> list[float]:
    """Return the feature vector of a finding. The odds map each word to its evidence for or against a secret."""
    value = finding.candidate
    length = max(len(value), 1)
    char_classes = [_character_class(char) for char in value]
    neighbour_scores = [
        neighbour_odds.get(word, 0.0) for word in neighbour_words(finding)
    ] + [0.0]
    path_scores = [path_odds.get(word, 0.0) for word in path_words(finding)] + [0.0]
    return [
        len(value),
        sum(
            count / length * math.log2(length / count)
            for count in Counter(value).values()
        ),
        sum(left != right for left, right in pairwise(char_classes)) / length,
        sum(abs(ord(left) - ord(right)) <= 1 for left, right in pairwise(value))
        / length,
        *(char_classes.count(char_class) / length for char_class in "aA9-"),
        dictionary_coverage(value, dictionary),
        min(path_scores),
        max(path_scores),
        neighbour_scores[0],
        min(neighbour_scores),
        max(neighbour_scores),
        finding.before.rstrip(" \t\"'").endswith(("=", ":")),
    ]


def dictionary_coverage(value: str, dictionary: Container[str]) -> float:
    """Return the fraction of characters covered by at least one dictionary word."""
    value = value.lower()
    num_covered = 0
    covered_end = 0
    for start in range(len(value)):
        min_end = max(start + WORD_LENGTHS[0], covered_end + 1)
        max_end = min(start + WORD_LENGTHS[-1], len(value))
        for end in reversed(range(min_end, max_end + 1)):
            if value[start:end] in dictionary:
                num_covered = num_covered + end - max(start, covered_end)
                covered_end = end
                break
    return num_covered / max(len(value), 1)


def _split_words(text: str) -> list[str]:
    """Split text into lowercase words at non-letters and camelCase boundaries."""
    return [
        word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\dA-Z_]+", text)
    ]


def _character_class(char: str) -> str:
    return (
        "9"
        if char.isdigit()
        else "A" if char.isupper() else "a" if char.isalpha() else "-"
    )
