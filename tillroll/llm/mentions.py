"""Find PII spans and candidate identifiers in a single text, in linear time."""

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

# PII kinds detected by format, in tie-breaking order for spans.
BASE_KINDS = ("email", "ip", "card", "phone")
# Delimiters for context words, so that `user="kim_77"` is tokenized as `user` and `kim_77`.
SEPARATORS = " \t\n\v\f\r!\"'(),:;<=>?[]{}|"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_REGEX = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_REGEX = re.compile(r"[0-9+][ ().0-9+-]{6,}")
_IP_REGEX = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_REGEX = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE_REGEX = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_REGEX = re.compile(f"[^{re.escape(SEPARATORS)}]+")
_IDENTIFIER_CHAR_REGEX = re.compile(r"[0-9@_]")
# Longer tokens are treated as encoded data rather than identifiers or context words.
_MAX_WORD_LENGTH = 256
_IDENTIFIER_LENGTHS = range(5, _MAX_WORD_LENGTH + 1)


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and exclusive end of each validated match of a known PII format."""
    spans = [("email", *span) for span in _find_email_spans(text)]
    detectors = (
        ("ip", _IP_REGEX, _is_ip),
        ("card", _CARD_REGEX, _is_card),
        ("phone", _PHONE_REGEX, _is_phone),
    )
    for numeric_run in _NUMERIC_RUN_REGEX.finditer(text):
        for kind, pattern, is_valid in detectors:
            matches = pattern.finditer(text, *numeric_run.span())
            spans += [(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def find_mentions(text: str) -> Iterator[dict]:
    """Yield the base spans, then all other identifier-like words with ``kind`` set to None.

    Each mention includes its lexical ``patterns``: the preceding word, the preceding two words and
    the following two words.
    """
    word_spans = [word.span() for word in _WORD_REGEX.finditer(text)]
    starts = [start for start, _ in word_spans]
    ends = [end for _, end in word_spans]

    def get_phrase(first_index: int, count: int) -> str | None:
        spans = (
            word_spans[first_index : first_index + count] if first_index >= 0 else []
        )
        if len(spans) < count or any(
            end - start > _MAX_WORD_LENGTH for start, end in spans
        ):
            return None
        return " ".join(text[start:end] for start, end in spans)

    def build_mention(kind: str | None, start: int, end: int) -> dict:
        first_index = bisect_right(ends, start)
        next_index = bisect_left(starts, end)
        matched_indices.update(range(first_index, next_index))
        contexts = (
            ("before", get_phrase(first_index - 1, 1)),
            ("before", get_phrase(first_index - 2, 2)),
            ("after", get_phrase(next_index, 2)),
        )
        patterns = [(side, phrase) for side, phrase in contexts if phrase]
        return dict(
            kind=kind, start=start, end=end, value=text[start:end], patterns=patterns
        )

    matched_indices: set[int] = set()
    for span in find_base_spans(text):
        yield build_mention(*span)
    position = 0
    while char_match := _IDENTIFIER_CHAR_REGEX.search(text, position):
        word_index = bisect_right(ends, char_match.start())
        start, position = word_spans[word_index]
        word = text[start:position].rstrip(".")
        if word_index not in matched_indices and len(word) in _IDENTIFIER_LENGTHS:
            yield build_mention(None, start, start + len(word))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by matching the domain and scanning backwards for the local part.

    Matching the local part with a regex would rescan every word.
    """
    cursor = 0
    for domain in _DOMAIN_REGEX.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
