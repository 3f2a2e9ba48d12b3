"""Transducers that deobfuscate identifiers while tracking character offsets in the source text."""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Protocol

# (start offset, end offset, replacement text)
Edit = tuple[int, int, str]

# Cyrillic and Greek letters and the ideographic full stop, followed by their ASCII lookalikes in the same order.
HOMOGLYPHS = (
    "АВЕЅІЈКМНОРСТУХаеѕіјорсухһԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ。",
    "ABESIJKMHOPCTYXaesijopcyxhdABEZHIKMNOPTYXaikvopu.",
)
# The digits 0 to 9 in English, German, French and Spanish; a slash separates alternative spellings.
DIGIT_WORDS = (
    "zero/oh one two three four five six seven eight nine",
    "null eins zwei/zwo drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Words too common to indicate a spelled-out number on their own.
AMBIGUOUS_DIGIT_WORDS = frozenset({"oh", "un", "uno"})
# An email address that could also be prose must end in one of these TLDs. Otherwise any TLD is accepted.
COMMON_TLDS = "com org net edu gov info biz io co eu uk us ca au de ch fr es nl ru jp cn br mx".split()
# Words that indicate "at ... dot" is ordinary prose, as in "look at the dot product".
DETERMINERS = "a an the this that each every any some one another which what my your his her its our their".split()

_AT_WORD_PATTERN = "at|ät|arobase|arroba"
_DOT_WORD_PATTERN = "dot|punkt|point|punto"
_DELIMITED_AT_PATTERN = rf" ?[\[({{<] ?(?:{_AT_WORD_PATTERN}|@) ?[\])}}>] ?|_at_"
_DELIMITED_DOT_PATTERN = rf" ?[\[({{<] ?(?:{_DOT_WORD_PATTERN}|\.) ?[\])}}>] ?|_dot_"
_OBFUSCATED_AT_PATTERN = f"{_DELIMITED_AT_PATTERN}| (?:{_AT_WORD_PATTERN}|@) "
_OBFUSCATED_DOT_PATTERN = rf"{_DELIMITED_DOT_PATTERN}| (?:{_DOT_WORD_PATTERN}|\.) "
_SPELLED_DOT_PATTERN = f"{_DELIMITED_DOT_PATTERN}| (?:{_DOT_WORD_PATTERN}) "
_IDENTIFIER_CHARACTERS = frozenset(string.ascii_letters + string.digits + " %()+-.@[]_")
_MAX_SYMBOL_CODE_POINT = 0x1FFFF


class Transducer(Protocol):
    """Reverses one type of obfuscation. Text with no case-insensitive match for ``trigger`` produces no edits."""

    trigger: str

    def edits(self, text: str) -> Iterator[Edit]:
        """Yield non-overlapping edits from left to right."""


class RewrittenText:
    """Edited text with an offset mapping back to the source text."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        segments = []
        self._starts = [0]
        self._source_starts = [0]
        for start, end, replacement in [*edits, (len(source), len(source), "")]:
            for segment, source_end in (
                (source[self._source_starts[-1] : start], start),
                (replacement, end),
            ):
                segments.append(segment)
                self._starts.append(self._starts[-1] + len(segment))
                self._source_starts.append(source_end)
        self.text = "".join(segments)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        segment_index = bisect_right(self._starts, position) - 1
        start, end = self._source_starts[segment_index : segment_index + 2]
        if end - start != self._starts[segment_index + 1] - self._starts[segment_index]:
            return start, end
        start += position - self._starts[segment_index]
        return start, start + 1


class HomoglyphTransducer:
    """Maps homoglyphs, full-width and styled forms, dashes and digits to ASCII, and removes invisible characters."""

    def __init__(self):
        ascii_forms = {
            character: _normalize_character(character)
            for character in map(chr, range(0x80, _MAX_SYMBOL_CODE_POINT))
        }
        self._table = {
            character: form
            for character, form in ascii_forms.items()
            if form is not None
        }
        self._table.update(zip(*HOMOGLYPHS, strict=True))
        # Match case-sensitively; otherwise the Kelvin sign and the long s would match every k and s.
        self.trigger = f"(?-i:[{''.join(self._table)}])"

    def edits(self, text: str) -> Iterator[Edit]:
        for match in re.finditer(r"[^\x00-\x7f]", text):
            if match[0] in self._table:
                yield *match.span(), self._table[match[0]]


class SpelledDigitTransducer:
    """Converts a sequence of digit words in one language, numerals and spelled-out dots to numeric form."""

    def __init__(self, spellings: str):
        self._digits = {
            word: str(digit)
            for digit, words in enumerate(spellings.split())
            for word in words.split("/")
        }
        words = "|".join(self._digits)
        token = rf"(?:\b(?:{words})\b|(?<![0-9])[0-9]++)"
        separator = rf"(?:{_OBFUSCATED_DOT_PATTERN}| dash |[ ()-]{{1,3}}|\.)"
        self._token = re.compile(token, re.IGNORECASE)
        self._run = re.compile(
            rf"(?P<plus>\bplus |\+ )?{token}(?:{separator}{token})++", re.IGNORECASE
        )
        after_digit = (
            f"{separator}(?:{words})|(?:{_OBFUSCATED_DOT_PATTERN}| dash )[0-9]"
        )
        self.trigger = rf"\b(?:{words}){separator}(?:{words}|[0-9])|[0-9](?:{after_digit})|plus [0-9]"

    def edits(self, text: str) -> Iterator[Edit]:
        for match in self._run.finditer(text):
            if AMBIGUOUS_DIGIT_WORDS.issuperset(
                re.findall(r"[^\W\d]+", match[0].lower())
            ):
                continue
            if match["plus"]:
                yield *match.span("plus"), "+"
            for token, next_token in pairwise(
                [*self._token.finditer(text, *match.span()), None]
            ):
                yield *token.span(), self._digits.get(token[0].lower(), token[0])
                if next_token:
                    is_dot = re.search(
                        rf"\.|{_DOT_WORD_PATTERN}",
                        text[token.end() : next_token.start()],
                        re.IGNORECASE,
                    )
                    yield token.end(), next_token.start(), "." if is_dot else ""


class SpelledEmailTransducer:
    """Restores the signs of "ann dot lee at example dot pl", but not of "find us at example.com".

    With a dot spelled out, any alphabetic ending is taken. One of ``DOMAIN_ENDINGS`` is needed without, as in
    "met at home . Then", and in wording like "look at the dot product" or "water at boiling point is".
    """

    trigger = (
        rf"(?:{_OBFUSCATED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN})(?:\S*\.)?(?:{'|'.join(COMMON_TLDS)})\b"
        rf"|(?:{_OBFUSCATED_AT_PATTERN}|@)\S+(?:{_OBFUSCATED_DOT_PATTERN})|(?:{_OBFUSCATED_DOT_PATTERN})\S+(?:{_OBFUSCATED_AT_PATTERN}|@)"
    )

    def __init__(self):
        word, label = r"[\w.%+-]++", "[a-z0-9-]++"
        at = f"(?:{_OBFUSCATED_AT_PATTERN}|@)"
        dot = rf"(?:{_OBFUSCATED_DOT_PATTERN}|\.)"
        local_part_tail = f"(?:(?:{_OBFUSCATED_DOT_PATTERN}){word}){{0,4}}"
        labels = f"(?:{label}{dot}){{1,8}}"
        common_tld = rf"(?:{'|'.join(COMMON_TLDS)})(?![\w@])"
        next_label = rf"(?:{_SPELLED_DOT_PATTERN}|\.)[a-z0-9]"
        # In "me at ann dot lee at example dot com", "lee" ends the local part and is not a TLD.
        ends_local_part = rf"[\w.%+-]*+{local_part_tail}{at}(?:{label}{next_label}|{labels}{common_tld})"
        other_tld = rf"(?<! \. )[a-z]{{2,}}+(?![\w@])(?!{ends_local_part})"
        has_spelled_dot = (
            rf"{word}(?:{at}(?:{label}{dot}){{0,7}}{label})?(?:{_SPELLED_DOT_PATTERN})"
        )
        noun_phrase = f"{local_part_tail} at (?:{'|'.join(DETERMINERS)}) (?:dot|point)|(?: at |@)[a-z0-9.-]++ point"
        prose = f"{word}(?:{noun_phrase}) {label}(?!{next_label})"
        prefix = f"{word}{local_part_tail}{at}{labels}"
        address = rf"(?<![\w.%+-])(?:(?={has_spelled_dot})(?!{prose}){prefix}(?:{common_tld}|{other_tld})|{prefix}{common_tld})"
        self._address = re.compile(address, re.IGNORECASE)
        self._sign = re.compile(
            f"(?P<at>{_OBFUSCATED_AT_PATTERN})|{_OBFUSCATED_DOT_PATTERN}", re.IGNORECASE
        )
        self._mention = re.compile(
            r"[A-Za-z-]+\.? [Aa]t [A-Za-z0-9.-]+|[A-Z-]+ AT [A-Z0-9.-]+|[0-9.%]+ at [a-z0-9.-]+"
        )

    def edits(self, text: str) -> Iterator[Edit]:
        for address in self._address.finditer(text):
            if not self._mention.fullmatch(address[0]):
                for symbol in self._sign.finditer(text, *address.span()):
                    yield *symbol.span(), "@" if symbol["at"] else "."


class DelimitedSymbolTransducer:
    """Restores explicitly delimited symbols such as "[at]", "(dot)" and "[.]", regardless of context."""

    trigger = f"{_DELIMITED_AT_PATTERN}|{_DELIMITED_DOT_PATTERN}"

    def edits(self, text: str) -> Iterator[Edit]:
        for symbol in re.finditer(
            f"(?P<at>{_DELIMITED_AT_PATTERN})|{_DELIMITED_DOT_PATTERN}",
            text,
            re.IGNORECASE,
        ):
            yield *symbol.span(), "@" if symbol["at"] else "."


def default_cascade() -> list[Transducer]:
    """Return all transducers in application order; each one normalizes the input for the next."""
    return [
        HomoglyphTransducer(),
        *map(SpelledDigitTransducer, DIGIT_WORDS),
        SpelledEmailTransducer(),
        DelimitedSymbolTransducer(),
    ]


def _normalize_character(character: str) -> str | None:
    match unicodedata.category(character):
        case "Cf":
            return ""
        case "Pd":
            return "-"
        case "Nd":
            return str(unicodedata.digit(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized in _IDENTIFIER_CHARACTERS else None
