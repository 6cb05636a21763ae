"""Recognizers that propose candidate PII spans, and the labeling functions that vote on them.

Recognizers favour recall over precision. Each labeling function then votes that a candidate is PII
(+1), that it is not (-1), or abstains (0). No labeling function is trusted on its own.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "ssn",
    "secret",
    "name",
    "address",
    "birthdate",
)
CONTEXT_CHARS = 40
CONTEXT_WORDS = 4


def _split_words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


# Gazetteers: common given names, titles, street types, top-level domains, role-based mailboxes,
# card issuer prefixes, IBAN country codes, and access key prefixes.
GIVEN_NAMES = _split_words(
    """Ahmed Alice Ana Andrew Anna Barbara Carlos Carmen Charles Daniel David Elena
    Elizabeth Emily Emma Fatima George Hans James Jane Jean Jennifer John Jose Joseph Juan Julia
    Laura Linda Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya
    Richard Robert Sarah Sofia Sophie Susan Thomas William"""
)
TITLES = _split_words("Dr Frau Herr Mme Mr Mrs Ms Mx Prof Sra")
STREET_TYPES = _split_words(
    """Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street
    Way"""
)
TOP_LEVEL_DOMAINS = _split_words("br com de edu es fr gov io it net nl org uk")
ROLE_MAILBOXES = _split_words(
    "admin info no-reply noreply postmaster sales support webmaster"
)
ISSUER_PREFIXES = _split_words("34 35 37 4 51 52 53 54 55 6011 65")
IBAN_COUNTRIES = _split_words("AT BE BR CH DE DK ES FI FR GB IE IT NL NO PL PT SE")
KEY_PREFIXES = _split_words("AIza AKIA ghp_ glpat- sk- sk_live_ xoxb-")

# Context words that precede each PII kind, and words that precede or follow a non-PII value.
CUES = {
    "email": _split_words("contact correo courriel email mail write"),
    "ip": _split_words("address client from host ip login"),
    "card": _split_words("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _split_words(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _split_words("account bank compte cuenta iban konto transfer"),
    "ssn": _split_words("security social ssn taxpayer"),
    "secret": _split_words("apikey auth bearer key passwd password secret token"),
    "name": _split_words("contact dear name named regards signed sincerely"),
    "address": _split_words("address deliver home lives living resides ship"),
    "birthdate": _split_words("birth birthday born dob geboren nacida nacido né née"),
}
NEGATIVE_CUES = _split_words(
    "build checksum commit hash invoice isbn order release serial sha version"
)
INSTITUTIONS = _split_words(
    "airport award college foundation hospital museum prize school university"
)

# Words that mark a capitalised phrase as a place or role, and verbs that follow a person's name.
PLACES = _split_words(
    """angeles bay city county francisco island kingdom lake las los mount new river san
    states united valley york"""
)
ROLES = _split_words(
    """colleagues committee customer department desk director friends hiring human madam
    manager office resources sales service services sir staff support team"""
)
PERSONAL_VERBS = _split_words(
    """admitted arrested asked died married replied said says testified told
    wrote"""
)


def passes_luhn(number: str) -> bool:
    """Return whether a string has 12 to 19 digits and a valid Luhn checksum."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _has_valid_octets(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _has_phone_length(number: str) -> bool:
    return 9 <= sum(map(str.isdigit, number)) <= 15


def _is_ipv6(address: str) -> bool:
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return False
    return True


def _passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _email_vote(address: str) -> int:
    parts = re.findall(r"[a-z0-9-]+", address.lower())
    return -1 if parts[0] in ROLE_MAILBOXES else int(parts[-1] in TOP_LEVEL_DOMAINS)


def _make_prefix_voter(
    prefixes: tuple[str, ...], default_vote: int
) -> Callable[[str], int]:
    return lambda value: 1 if value.startswith(prefixes) else default_vote


@dataclass(frozen=True)
class PiiRecognizer:
    """A regex recognizer for one format of a PII kind.

    ``hint`` is a cheap prefilter regex that matches every text containing a candidate. The span is
    group 1 of ``pattern``. The pattern is tried directly after the previous match, and then only
    where ``guard`` holds, which keeps the search linear. ``strict`` is the kind's standard format.
    A ``valid`` match of a ``conclusive`` recognizer is PII regardless of the votes.
    """

    kind: str
    hint: str
    pattern: str
    guard: str = ""
    strict: str | None = None
    valid: Callable[[str], bool] | None = None
    gazetteer: Callable[[str], int] | None = None
    conclusive: bool = False
    needs_cue: bool = False

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the offsets of the leftmost non-overlapping matches."""
        regex = re.compile(self.pattern)
        guarded_regex = re.compile(self.guard + self.pattern)
        position = 0
        while match := regex.match(text, position) or guarded_regex.search(
            text, position
        ):
            yield match.span(1)
            position = match.end()


_DIGIT = "[0-9]"
_CAPITALISED = "[A-Z][a-zß-ÿ]+"
_OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_GIVEN_NAME, _TITLE = (f"(?:{'|'.join(words)})" for words in (GIVEN_NAMES, TITLES))
_GAZETTEER_NAME = rf"{_GIVEN_NAME}(?: [A-Z]\.)? {_CAPITALISED}\b"
_NAME_PART = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++"
# Exclude cues, titles and institution words from names: labeling functions read them as context.
_CONTEXT_WORD = rf"(?i:{'|'.join(CUES['name'] + TITLES + INSTITUTIONS)})\b"
_NAME_WORD = rf"(?!{_CONTEXT_WORD})(?:[DO]['’])?{_NAME_PART}(?:-?{_NAME_PART}){{0,2}}\b"
# Gazetteer names and names with a title have their own recognizers, so avoid matching them twice.
_NON_GAZETTEER_GUARD = f"(?!{_GAZETTEER_NAME})" + "".join(
    rf"(?<!\b{title} )(?<!\b{title}\. )" for title in TITLES
)

RECOGNIZERS = (
    PiiRecognizer(
        "email",
        hint="@",
        pattern=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
        guard="(?<![A-Za-z0-9._%+-])",
        strict=r"[^@]{1,64}@.+\.[A-Za-z]{2,}",
        gazetteer=_email_vote,
        conclusive=True,
    ),
    PiiRecognizer(
        "ip",
        hint=_DIGIT,
        pattern=r"([0-9]++(?:\.[0-9]++){3})",
        guard="(?<![0-9])",
        valid=_has_valid_octets,
        conclusive=True,
    ),
    PiiRecognizer(
        "card",
        hint=_DIGIT,
        pattern="([0-9](?:[ -]?[0-9]){11,}+)",
        strict="[0-9]{4}([ -])[0-9]{4}\\1[0-9]{4}\\1[0-9]{4}",
        valid=passes_luhn,
        gazetteer=_make_prefix_voter(ISSUER_PREFIXES, -1),
        conclusive=True,
    ),
    PiiRecognizer(
        "phone",
        hint=_DIGIT,
        pattern=r"(\+[0-9][ ().0-9-]+[0-9])",
        strict=r"\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,5}",
        valid=_has_phone_length,
        conclusive=True,
    ),
    PiiRecognizer(
        "email",
        hint=r"[\[(]at[\])]",
        pattern=rf"\b([A-Za-z0-9._+-]{{1,64}} ?[\[(]at[\])] ?[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++)",
        strict=".+[A-Za-z]{2}",
        gazetteer=_email_vote,
    ),
    PiiRecognizer(
        "ip",
        hint=_DIGIT,
        pattern=r"(?<![\w:])([0-9A-Fa-f]{4}:(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4})(?![\w:])",
        valid=_is_ipv6,
    ),
    PiiRecognizer(
        "phone",
        hint=_DIGIT,
        pattern=r"(?<![\w+])((?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4})\b",
        strict=r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
    ),
    PiiRecognizer(
        "phone",
        hint=_DIGIT,
        pattern=r"(?<![\w+])(?<![0-9] )([0-9]{10,11})\b(?! [0-9])",
        needs_cue=True,
    ),
    PiiRecognizer(
        "iban",
        hint=_DIGIT,
        pattern=r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        valid=_passes_mod_97,
        gazetteer=_make_prefix_voter(IBAN_COUNTRIES, 0),
    ),
    PiiRecognizer(
        "ssn",
        hint=_DIGIT,
        pattern=r"\b([0-9]{3}-[0-9]{2}-[0-9]{4})\b",
        strict="(?!000|666|9)...-(?!00)..-(?!0000)....",
    ),
    PiiRecognizer(
        "secret",
        hint=_DIGIT,
        pattern=r"(?<![\w-])((?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+)",
        gazetteer=_make_prefix_voter(KEY_PREFIXES, 0),
        needs_cue=True,
    ),
    PiiRecognizer(
        "name",
        hint=f"{_GIVEN_NAME} [A-Z]",
        pattern=rf"\b({_GAZETTEER_NAME})",
        gazetteer=_make_prefix_voter(GIVEN_NAMES, 0),
    ),
    PiiRecognizer(
        "name",
        hint=rf"{_TITLE}\.? [A-Z]",
        pattern=rf"\b{_TITLE}\.? ({_CAPITALISED}(?: {_CAPITALISED})?)\b",
        strict=".{3,}",
        gazetteer=_make_prefix_voter(GIVEN_NAMES, 0),
    ),
    PiiRecognizer(
        "name",
        hint="[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ]",
        pattern=rf"(?=[A-ZÀ-Þ])\b{_NON_GAZETTEER_GUARD}({_NAME_WORD}(?: [A-Z]\.)?(?: {_NAME_WORD})++)",
        gazetteer=lambda value: int(value.split(" ")[0] in GIVEN_NAMES),
        needs_cue=True,
    ),
    PiiRecognizer(
        "address",
        hint=_DIGIT,
        pattern=rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}})\b",
        gazetteer=lambda value: 1 if value.endswith(STREET_TYPES) else -1,
    ),
    PiiRecognizer(
        "birthdate",
        hint=_DIGIT,
        pattern=r"\b([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        needs_cue=True,
    ),
)


class CandidateSpan(NamedTuple):
    """A candidate PII span with its left and right context."""

    finder: PiiRecognizer
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def certain(self) -> bool:
        return self.finder.conclusive and (
            not self.finder.valid or self.finder.valid(self.value)
        )

    @property
    def words_before(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.before.lower())[-CONTEXT_WORDS:]

    @property
    def words_after(self) -> list[str]:
        return re.findall(r"[^\W\d_]+", self.after.lower())[:CONTEXT_WORDS]


def find_candidates(recognizer: PiiRecognizer, text: str) -> Iterator[CandidateSpan]:
    for start, end in recognizer.spans(text):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        after = text[end : end + CONTEXT_CHARS]
        yield CandidateSpan(recognizer, start, end, text[start:end], before, after)


def _vote_strict_format(span: CandidateSpan) -> int:
    if not span.finder.strict:
        return 0
    return 1 if re.fullmatch(span.finder.strict, span.value) else -1


def _vote_valid_value(span: CandidateSpan) -> int:
    if not span.finder.valid:
        return 0
    return 1 if span.finder.valid(span.value) else -1


def _vote_placeholder(span: CandidateSpan) -> int:
    return -bool(re.search(r"(\w)\1{7}|^(\w+) \2$", span.value))


def _vote_part_of_number(span: CandidateSpan) -> int:
    return -bool(
        re.search(r"[0-9][.,-]\Z", span.before) or re.match("[.,-][0-9]", span.after)
    )


def _vote_gazetteer(span: CandidateSpan) -> int:
    """Vote by gazetteer lookup, abstaining if the span is part of a longer institution name."""
    if not span.finder.gazetteer or _vote_institution(span):
        return 0
    return span.finder.gazetteer(span.value)


def _vote_institution(span: CandidateSpan) -> int:
    return -any(word in INSTITUTIONS for word in span.words_after[:2])


def _vote_place_or_role(span: CandidateSpan) -> int:
    words = span.value.lower().split() if span.finder.kind == "name" else ()
    return -any(word in PLACES + ROLES for word in words)


def _vote_context_cue(span: CandidateSpan) -> int:
    """Vote on context cues, abstaining if a name refers to an institution, place or role."""
    is_name = span.finder.kind == "name"
    if is_name and (_vote_institution(span) or _vote_place_or_role(span)):
        return 0
    has_cue = any(word in CUES[span.finder.kind] for word in span.words_before)
    has_cue |= is_name and any(word in PERSONAL_VERBS for word in span.words_after[:2])
    return 1 if has_cue else -span.finder.needs_cue


def _vote_negative_cue(span: CandidateSpan) -> int:
    return -any(word in NEGATIVE_CUES for word in span.words_before[-2:])


class LabelingFunction(NamedTuple):
    """A named voting function and its prior accuracy, assumed before fitting on the corpus."""

    name: str
    vote: Callable[[CandidateSpan], int]
    prior_accuracy: float


LABELING_FUNCTIONS = (
    LabelingFunction("regex: usual form", _vote_strict_format, 0.75),
    LabelingFunction("regex: valid value", _vote_valid_value, 0.95),
    LabelingFunction("regex: placeholder", _vote_placeholder, 0.9),
    LabelingFunction("regex: part of a number", _vote_part_of_number, 0.9),
    LabelingFunction("gazetteer: listed", _vote_gazetteer, 0.85),
    LabelingFunction("gazetteer: institution", _vote_institution, 0.95),
    LabelingFunction("gazetteer: place or role", _vote_place_or_role, 0.95),
    LabelingFunction("context: cue", _vote_context_cue, 0.8),
    LabelingFunction("context: counter-cue", _vote_negative_cue, 0.95),
)
