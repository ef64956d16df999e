"""PII candidate extraction and the labeling functions that vote on each candidate.

A candidate is a struct of ``kind``, ``start``, ``end``, ``value``, ``before`` (the preceding text)
and ``is_base``, which marks well-formed matches that are accepted regardless of the votes. A
labeler votes 1 for PII, -1 for not PII, or 0 to abstain.

The patterns use possessive quantifiers and are anchored at the start of a run. They match the same
text as their greedy forms, but in linear time and without recursion, even on very long runs of
digits or letters.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlake.llm.columns import bind, record, prefix_scan, array_sum

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "iban", "name", "secret", "ssn")

_CONTEXT_CHARS = 32

# Gazetteers: word lists that provide evidence for or against each kind of PII.
GIVEN_NAMES = """Ahmed Alice Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma
Fatima Giulia Isabel Jacques James Jane Javier Jennifer Jessica John José Joseph Juan Jürgen Klaus
Laura Linda Lucas Maria María Marie Mary Michael Mohammed Olivia Patricia Paul Peter Philippe Pierre
Priya Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang""".split()
TITLES = "Dear Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex".split()
)
IBAN_COUNTRIES = "AT BE BR CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65".split()
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()
ORGANISATION_WORDS = (
    "Bank College Company Foundation Inc License Ltd Museum University".split()
)
IMPERSONAL_CUES = (
    """build checksum commit digest doi hash invoice isbn md5 order part revision
serial sha sha1 sha256 sku tracking version""".split()
)
PERSONAL_CUES = {
    "email": "contact correo courriel e-mail email mail mailto write".split(),
    "ip": "address client from host ip login".split(),
    "card": "amex card carte credit debit karte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "address": "address deliver home live lives living resides ship".split(),
    "iban": "account compte cuenta iban konto transfer".split(),
    "secret": "apikey auth bearer credential key passwd password secret token".split(),
    "ssn": "security ssn taxpayer".split(),
}

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"


class Pattern(NamedTuple):
    """A candidate regex, applied only to texts that pass the prefilter named by ``needs``.

    ``plausible`` selects the matches that become candidates; ``base`` marks those always accepted.
    """

    kind: str
    regex: str
    needs: str = "digit"
    plausible: Callable[[Column], Column] = lambda value: F.lit(True)
    base: Callable[[Column], Column] = lambda value: F.lit(False)


class Labeler(NamedTuple):
    """A labeling function and its assumed accuracy before fitting on the corpus."""

    name: str
    vote: Callable[[Column], Column]
    prior_accuracy: float


def _any_of_regex(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _whole_word_regex(words: list[str]) -> str:
    return rf"(?<!\p{{L}}){_any_of_regex(words)}(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).cast("int")

    return (
        array_sum(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10)
        return F.concat(remainder.cast("string"), number).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        base=lambda value: F.lit(True),
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=_is_ip),
    Pattern(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        plausible=_has_digit_count(13, 19),
        base=lambda value: _has_digit_count(16, 19)(value) & _passes_luhn(value),
    ),
    Pattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        plausible=_has_digit_count(8, 15),
        base=lambda value: F.lit(True),
    ),
    # These two also catch numbers that the patterns above would merge with the following number.
    Pattern("card", r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})\b"),
    Pattern(
        "phone",
        r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
    ),
    Pattern("address", rf"\b[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}"),
    Pattern("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    Pattern(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of_regex(TITLES)} ){_CAPITALISED}(?: {_CAPITALISED}){{1,2}}",
        needs="capital",
    ),
    Pattern(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        plausible=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
    ),
    Pattern("ssn", r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
)


def find_candidates(text: Column) -> Column:
    """Return all candidates in a non-null text: each pattern's leftmost non-overlapping matches."""

    def scan_patterns(features: Column) -> Column:
        scans = F.array(
            *(_scan(features["text"], features[p.needs], p) for p in PATTERNS)
        )
        return F.flatten(
            F.transform(
                F.filter(scans, lambda scan: scan.isNotNull()), _scan_to_candidates
            )
        )

    def prefilter_and_scan(full_text: Column) -> Column:
        features = record(
            text=full_text,
            at_sign=full_text.contains("@"),
            digit=full_text.rlike("[0-9]"),
            capital=full_text.rlike(r" (?<=\p{Ll} )\p{Lu}"),
        )
        return bind(features, scan_patterns)

    return bind(text, prefilter_and_scan)


def _scan(text: Column, may_match: Column, pattern: Pattern) -> Column:
    """Return a pattern's ``matches`` and the ``gaps`` before them, or null if nothing matches."""

    def classify_match(value: Column) -> Column:
        return record(
            value=value, is_base=F.when(pattern.plausible(value), pattern.base(value))
        )

    def build_scan(values: Column) -> Column:
        matches = F.transform(values, classify_match)
        gaps = F.split(text, pattern.regex)
        scan = record(kind=F.lit(pattern.kind), matches=matches, gaps=gaps)
        return F.when(F.size(values) > 0, scan)

    return F.when(
        may_match, bind(F.regexp_extract_all(text, F.lit(pattern.regex), 0), build_scan)
    )


def _scan_to_candidates(scan: Column) -> Column:
    """Convert a scan to candidates. End offsets are the prefix sums of gap and match lengths."""
    matches, gaps = scan["matches"], scan["gaps"]

    def build_candidates(end_offsets: Column) -> Column:
        def to_candidate(match: Column, index: Column) -> Column:
            return record(
                kind=scan["kind"],
                start=end_offsets[index] - F.length(match["value"]),
                end=end_offsets[index],
                value=match["value"],
                before=F.right(gaps[index], F.lit(_CONTEXT_CHARS)),
                is_base=match["is_base"],
            )

        return F.filter(
            F.transform(matches, to_candidate), lambda c: c["is_base"].isNotNull()
        )

    lengths = F.transform(
        matches, lambda match, i: F.length(gaps[i]) + F.length(match["value"])
    )
    return bind(prefix_scan(lengths, operator.add), build_candidates)


def _dispatch_by_kind(candidate: Column, conditions: Mapping[str, Column]) -> Column:
    """Evaluate the condition for the candidate's kind, or return null if it has none."""
    return F.coalesce(
        *(F.when(candidate["kind"] == kind, cond) for kind, cond in conditions.items())
    )


def _matches(
    candidate: Column, regexes: Mapping[str, str], field: str = "value"
) -> Column:
    return _dispatch_by_kind(
        candidate, {kind: candidate[field].rlike(r) for kind, r in regexes.items()}
    )


def _vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
    return F.coalesce(condition.cast("int") * (if_true - if_false) + if_false, F.lit(0))


def _vote_on_format(candidate: Column) -> Column:
    formats = {
        "email": r"^[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}$",
        "ip": r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$",
        "card": r"^(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$",
        "phone": r"^(?:\+[1-9][0-9]{0,2}[ .-]?)?(?:\([0-9]{1,4}\) ?)?[0-9]++(?:[ .-][0-9]++){0,4}$",
        "iban": r"^(?:[A-Z0-9]{15,34}|(?:[A-Z0-9]{4} ){3,}[A-Z0-9]{1,4})$",
        "secret": r"^(?:[^0-9]*+[0-9]++){4}",
        "ssn": r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    }
    # Hexadecimal keys and checksums have the same format, so only context can distinguish them.
    is_unambiguous = ~candidate["value"].rlike("^[0-9A-Fa-f]{32,}$")
    return _vote(F.when(is_unambiguous, _matches(candidate, formats)), 1, -1)


def _vote_on_check_digits(candidate: Column) -> Column:
    validators = {"ip": _is_ip, "card": _passes_luhn, "iban": _passes_mod_97}
    conditions = {
        kind: validate(candidate["value"]) for kind, validate in validators.items()
    }
    return _vote(_dispatch_by_kind(candidate, conditions), 1, -1)


def _vote_on_placeholder(candidate: Column) -> Column:
    return _vote(candidate["value"].rlike(r"(\w)(?:\W?\1){7}|^(\p{L}++) \2\b"), -1)


def _vote_on_known_part(candidate: Column) -> Column:
    regexes = {
        "email": rf"(?i)@{_any_of_regex(MAIL_PROVIDERS)}\.",
        "card": f"^{_any_of_regex(CARD_PREFIXES)}",
        "address": _whole_word_regex(STREET_WORDS),
        "iban": f"^{_any_of_regex(IBAN_COUNTRIES)}",
        "name": f"{_whole_word_regex(GIVEN_NAMES)} ",
        "secret": f"^{_any_of_regex(KEY_PREFIXES)}",
    }
    return _vote(_matches(candidate, regexes), 1)


def _vote_on_public_value(candidate: Column) -> Column:
    regexes = {
        "email": "(?i)^(?:info|no-?reply|postmaster|support)@",
        "ip": r"^(?:0|127|255)\.",
        "name": _whole_word_regex(ORGANISATION_WORDS + STREET_WORDS),
    }
    return _vote(_matches(candidate, regexes), -1)


def _vote_on_personal_context(candidate: Column) -> Column:
    cues = {
        kind: f"(?iu){_whole_word_regex(words)}"
        for kind, words in PERSONAL_CUES.items()
    }
    cues["name"] = rf"(?:{_whole_word_regex(TITLES)}\.?|[Nn]ame(?::| is)) $"
    return _vote(_matches(candidate, cues, "before"), 1)


def _vote_on_impersonal_context(candidate: Column) -> Column:
    cue = rf"(?i){_whole_word_regex(IMPERSONAL_CUES)}(?: (?:id|no|number))?\W{{0,4}}$"
    return _vote(candidate["before"].rlike(cue), -1)


LABELERS = (
    Labeler("regex_format", _vote_on_format, 0.75),
    Labeler("regex_check_digits", _vote_on_check_digits, 0.95),
    Labeler("regex_filler", _vote_on_placeholder, 0.9),
    Labeler("gazetteer_personal", _vote_on_known_part, 0.8),
    Labeler("gazetteer_public", _vote_on_public_value, 0.9),
    Labeler("context_personal", _vote_on_personal_context, 0.85),
    Labeler("context_impersonal", _vote_on_impersonal_context, 0.9),
)
