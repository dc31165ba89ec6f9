"""Proposing spans that may be personal data, and describing them for a model, in SQL alone.

Every pattern is possessive or bounded and starts only where a run of its characters does, so that matching
takes linear time and no stack on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gainboard.llm.expressions import let, running

KINDS = ("email", "ip", "card", "phone", "national_id", "account", "secret")
CONTEXT_CHARS = 28

# Words that, shortly before a candidate, hint at what it is.
CUES = (
    r"phone|tel\b|call|mobile|cell|fax|whatsapp|dial|reach|text me",
    r"card|visa|amex|credit|debit",
    r"ssn|social security|national id|tax id|taxpayer",
    r"iban|account|bank|transfer",
    r"(password|passwd|pwd|passphrase|secret|token|key|bearer|credentials?)\W*(is )?$",
    r"order|invoice|isbn|serial|tracking|ref\b|sku|part|ticket|version|build|commit|sha|md5|checksum|"
    r"timestamp|total|population|[#$€£]\s*$",
)
# How the keys of some well-known services begin.
KEY_PREFIXES = "AKIA|ghp_|sk_live_|xox[bp]-"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column, shortest: int) -> Column:
    def term(character: Column, place: Column) -> Column:
        weighted = character.cast("int") * (1 + place % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def passes(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), term
        )
        checksum = F.aggregate(terms, F.lit(0), lambda total, x: total + x)
        return F.length(digits).between(shortest, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.nvl(part.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of `pattern` that don't overlap, in texts that match `hint`.

    With a `proof`, matches that pass it are certain and the others are dropped. Without, a model decides.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


_DIGIT, _MAILBOX = "[0-9]", "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    CandidateGenerator(
        "card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", lambda value: _passes_luhn(value, 14)
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        r"[\[(]at[\])]| dot ",
        rf"(?<![\w.])[\w.]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)\w++){{1,4}}| at [\w-]++(?:{_DOT}\w++){{1,4}})",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        r"(?=[+(0-9])(?<![\w.+-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{3,4}(?!\w|[.-][0-9])",
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        r"[0-9](?<![\w-].)[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "account",
        _DIGIT,
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)[^\s"'=:/][^\s"']{5,}+"""),
    CandidateGenerator(
        "secret",
        f"{_DIGIT}|{KEY_PREFIXES}",
        rf"(?<![\w-])(?=[A-Za-z_-]*+[0-9]|{KEY_PREFIXES})[\w-]{{20,}}+",
    ),
)


def find_candidate_spans(text: Column) -> Column:
    """The spans that the generators propose, which may overlap.

    Each has `kind` (its place in `KINDS`), `start` and `end` in code points, `certain`, its `value`, and
    the text `before` and `after` it.
    """
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def search(generator: CandidateGenerator, hinted: Column) -> Column:
        matches = F.regexp_extract_all(text, F.lit(generator.pattern), 0)
        return let(
            F.when(hinted[hints.index(generator.hint)], matches),
            lambda values: F.when(
                F.size(values) > 0,
                F.struct(
                    F.lit(KINDS.index(generator.kind)).alias("kind"),
                    values.alias("values"),
                    F.split(text, generator.pattern).alias("gaps"),
                    F.transform(values, generator.proof or _null_verdict).alias(
                        "proven"
                    ),
                ),
            ),
        )

    searches = let(
        F.array(*map(text.rlike, hints)),
        lambda hinted: F.array(*(search(g, hinted) for g in GENERATORS)),
    )
    return F.flatten(F.transform(F.array_compact(searches), _compute_match_offsets))


def _null_verdict(_: Column) -> Column:
    return F.lit(None).cast("boolean")


def _compute_match_offsets(found: Column) -> Column:
    """A text is its gaps and matches in turn, so their lengths add up to the matches' offsets."""

    def span(end: Column, i: Column) -> Column:
        value = F.get(found["values"], i)
        proven = F.get(found["proven"], i)
        described = F.struct(
            found["kind"].alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            proven.isNotNull().alias("certain"),
            value.alias("value"),
            F.lower(F.right(F.get(found["gaps"], i), F.lit(CONTEXT_CHARS))).alias(
                "before"
            ),
            F.left(F.get(found["gaps"], i + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        )
        return F.when(proven.isNull() | proven, described)

    advances = F.transform(
        found["values"],
        lambda value, i: F.length(F.get(found["gaps"], i)) + F.length(value),
    )
    ends = let(
        advances, lambda lengths: running(lengths, lambda left, right: left + right)
    )
    return F.array_compact(F.transform(ends, span))


def features(candidate: Column) -> Column:
    """A candidate's kind, format and context as an array of numbers."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    counts = [
        F.regexp_count(value, F.lit(characters))
        for characters in ("[0-9]", "[A-Z]", "[a-z]", "[ .-]", ":")
    ]
    shapes = (
        r"^[+(]",
        r"^0",
        r"^[0-9a-f-]+$",
        r"^[0-9]{3}([ .-])[0-9]{2,3}\1[0-9]{4}$",
        r"::",
        r"\b(com|org|net|edu|gov|io|de|fr|es|uk)$",
        f"^({KEY_PREFIXES})",
    )
    described = [
        *(candidate["kind"] == kind for kind in range(len(KINDS))),
        F.length(value),
        *counts,
        _passes_luhn(value, 13),
        *map(value.rlike, shapes),
        *map(before.rlike, CUES),
        before.rlike("[0-9][ ,.-]$"),
        after.rlike("^[ ,.-][0-9]"),
    ]
    return F.array(*(feature.cast("double") for feature in described))
