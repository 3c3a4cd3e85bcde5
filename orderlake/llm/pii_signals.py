"""PII candidate span extraction and weak supervision labeling functions, built entirely from Spark expressions.

Patterns use possessive quantifiers and start only at viable match positions, so they run in linear time and cannot
overflow the stack on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.expressions import bind_once, prefix_scan

CONTEXT_CHARS = 32

# Gazetteers: common given and family names, and words that mark a capitalised phrase as a place, organisation or title.
GIVEN_NAMES = """Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth
Emily Emma Fatima Hans James Jane Jean Jennifer John Jose José Juan Julia Laura Linda Lucia Luis Maria María Marie Mark
Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie Stefan Susan Thomas Wei William
""".split()
FAMILY_NAMES = """Ali Anderson Becker Bernard Brown Chen Davis Dubois Durand Fischer Garcia García González Ivanov
Johnson Jones Khan Kim Kumar Lee Lopez López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Rodriguez Rossi
Schmidt Schneider Silva Singh Smith Taylor Wang Weber Williams Wilson Zhang""".split()
INSTITUTION_WORDS = """Avenue Bank City College Commons Company County Foundation General Group Hospital Inc Institute
Lake License Ltd Museum New Park Public River Road San School States Street United University Version""".split()
# Issuer prefixes of the major card networks, and common international calling codes.
CARD_ISSUERS = "^(2[2-7]|3[47]|4|5[1-5]|6011|62|65)"
CALLING_CODES = r"^\+(1|33|34|44|49|86|91)"
# Context keywords that precede a card number, a phone number, a person's name or a non-personal identifier.
CARD_CUES = "amex|card|carte|karte|mastercard|tarjeta|visa"
PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
PERSON_CUES = "author|contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|patient|prof|regards|señor|señora|signed"
NON_PII_CUES = "build|checksum|commit|invoice|isbn|md5|model|order|part|release|revision|serial|sha\\d*|sku|version"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit), F.lit(0), add
        )
        % 10
        == 0
    )


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(16, 19),
        _passes_luhn(_extract_digits(value)),
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    def update_remainder(acc: Column, character: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(character, 36, 10)).cast("int") % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    `pattern` matches candidates, and `needs` is a prefilter regex: texts that do not match it are skipped.
    `is_valid` strictly validates a value, `listed` matches gazetteer values, and `cues` are context keywords that
    precede a value. For a `base` kind, validation alone decides the label, and the votes are only used to estimate
    the accuracy of the labeling functions.
    """

    name: str
    needs: str
    pattern: str
    cues: str
    listed: str | None = None
    is_valid: Callable[[Column], Column] | None = None
    base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="contact|e-?mail|mailto|write",
        listed=r"(?i)\.(com|de|edu|es|fr|gov|net|org|uk)$",
        is_valid=lambda value: F.lit(True),
        base=True,
    ),
    PiiKind(
        "ip",
        needs="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        cues="address|client|host|ip|server",
        is_valid=lambda value: value.rlike(
            r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
        ),
        base=True,
    ),
    PiiKind(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        cues=CARD_CUES,
        listed=CARD_ISSUERS,
        is_valid=_is_card,
        base=True,
    ),
    PiiKind(
        "phone",
        needs=r"\+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=PHONE_CUES,
        listed=CALLING_CODES,
        is_valid=_is_phone,
        base=True,
    ),
    # The base patterns miss short card numbers, and match two adjacent numbers as a single one that is too long.
    PiiKind(
        "other_card",
        needs="[0-9]",
        pattern=r"(?=\d)(?<![\w+])(?:\d{13,15}|\d{4} \d{6} \d{5}|(?<=\d[ -])\d{16,19}|\d{16,19}(?=[ -]\d))(?!\w)",
        cues=CARD_CUES,
        listed=CARD_ISSUERS,
        is_valid=lambda value: _passes_luhn(_extract_digits(value))
        & value.rlike(CARD_ISSUERS),
    ),
    PiiKind(
        "other_phone",
        needs=r"\+",
        pattern=r"\+\d{1,3}(?:[ .-]\(?\d{2,4}\)?){2,4}(?= \d[\d.]{6})",
        cues=PHONE_CUES,
        listed=CALLING_CODES,
        is_valid=_is_phone,
    ),
    PiiKind(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?=[(\d])(?<![\w+.-]|\d )(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}(?![ .-]?\d)",
        cues=PHONE_CUES,
        is_valid=lambda value: F.when(
            value.rlike(r"^(\([2-9]\d\d\) ?|[2-9]\d\d[.-])[2-9]\d\d[.-]\d{4}$"), True
        ),
    ),
    PiiKind(
        "national_id",
        needs="-",
        pattern=r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        cues="security|ssn|taxpayer",
        is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        needs="[0-9]",
        pattern=r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        cues="account|compte|cuenta|iban|konto",
        listed="^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        is_valid=_is_iban,
    ),
    PiiKind(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        cues="apikey|bearer|key|passwd|password|passwort|pwd|secret|token",
        listed="^(AIza|AKIA|ASIA|gh[opsu]_|glpat-|sk[-_]|xox[abps]-)",
    ),
    PiiKind(
        "person",
        needs=" ",
        pattern=rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{PERSON_CUES})\b)\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        cues=PERSON_CUES,
        listed=f"(^| )({'|'.join(GIVEN_NAMES)}) ",
    ),
)
BASE_PII_KINDS = tuple(kind.name for kind in PII_KINDS if kind.base)


def _follows_cue(left_context: Column, cues: str) -> Column:
    """Check whether the text before a span ends with a cue, ignoring punctuation and short filler words."""
    return left_context.rlike(
        rf"(?iu)(?<!\p{{L}})({cues})(\W++(at|is|me|no|number|on|us))*+\W*+$"
    )


def _has_word(value: Column, words: list[str]) -> Column:
    return value.rlike(f"(^| )({'|'.join(words)})( |$)")


def _lacks_evidence(span: Column) -> Column:
    return (
        span["valid"].isNull()
        & ~span["listed"]
        & ~span["cued"]
        & ~_has_word(span["value"], FAMILY_NAMES)
    )


# Each labeling function returns 1 (PII), -1 (not PII) or null (abstain).
LABELING_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "regex_strict_form": lambda span: F.when(span["valid"], 1).when(~span["valid"], -1),
    "regex_repetition": lambda span: F.when(
        span["value"].rlike(r"(?<!\p{L})(\p{L}++) \1( |$)|^[0\W]*$"), -1
    ),
    "gazetteer_listed": lambda span: F.when(span["listed"], 1),
    "gazetteer_family_name": lambda span: F.when(
        _has_word(span["value"], FAMILY_NAMES), 1
    ),
    "gazetteer_institution": lambda span: F.when(
        _has_word(span["value"], INSTITUTION_WORDS), -1
    ),
    "context_cue": lambda span: F.when(span["cued"], 1),
    "context_impersonal": lambda span: F.when(
        _follows_cue(span["before"], NON_PII_CUES), -1
    ),
    "context_unsupported": lambda span: F.when(_lacks_evidence(span), -1),
}
# Extra features, unused by the labeling functions, that help the classifier when the votes are inconclusive.
FEATURE_FUNCTIONS: dict[str, Callable[[Column], Column]] = {
    "long": lambda span: F.length(span["value"]) >= 20,
    "grouped": lambda span: span["value"].rlike(r"\d[ ().-]+\d"),
    "assigned": lambda span: span["before"].rlike(r"""[:=]\s*["']?$"""),
    "opens_sentence": lambda span: span["before"].rlike(r"(^|[.!?\n])\s*$"),
    "ends_clause": lambda span: span["after"].rlike(r"^([.,;!?\n]|$)"),
}


def find_candidates(text: Column) -> Column:
    """Return an array of candidate spans, ordered by kind and position, with their `votes` and features (`traits`).

    `start` and the exclusive `end` are code point offsets, and `valid` is the result of the kind's validator.
    """

    def with_signals(span: Column) -> Column:
        return F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "valid")],
            F.array(
                *[
                    F.coalesce(label_fn(span), F.lit(0))
                    for label_fn in LABELING_FUNCTIONS.values()
                ]
            ).alias("votes"),
            F.array(
                *[
                    feature_fn(span).cast("int")
                    for feature_fn in FEATURE_FUNCTIONS.values()
                ]
            ).alias("traits"),
        )

    return F.transform(
        F.flatten(
            F.array_compact(F.array(*[_find_matches(text, kind) for kind in PII_KINDS]))
        ),
        with_signals,
    )


def _find_matches(text: Column, kind: PiiKind) -> Column:
    """Return the leftmost non-overlapping matches, or null. Offsets are prefix sums of match and gap lengths."""

    def build_span(value: Column, end: Column, before: Column, after: Column) -> Column:
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            (
                kind.is_valid(value) if kind.is_valid else F.lit(None).cast("boolean")
            ).alias("valid"),
            (value.rlike(kind.listed) if kind.listed else F.lit(False)).alias("listed"),
            _follows_cue(before, kind.cues).alias("cued"),
        )

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span_at(end: Column, i: Column) -> Column:
            before = F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            after = F.substring(gaps[i + 1], 1, 1)
            return build_span(matches[i], end, before, after)

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_span_at)

    def to_spans(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
            ),
        )

    return F.when(
        text.rlike(kind.needs),
        bind_once(F.regexp_extract_all(text, F.lit(kind.pattern), 0), to_spans),
    )
