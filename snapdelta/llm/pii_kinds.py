"""The kinds of personal data: how candidates are found, and what each labeler knows about them.

Patterns are Java regular expressions. Possessive repeats and look-behinds keep them linear in the text and off
the stack, however long a run of letters or digits is.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common values for the enumerable part of a span.
_TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it|nl|pl|ru|cn|jp|in|br|ca|au|ch|at|us"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[47]|3[0689]|35|6011|62|64[4-9]|65"
_CALLING_CODES = (
    "1|7|2[07]|3[0-469]|35[1-9]|4[013-9]|42[01]|5[1-8]|6[0-6]|8[1246]|9[0-58]|97[12]"
)
_IBAN_COUNTRIES = "AT|BE|CH|CZ|DE|DK|ES|FI|FR|GB|GR|IE|IT|LU|NL|NO|PL|PT|SE"
_KEY_PREFIXES = "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abps]-"
_STREET_TYPES = (
    "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place|Square|Way"
)
_GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emily|Emma|Fatima"
    "|Hans|James|Jane|Jean|Jennifer|John|Jos[eé]|Joseph|Juan|Julia|Klaus|Laura|Linda|Luis|Mar[ií]a|Marie|Mary|Michael"
    "|Mohammed|Olivia|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Susan|Thomas|Ursula|Wei|William"
)

# Context keywords that precede a PII span, and those that precede a non-PII identifier.
_EMAIL_KEYWORDS = "e-?mail|mailto|contact|write to|correo|courriel|kontakt"
_HOST_KEYWORDS = "ip|ipv[46]|host|client|server|address|login from"
_PHONE_KEYWORDS = (
    "phone|tel|telephone|telefon|tel[eé]fono|t[eé]l[eé]phone|mobile|cell|fax|call"
)
NON_PII_KEYWORDS = "version|release|build|commit|checksum|sha\\d*|md5|isbn|sku|order|invoice|serial|tracking|part|section"


class PiiKind(NamedTuple):
    """Detection rules for one kind of PII.

    `pattern` extracts candidates. A non-empty `hint` is a prefilter: only texts containing one of its characters are
    searched. `well_formed` is the regex labeler's strict validator, `listed` and `unlisted` are the positive and
    negative gazetteer patterns, and `cues` are the context labeler's keywords. For a `base` kind, a candidate is
    reported if and only if it is well-formed.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] | None = None
    listed: str | None = None
    unlisted: str | None = None
    base: bool = False


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]+", "")


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.rlike(f"^(?:{pattern})$")


def _is_card_number(span: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(span)), ""), to_luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(span)).between(13, 19), luhn_sum % 10 == 0
    ).otherwise(False)


def _is_iban(span: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


PII_KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_EMAIL_KEYWORDS,
        well_formed=F.isnotnull,
        listed=rf"(?i)\.(?:{_TOP_LEVEL_DOMAINS})$",
        unlisted=r"(?i)\.(?:png|jpe?g|gif|svg|js|css)$",
        base=True,
    ),
    PiiKind(
        "ip",
        hint=string.digits,
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        cues=_HOST_KEYWORDS,
        well_formed=_make_regex_validator(
            r"(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}"
        ),
        listed=r"^(?:[1-9][0-9]?|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
        unlisted=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        hint=string.digits,
        pattern=r"[0-9](?:[ -]?[0-9])++",
        cues="card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
        well_formed=_is_card_number,
        listed=f"^(?=.{{13}})(?:{_CARD_ISSUERS})",
        unlisted="^[01789]|^.{0,12}$",
        base=True,
    ),
    PiiKind(
        "phone",
        hint="+",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_KEYWORDS,
        well_formed=lambda span: F.length(_extract_digits(span)).between(9, 15),
        listed=rf"^\+(?:{_CALLING_CODES})",
        unlisted=r"^\+0",
        base=True,
    ),
    PiiKind(
        "local_phone",
        hint=string.digits,
        pattern=r"[(0-9](?<![0-9]{2})[0-9]{2,4}+\)?[ ./-][0-9]{3,4}+[ .-][0-9]{3,4}+(?![0-9])",
        cues=_PHONE_KEYWORDS,
        well_formed=_make_regex_validator(
            r"(?:\([2-9][0-9]{2}\) |[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}|\(?0[1-9].{9,}"
        ),
        listed=r"^\(",
    ),
    PiiKind(
        "ipv6",
        hint=":",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        cues=_HOST_KEYWORDS,
        well_formed=_make_regex_validator(r"(?:\w+:){7}\w+|(?:\w+:)+(?::\w+)+"),
        listed="^[23][0-9A-Fa-f]{3}:",
    ),
    PiiKind(
        "spelled_email",
        hint="[(",
        pattern=r"(?<![\w.+-])[\w.+-]++ ?[\[(](?i:at)[\])] ?[\w-]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[\w-]++)++",
        cues=_EMAIL_KEYWORDS,
        well_formed=lambda span: span.rlike(r"\W[A-Za-z]{2,12}$"),
        listed=rf"(?i)\W(?:{_TOP_LEVEL_DOMAINS})$",
    ),
    PiiKind(
        "ssn",
        hint="-",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="ssn|social security|taxpayer",
        well_formed=_make_regex_validator(
            r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"
        ),
    ),
    PiiKind(
        "iban",
        hint=string.digits,
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        cues="iban|account|konto|compte|cuenta",
        well_formed=_is_iban,
        listed=f"^(?:{_IBAN_COUNTRIES})",
    ),
    PiiKind(
        "secret",
        hint=string.digits,
        pattern=r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+[0-9][\w-]*+",
        cues="token|secret|key|apikey|password|passwd|bearer|credentials?",
        well_formed=lambda span: span.rlike("[0-9][A-Za-z]|^[A-Z]{4}")
        & (F.length(span) <= 256),
        listed=f"^(?:{_KEY_PREFIXES})",
        unlisted=r"^[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    ),
    PiiKind(
        "address",
        hint=string.digits,
        pattern=rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{_STREET_TYPES})(?!\p{{L}})",
        cues="address|lives at|living at|resides at|ship to|deliver to",
        listed=" (?:Street|Avenue|Road|Boulevard|Lane)$",
    ),
    PiiKind(
        "name",
        hint="",
        pattern=r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?: \p{Lu}\p{Ll}++){1,3}+",
        cues="mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señora?|name|dear|signed|patient",
        listed=f"(?:^| )(?:{_GIVEN_NAMES}) ",
        unlisted=f" (?:{_STREET_TYPES}|License|University|Company|Inc|Ltd)$",
    ),
)
