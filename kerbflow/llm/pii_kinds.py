"""PII type definitions: candidate patterns, validators, gazetteers and context keywords.

Patterns use Java regex syntax. They use possessive quantifiers and match only from the start of a run, so even a
million consecutive digits or letters take linear time and do not overflow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from kerbflow.llm.arrays import bind


def _one_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common names in English, German, French and Spanish, street types, and public prefixes and suffixes.
GIVEN_NAMES = _one_of("""
    Alice Ana Andreas Andrew Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Christopher Claire Daniel David
    Elizabeth Emily Emma George Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Joseph José Juan Julia
    Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Margaret Maria Marie Mary María Matthew Michael Michel Monika
    Nathalie Nicolas Olivia Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""")
SURNAMES = _one_of("""
    Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González Harris
    Hernández Hoffmann Jackson Johnson Jones Lee Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez
    Rodríguez Schmidt Schneider Smith Sánchez Taylor Thompson Wagner Weber White Williams Wilson
""")
TITLES = _one_of(
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra"
)
STREET_TYPES = _one_of(
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
TOP_LEVEL_DOMAINS = _one_of(
    "at au be biz br ca ch cn co com de edu es eu fr gov in info io it jp mx net nl org pl ru se uk us"
)
CALLING_CODES = _one_of(
    "1 7 20 27 30 31 32 33 34 35 36 39 41 42 43 44 45 46 47 48 49 52 54 55 61 64 65 81 82 86 90 91"
)
CARD_PREFIXES = _one_of(
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
)
IBAN_COUNTRIES = _one_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE")
KEY_PREFIXES = _one_of(
    "AIza AKIA ASIA gho_ ghp_ ghs_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
)

# Context keywords indicating that the following number or code is not PII.
NON_PII_CONTEXT_PATTERN = _one_of("""
    build checksum commit digest doi hash invoice isbn md5 order release revision section serial sha1 sha256 sku uuid
    version
""")
# Common placeholder values.
PLACEHOLDER_PATTERN = r"^(?:127\.0\.0\.1|255\.255\.255\.\d+|\W*+(\w)(?:\1|\W)*+)$"

_PHONE_CONTEXT_PATTERN = _one_of(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_EMAIL_CONTEXT_PATTERN = _one_of("contact correo courriel email mail mailto write")
_NEVER_MATCH = "(?!)"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+"
_IPV4_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type.

    ``pattern`` extracts leftmost, non-overlapping candidates from texts that contain a character in ``needs``.
    ``check`` is a checksum or range validator. If ``certain`` is set, a candidate that passes it is a *base* span,
    which is reported regardless of labeler votes. ``usual`` (the standard format) and ``known`` (a gazetteer) are
    matched against the candidate, and ``cues`` (context keywords) against the text immediately before it.
    """

    name: str
    pattern: str
    needs: str | None
    cues: str
    usual: str = _NEVER_MATCH
    known: str = _NEVER_MATCH
    check: Callable[[Column], Column] | None = None
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_sum(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        weighted = transform(
            reversed_digits, lambda digit, index: digit * (1 + index % 2)
        )
        return aggregate(
            weighted,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )

    return bind(
        _extract_digits(value),
        lambda d: when(length(d).between(12, 19), luhn_sum(d) % 10 == 0).otherwise(
            False
        ),
    )


def _is_iban(value: Column) -> Column:
    rotated = regexp_replace(regexp_replace(value, " ", ""), "^(.{4})(.*)$", "$2$1")
    numbers = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_EMAIL_CONTEXT_PATTERN,
        usual=r"^\w[^@]{0,63}@.{1,200}\.[A-Za-z]{2,24}$",
        known=rf"(?i)\.{TOP_LEVEL_DOMAINS}$",
        check=lambda value: lit(True),
        certain=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="0-9",
        cues=_one_of("address client host ip ipv4 login"),
        usual=r"^\d{2,3}(?:\.\d{1,3}){3}$",
        check=lambda value: value.rlike(rf"^(?>{_IPV4_OCTET}\.){{3}}{_IPV4_OCTET}$"),
        certain=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="0-9",
        cues=_one_of("amex card carte kreditkarte mastercard tarjeta visa"),
        usual=r"^(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})$",
        known=rf"^(?={CARD_PREFIXES})(?:\d[ -]?){{14,16}}$",
        check=_is_card_number,
        certain=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="0-9",
        cues=_PHONE_CONTEXT_PATTERN,
        usual=r"^\+\d{1,3}(?:[ .-]\(?\d{1,8}\)?){2,5}$",
        known=rf"^\+{CALLING_CODES}(?:\D{{0,2}}\d){{7,14}}$",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
        certain=True,
    ),
    PiiType(
        "phone",
        r"(?<![\w+.-])(?<!\d )"
        r"(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ /.-]\d{2,8}){1,4})(?!\w|[.-]\d)",
        needs="0-9",
        cues=_PHONE_CONTEXT_PATTERN,
        usual=r"^(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}$",
    ),
    PiiType(
        "email",
        r"(?<![\w.+-])[\w.+-]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8}",
        needs=r"\[(",
        cues=_EMAIL_CONTEXT_PATTERN,
        usual=r"[\[(]dot[\])]",
        known=rf"(?i)\W{TOP_LEVEL_DOMAINS}$",
    ),
    PiiType(
        "ssn",
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
        needs="0-9",
        cues=_one_of("security ssn"),
        usual=r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
    ),
    PiiType(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        needs="0-9",
        cues=_one_of("account compte cuenta iban konto"),
        known=f"^{IBAN_COUNTRIES}",
        check=_is_iban,
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{20,}+",
        needs="0-9",
        cues=_one_of("apikey bearer key passwd password secret token"),
        usual=r"^(?:\p{XDigit}{32,64}|(?=.*[a-z])(?=.*[A-Z])\w{32,100})$",
        known=f"^{KEY_PREFIXES}",
    ),
    PiiType(
        "birth_date",
        r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d?([./])\d\d?\1\d{4})(?!\w|[./-]\d)",
        needs="0-9",
        cues=_one_of(
            "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance"
        ),
    ),
    PiiType(
        "address",
        rf"(?<![\w.+-])\d{{1,5}}(?: {_CAPITALISED_WORD}){{1,3}} {STREET_TYPES}(?!\p{{L}})",
        needs="0-9",
        cues=_one_of("address live lives resides ship"),
        known=f"{STREET_TYPES}$",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?:{TITLES}\.?|{GIVEN_NAMES})(?: {_CAPITALISED_WORD}){{1,2}}(?!\p{{L}})",
        needs=None,
        cues=_one_of("contact dear name nom nombre patient regards signed sincerely"),
        usual=rf"^{TITLES}\. ",
        known=rf"{GIVEN_NAMES} (?:\S+ )?{SURNAMES}(?!\p{{L}})|^{TITLES}\.? (?:\S+ )?{SURNAMES}(?!\p{{L}})",
    ),
)
