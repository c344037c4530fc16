"""PII kind definitions: candidate patterns, validators, gazetteers and context words.

Patterns use possessive quantifiers and match only from the start of a run of their characters. They
find the same matches as their backtracking equivalents, but in linear time and without recursion,
so they are safe on text of any length.

Lookarounds are still evaluated at every character, so each kind also has a ``marker`` prefilter.
This is cheaper to evaluate because it is a literal or starts with a single character class.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimlens.llm.columns import any_word_pattern

# Gazetteers. Common given names and surnames in English, German, French and Spanish.
NAMES = """
    James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Paul Peter
    Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Jane Alice
    Hans Klaus Stefan Wolfgang Jürgen Lukas Anna Ursula Monika Sabine Julia Laura
    Jean Pierre Michel Jacques François Marie Nathalie Isabelle Sophie Camille
    José Antonio Manuel Francisco Juan Carlos Javier María Maria Carmen Lucía
    Smith Johnson Williams Jones Miller Davis Wilson Anderson Taylor Moore Jackson Doe
    Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker
    Martin Bernard Dubois Durand Dupont Moreau García Garcia Rodríguez González López Martínez Pérez
""".split()
# Words indicating that a capitalised phrase names an organisation, a place or a legal text.
NON_PERSON_WORDS = """
    Inc Ltd GmbH Company Corporation University College School Institute Foundation Hospital Museum
    Airport Bridge City County Island Lake Mount Park River Saint San License Licence Act Award
""".split()
STREET_TYPES = "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court Terrace Square".split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info eu uk de fr es ch ca au".split()
IBAN_COUNTRY_CODES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
# Capitalised words that often precede a name but are not part of it.
SENTENCE_OPENERS = (
    "Ask Call Contact Dear Email From Hello Hi Meet Thanks The To When With".split()
)
# Negative context words: the number or name that follows does not identify a person.
COUNTER_CUES = (
    "version release build order invoice ticket serial part isbn sku chapter".split()
)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, with a ``pattern`` that matches candidate spans and rules for scoring them.

    ``check`` validates a span's digits, ``shape`` matches its most distinctive format, and
    ``listed`` matches gazetteer entries within it. ``cues`` are context words that precede it; for
    an ``ambiguous`` kind, a missing cue counts against the span. Only texts that pass the
    ``marker`` prefilter are searched, so it must have no false negatives.
    """

    name: str
    pattern: str
    cues: tuple[str, ...]
    marker: Callable[[Column], Column]
    has_digits: bool = True
    check: Callable[[Column], Column] | None = None
    shape: str | None = None
    listed: str | None = None
    ambiguous: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_valid_card_number(value: Column) -> Column:
    """Return whether the value has 16 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    terms = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        terms, F.lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return F.length(digits).between(16, 19) & (checksum % 10 == 0)


def _is_valid_iban(value: Column) -> Column:
    """Return whether an IBAN passes the mod-97 check, with letters mapped to 10 through 35."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1


_EMAIL_CONTEXT_WORDS = ("email", "e-mail", "mail", "contact", "write to", "reach")
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_KNOWN_TLD_PATTERN = any_word_pattern(TOP_LEVEL_DOMAINS) + "$"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot )"
_NAME_PATTERN = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.? "
# Same as _TITLE_PATTERN, but starting at the title's second letter.
_TITLE_SUFFIX_PATTERN = (
    rf"(?:{'|'.join(title[1:] for title in TITLES)})(?<={'|'.join(TITLES)})\.? "
)
# Matches a standalone number that is not a prefix or suffix of a longer one.
_STANDALONE_NUMBER_TEMPLATE = (
    r"(?=[0-9(])(?<![\w+.(/-])(?<![0-9)] )(?:{})(?![\w/-]|[ .][0-9])"
)

# Matches of these kinds that pass validation are always PII, regardless of labeler votes.
CERTAIN_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CONTEXT_WORDS,
        marker=lambda text: text.contains("@"),
        has_digits=False,
        shape=r"^[A-Za-z].*\.[A-Za-z]{2,}$",
        listed=_KNOWN_TLD_PATTERN,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        ("ip", "address", "host", "client", "login"),
        marker=lambda text: text.rlike(r"[0-9]\.[0-9]++\.[0-9]"),
        check=_has_valid_octets,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
        marker=lambda text: text.rlike("[0-9](?:[ -]?[0-9]){15}"),
        check=_is_valid_card_number,
        shape=r"^[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}$",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CONTEXT_WORDS,
        marker=lambda text: text.contains("+"),
        check=lambda value: F.length(_extract_digits(value)).between(8, 15),
        shape=r"^\+[0-9]{1,3}[ -]",
    ),
)

# Matches of these kinds are accepted or rejected by the span classifier.
HEURISTIC_PII_TYPES = (
    PiiKind(
        "spelled_email",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?: ?[\[(]at[\])] ?| at (?=[a-z0-9.-]++{_OBFUSCATED_DOT_PATTERN}))"
        rf"[a-z0-9-]++(?:(?:{_OBFUSCATED_DOT_PATTERN}|\.)[a-z0-9-]++)++",
        _EMAIL_CONTEXT_WORDS,
        # A bracketed "at", or the word "dot".
        marker=lambda text: text.rlike(r"[\[(Dd](?i:at[\])]|ot[\]) ])"),
        has_digits=False,
        shape=r"(?i)[\[(]at[\])]",
        listed=_KNOWN_TLD_PATTERN,
    ),
    PiiKind(
        "local_phone",
        _STANDALONE_NUMBER_TEMPLATE.format(
            r"(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
        ),
        _PHONE_CONTEXT_WORDS,
        marker=lambda text: text.rlike("[0-9][ .-][0-9]{4}"),
        shape=r"^(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
        ambiguous=True,
    ),
    PiiKind(
        "national_id",
        _STANDALONE_NUMBER_TEMPLATE.format(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        ("ssn", "social security", "passport", "tax id", "national id"),
        marker=lambda text: text.rlike("[0-9][0-9][ -]?[0-9]{4}"),
        shape=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
        ambiguous=True,
    ),
    PiiKind(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        ("iban", "account", "konto", "compte", "cuenta"),
        marker=lambda text: text.rlike("[A-Z][A-Z][0-9]{2}"),
        check=_is_valid_iban,
        listed=f"^(?:{'|'.join(IBAN_COUNTRY_CODES)})",
    ),
    PiiKind(
        "birth_date",
        _STANDALONE_NUMBER_TEMPLATE.format(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
        ),
        ("born", "birth", "birthday", "dob", "geboren", "naissance", "nacimiento"),
        marker=lambda text: text.rlike("[0-9][./-][0-9]{1,2}[./-][0-9]"),
        ambiguous=True,
    ),
    PiiKind(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}",
        ("address", "lives at", "live at", "ship to", "deliver to"),
        marker=lambda text: text.rlike(r"[0-9] \p{Lu}"),
        listed=any_word_pattern(STREET_TYPES),
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<![\p{{L}}0-9])(?!(?:{'|'.join(SENTENCE_OPENERS)}) )"
        rf"(?:{_TITLE_PATTERN}|{_NAME_PATTERN} (?:\p{{Lu}}\. )?){_NAME_PATTERN}(?: {_NAME_PATTERN})?",
        ("name is", "name:", "dear", "signed", "sincerely", "regards", "patient"),
        # A capitalised word or a title, followed by an uppercase letter.
        marker=lambda text: text.rlike(
            rf"\p{{Lu}}(?:\p{{Ll}}++ |{_TITLE_SUFFIX_PATTERN})\p{{Lu}}"
        ),
        has_digits=False,
        shape=f"^{_TITLE_PATTERN}",
        listed=any_word_pattern(NAMES),
    ),
)

KINDS = CERTAIN_KINDS + HEURISTIC_PII_TYPES
