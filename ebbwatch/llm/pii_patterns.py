"""PII detection rules: a Java regular expression for each kind, and the lists of recognised names."""

from dataclasses import dataclass

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Chloé Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria Marie Mary
        Monika Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""",
    (
        "latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David François George Hans Henry
        Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Paul Pedro Peter
        Pierre Rahul Richard Robert Stefan Steven Thomas William""",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}
# Titles that precede a surname.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
# Gendered surname suffixes in Russian and Greek.
GENDERED_ENDING = "(?:[оеё]ва?|ина?|ский|ская|ος|ου|ης|ας|[ηα])$"
# Substitution alphabets: a character is replaced by one from the same alphabet.
HEX_ALPHABETS = ("0123456789", "abcdef")
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
CAPITALISED = (
    r"\p{Lu}(?:['’]\p{Lu}|\p{Ll}{1,2}\p{Lu})?\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
)
GIVEN_NAME = (
    "(?:"
    + "|".join(name for names in GIVEN_NAMES.values() for name in names.split())
    + ")"
)
# Treat a capitalised word as a surname if it follows a title or given name and an optional initial.
INTRODUCED_SURNAME = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,10}}+\.? \p{{Lu}}){WORD_START}(?:(?:{'|'.join(TITLES.split())})\.?|{GIVEN_NAME})"
    rf"(?: \p{{Lu}}\.)? (?!(?:{GIVEN_NAME}|{'|'.join(TITLES.split())}){WORD_END})({CAPITALISED}){WORD_END}"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = r"""(?<=[=:"']|[=:r] )(?<=(?i:(?:token|secret|password|passwd|key)["']? ?[=:] ?["']?|bearer ))"""
_ISSUER_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsur]_|sk-|[sp]k_(?:live|test)_|xox[abp]-)"


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII. A mention is a match of ``pattern`` that satisfies the ``context`` lookarounds.

    ``opening`` and ``ending`` match the format's fixed prefix and suffix, which are preserved in the surrogate.
    """

    name: str
    pattern: str
    context: str = ""
    opening: str | None = None
    ending: str | None = None


# If two kinds match the same text, the one listed first takes precedence.
PII_KINDS = (
    PiiKind(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        ending=r"\.\p{L}+$",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        opening="^[A-Z]{2}",
    ),
    PiiKind(
        "ipv4", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", context=r"(?=\d)(?<!\d\.)"
    ),
    PiiKind(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        context=r"(?=\d)(?<!\d\.)",
        opening=r"^\d",
    ),
    PiiKind("national_id", r"\d{3}-\d\d-\d{4}"),
    PiiKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        context=r"(?=[+(\d])",
        opening=r"^\+(?:\d{1,3}(?=\D)|\d)",
    ),
    PiiKind(
        "ipv6",
        rf"{_HEXTET}(?::{_HEXTET}){{7}}|{_HEXTET}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}",
        context=r"(?=[0-9A-Fa-f]{4}:)(?=[A-Fa-f:]{0,38}\d)",
    ),
    PiiKind(
        "api_key",
        rf"{_ISSUER_PREFIX}[\w-]{{16,512}}",
        context=r"(?=[Agpsx])(?=[a-z_-]{0,64}+[A-Z\d])",
        opening=f"^{_ISSUER_PREFIX}",
    ),
    PiiKind("given_name", GIVEN_NAME, context=r"(?=\p{Lu}\p{Ll})"),
    PiiKind("surname", CAPITALISED, ending=f"(?<=...){GENDERED_ENDING}"),
    PiiKind(
        "secret",
        r"[\w+/][\w+/.-]{6,2046}[\w+/]",
        context=rf"{_SECRET_LABEL}(?=[A-Za-z_+/.-]{{0,64}}\d)",
    ),
)
