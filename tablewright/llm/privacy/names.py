"""Reference data for personal names, street types and per-script letter groups."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

# Common given names by script and gender. A name is replaced with another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): """
        Alice Anna Carmen Claire Elena Elizabeth Emily Emma Isabel Jane Jennifer Julia Laura Linda
        Lucia Maria Marie Mary Olivia Patricia Sabine Sarah Sophie Susan""",
    ("latin", "male"): """
        Andrew Antonio Carlos Charles Daniel David George Jacques James John Joseph Juan Klaus Luis
        Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William""",
    ("cyrillic", "female"): """
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия""",
    ("cyrillic", "male"): """
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей""",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Μιχάλης Νίκος Χρήστος",
}

# Honorifics that indicate a surname follows.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Particles that may precede a surname. They are not identifying, so they are preserved.
PARTICLES = ("da", "de", "de la", "del", "di", "du", "van", "van den", "van der", "von")

# Street address suffixes, which are also preserved.
STREET_TYPES = "Ave Avenue Blvd Boulevard Lane Rd Road St Street Terrace"

# Surname suffixes that are preserved because they indicate gender.
GENDERED_SUFFIXES = "ová ova ska ski ая ев ева ий ин ина ов ова ας ης ος ου"

# Latin, Cyrillic and Greek vowels and consonants. A letter is replaced with one from its group.
LETTER_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)


def build_given_name_lists(
    custom_names: Iterable[tuple[str, str, str]] = (),
) -> list[list[str]]:
    """Group ``GIVEN_NAMES`` and (name, gender, script) rows into lists of interchangeable names.

    Custom rows override the gender and script of built-in names. Names with multiple genders are
    grouped separately.
    """
    spellings = defaultdict(set)
    categories = defaultdict(set)
    for name, gender, script in custom_names:
        if name := (name or "").strip():
            spellings[name.lower()].add(
                name.title() if name.islower() or name.isupper() else name
            )
            categories[name.lower()].add((str(script).lower(), str(gender).lower()))
    for category, names in GIVEN_NAMES.items():
        for name in names.split():
            spellings[name.lower()].add(name)
            categories.setdefault(name.lower(), {category})
    name_lists = defaultdict(list)
    for name in sorted(spellings):
        name_lists[frozenset(categories[name])] += sorted(spellings[name])
    return list(name_lists.values())
