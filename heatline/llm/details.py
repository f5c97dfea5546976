"""Candidates for names, addresses, account numbers, national phone numbers and tokens, with labelers for each.

The word lists are defaults: a caller with better ones for their corpus passes their own.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

#: Common given names in English, French, German and Spanish that are no everyday words.
GIVEN_NAMES = frozenset("""
Adam Ahmed Alejandro Alexander Alice Amelia Amy Ana Andrea Andrew Anna Anne Antoine Antonio Barbara Beatriz Benjamin Brian Camille Carlos Carmen
Caroline Catherine Charles Charlotte Chloe Christian Christine Claire Claudia Daniel David Deborah Diego Elena Elizabeth Emily Emma Eric Fatima
Felix Fernando Francisco François Friedrich Gabriel George Hannah Hans Heinrich Helen Henry Isabel Isabelle Jacques James Javier Jean Jennifer
Jessica John Jonas José Joseph Juan Julia Julien Karen Karl Katharina Kevin Klaus Laura Léa Linda Lisa Louis Louise Lucas Lucía Luis Manuel Marc
Margaret María Maria Marie Martin Matthew Maximilian Michael Michel Miguel Mohamed Nancy Natalia Nicolas Nicole Olivia Pablo Patricia Paul Pedro
Peter Philippe Pierre Rachel Rebecca Richard Robert Samuel Sandra Sarah Sebastian Sofia Sophie Stefan Stephen Susan Thomas Ursula Victor William Wolfgang
""".split())
#: Large towns of countries where these languages are spoken.
PLACES = frozenset("""
Barcelona Berlin Bogotá Bordeaux Boston Brussels Buenos Chicago Cologne Dallas Denver Dublin Düsseldorf Edinburgh Frankfurt Geneva Glasgow Hamburg
Houston Köln Leeds Leipzig Lille Lima Liverpool London Lyon Madrid Málaga Manchester Marseille Melbourne Miami Montréal München Munich Nantes Nice
Paris Philadelphia Phoenix Santiago Seattle Sevilla Stuttgart Sydney Toronto Toulouse Valencia Vancouver Vienna Washington Wien Zaragoza Zürich
""".split())
#: Words inside a group of capitalised words that make it an organisation, a work or a place.
NOT_PEOPLE = frozenset("""
Academy Agency Airport Apache Association Avenue Bank Bridge Church City College Commons Company Council County Court Creative Foundation General
Group Hospital House Inc Institute International Island Lake License Licence Limited Ltd Museum National North Park Press Prize Public River Road
School Society Software South Square State States Station Street Team Union United University Valley West
""".split())
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"

CAPITAL = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
PATTERNS = {
    "iban": re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?![A-Za-z0-9])|(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])"),
    "token": re.compile(r"(?<![A-Za-z0-9-])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9-])"),
    "national_phone": re.compile(r"(?<![0-9+.,/-])(?<![0-9] )0[0-9](?:(?:[ .][0-9]{2}){4}|[0-9]{1,3}[ /-][0-9]{3,4} ?[0-9]{3,4})(?![0-9])"),
    "address": re.compile(
        rf"(?<![0-9])[0-9]{{1,5}}[a-z]?,? (?:(?:{CAPITAL} ){{1,3}}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Terrace)\b|(?:rue|avenue|boulevard|place|quai) (?:(?:de|du|des|la|le) ){{0,2}}{CAPITAL})"
        rf"|(?:{CAPITAL}[ -]?(?:straße|strasse|Straße|weg|platz|allee|gasse)|(?:Calle|Avenida|Plaza|Paseo) (?:(?:de|del|la) ){{0,2}}{CAPITAL}(?: {CAPITAL})?,?) [0-9]{{1,4}}(?![0-9])"
    ),
    "name": re.compile(rf"\b(?:(?:{TITLES})\.? {CAPITAL}(?:[ -]{CAPITAL}){{0,2}}|{CAPITAL}(?: [A-Z]\.)?(?:[ -]{CAPITAL}){{1,3}})"),
}
KINDS = tuple(PATTERNS)
TITLE = re.compile(rf"(?:{TITLES})\.? ")
WORD = re.compile(r"[^\W_]+")

#: Lower-case words shortly before a span that speak for it, and against it.
FOR = {
    "iban": "iban account konto compte cuenta bank transfer", "token": "token key secret password apikey auth bearer session credential",
    "national_phone": "tel telephone phone call fax mobile cell telefon téléphone teléfono handy", "address": "address live lives lived at in adresse dirección wohnt habite vive",
    "name": "name contact signed by from author dear born nom nombre von",
}
AGAINST = {
    "iban": "order part serial model", "token": "commit build version device revision", "national_phone": "isbn order part serial figure page", "address": "page chapter figure section",
    "name": "the a an der die das le la les el los",
}


@dataclass(frozen=True)
class Gazetteers:
    """Word lists that vote on names and addresses."""

    given_names: frozenset[str] = GIVEN_NAMES
    places: frozenset[str] = PLACES


def passes_mod_97(iban: str) -> bool:
    """The check digits of an international account number."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def merged(spans: Iterable[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the parts of a text that ``spans`` cover, ascending."""
    starts, ends = [], []
    for a, b in sorted(spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    return starts, ends


def _votes(kind: str, text: str, start: int, end: int, titled: bool, lists: Gazetteers) -> list[int]:
    """As for other candidates: five labelers with 2 (personal), 1 (not) or 0 (no vote), then two facts of the shape."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    near, words = {w.lower() for w in WORD.findall(before)[-3:]}, WORD.findall(span)
    known = form = 0
    if kind == "name":
        known = 2 if words[0] in lists.given_names or titled else 1
        form = 1 if NOT_PEOPLE & set(words) or len(set(words)) < len(words) else 0
    elif kind == "address":
        known = 2 if lists.places & set(WORD.findall(text[end : end + 40])) else 0
        form = 2  # a street's name beside a number
    elif kind == "iban":
        form = 2 if passes_mod_97(span) else 1
        known = form  # the check digits leave one chance in 97
    else:
        form = 2 if len(set(span)) > 4 else 1
    return [
        known, 2 if near & set(FOR[kind].split()) else 0, 1 if near & set(AGAINST[kind].split()) else 0, 2 if before.rstrip("\"' ")[-1:] in ("=", ":") else 0, form,
        min(2, len(words) // 2), int(titled),
    ]


def candidates(text: str, taken: Iterable[tuple[int, int]], lists: Gazetteers) -> Iterator[tuple[str, int, int, list[int]]]:
    """Spans outside those ``taken``, each with its kind and votes; none overlaps another."""
    taken = list(taken)
    for kind, pattern in PATTERNS.items():
        starts, ends = merged(taken)
        for m in pattern.finditer(text):
            start, end = m.span()
            titled = TITLE.match(text, start, end) if kind == "name" else None
            if titled:
                start = titled.end()
            elif kind == "name":  # the first word of a sentence may stand before the name
                start += next((w.start() for w in WORD.finditer(m[0]) if w[0] in lists.given_names and w.end() < len(m[0])), 0)
            before = bisect_right(starts, end - 1) - 1
            if before < 0 or ends[before] <= start:
                taken.append((start, end))
                yield kind, start, end, _votes(kind, text, start, end, bool(titled), lists)
