"""Synthetic labelled sentences for the starter PII tagger, including hard negatives."""

import random
import re
import string
from collections.abc import Iterator

from farehouse.llm.pii_patterns import Span, extract_digits, iban_remainder, passes_luhn
from farehouse.llm.pii_segments import GIVEN_NAMES, SPEECH_VERBS, STREET_WORDS, TITLES

# Each format is (PII kind, context prefixes, value templates). ``#`` is a decimal digit, ``%`` a
# hex digit, and a name in braces a placeholder for ``_fill_template``. The kind "" marks negative
# examples, and "speaker" is a name that can only be identified by the speech verb after it.
_DATE_TEMPLATES = (
    "{year}-0#-1#|1#/0#/{year}|2#.0#.{year}|1# {Word} {year}|{Word} 1#, {year}"
)
_FORMATS = [
    (
        "email",
        "||mail|write to|contact:",
        "{word}@{word}.com|{word}.{word}##@{word}#.{word}.org|{word}.##@{word}#.{word}.com"
        "|{word} [at] {word} [dot] com|{word}(at){word}.net|{word}.{word} (at) {word}.org",
    ),
    (
        "email",
        "||mail|write to|contact:",
        "{word} at {word} dot com|{word}.{word} at {word} dot org",
    ),
    (
        "ip",
        "||from|host",
        "{byte}.{byte}.{byte}.{byte}|2001:db8:%%%%::%%#|fe80::%%%%:%%%:#%%%"
        "|2001:0db8:%%%%:%%%%:%%%%:%%%%:%%%%:%%%#",
    ),
    (
        "card",
        "||card|paid with",
        "4###############|5### #### #### ####|4###-####-####-####|37## ###### #####"
        "|34#############",
    ),
    (
        "phone",
        "|||call|phone:|tel.",
        "+1 (###) ###-####|+## ## #### ####|+###########|(###) ###-####|###-###-####|###.###.####"
        "|1-800-###-####|0# ## ## ## ##",
    ),
    (
        "phone",
        "call|phone:|tel.|fax|mobile",
        "###-####|0## #######|##########|### ### ####",
    ),
    ("ssn", "|SSN|ssn:|social security number", "###-##-####"),
    (
        "iban",
        "|IBAN|account",
        "DE00##################|DE00 #### #### #### #### ##|GB00 BANK #### #### #### ##"
        "|NL00BANK##########|ES00 #### #### #### #### ####",
    ),
    ("birth_date", "born|born on|DOB:|date of birth:|birthday", _DATE_TEMPLATES),
    (
        "name",
        "{Title}|{Title}.|Dear|my name is|Name:",
        "{Word} {Word}|{Given} {Word}|{Word}",
    ),
    ("name", "||by|with", "{Given} {Word}"),
    ("speaker", "||as", "{Word} {Word}"),
    (
        "address",
        "||at|lives at",
        "{count} {Word} {Street}|{count} {Word} {Word} {Street}",
    ),
    ("", "|on|since|updated", _DATE_TEMPLATES),
    (
        "",
        "|Version|version|License, Version|CC BY-SA|Public License, version",
        "#.#|#|#.##.#|v#.#.#",
    ),
    (
        "",
        "order|invoice|ISBN|serial|ticket",
        "##########|###-###-####|978-#-##-######-#|###-####",
    ),
    (
        "",
        "||number",
        "################|#### #### #### ####|#########|############|###############",
    ),
    (
        "",
        "||at",
        "{byte}.3##.{byte}.9##|9##.{byte}.{byte}.{byte}|#.#.#.#.#|1#:##|1#:##:##|@{word}",
    ),
    (
        "",
        "|about|in|page",
        "{count}|{year}|{year}-{year}|$#,###.##|##.#|{count} {Word}|##-##",
    ),
    (
        "",
        "||",
        "{count} {Word} {Word}|{count} {count} {count} {count}|{word}#|{word} @ {count}",
    ),
    (
        "",
        "|token =|key",
        '"{hash}"|{hash}|password={hash}|AKIA#{WORD}#{WORD}|{WORD}-####',
    ),
    (
        "",
        "||the|by|at",
        "{Word} {Word}|{Word} {Word} {Word}|{WORD} {WORD} {WORD}|{WORD} {Word}",
    ),
    (
        "",
        "||{word}|{Word}.",
        "{Word}|{Word}. {Word}|{word} at {word} {word} {word}|{word} at {word}. {Word}"
        "|{word} {verb}|{Word} {verb}|{word} dot {word}|{word}*** at&&& {word}.$$$ {Word}",
    ),
    (
        "",
        "|{word}|{Word}|{word} {word}",
        "{word} at {word}|{word} at at {word}|{word} {word} at {word}|at {word} at {word} {word}"
        "|{word} at {word}, {word} {word}|{word} {word} {word} {word} {word}",
    ),
    (
        "",
        "|{word}.|{word}.***",
        "{Street}|{Street} {word}|{Street}$$$|{Street}.&&&|{Word}***",
    ),
]


def generate_labelled_sentences(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` (text, PII spans) pairs, deterministically for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind, prefixes, formats = rng.choice(_FORMATS)
            filler = rng.choice(
                ["", "{word}", "{Word}", "{word} {word},", "{word}.", "{word} |"]
            )
            prefix = (
                f"{filler or '{word}' * bool(text)} {rng.choice(prefixes.split('|'))}"
            )
            text += "".join(f"{word} " for word in _fill_template(prefix, rng).split())
            value = _with_checksum(
                kind, _fill_template(rng.choice(formats.split("|")), rng)
            )
            if kind == "speaker":
                spans.append(Span("name", len(text), len(text) + len(value)))
                value += _fill_template(" {verb}", rng)
            elif kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            endings = [
                "",
                ".",
                ", {word}",
                " {word} {word}",
                ". {Word} {word}",
                " | {word}",
            ]
            endings += [" {Word}"] * (kind != "name")
            text += f"{value}{_fill_template(rng.choice(endings), rng)} "
        yield text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice("0123456789abcdef"),
        "{word}": random_word,
        "{Word}": lambda: random_word().title(),
        "{WORD}": lambda: random_word().upper(),
        "{Title}": lambda: rng.choice(TITLES),
        "{Given}": lambda: rng.choice(GIVEN_NAMES),
        "{Street}": lambda: rng.choice(STREET_WORDS),
        "{verb}": lambda: rng.choice(SPEECH_VERBS),
        "{byte}": lambda: rng.randrange(256),
        "{count}": lambda: int(10 ** rng.uniform(0, 4)),
        "{year}": lambda: rng.randint(1930, 2025),
        "{hash}": lambda: rng.randbytes(rng.choice([9, 16, 20])).hex(),
    }
    return re.sub(r"[#%]|\{\w+\}", lambda match: str(generators[match[0]]()), template)


def _with_checksum(kind: str, value: str) -> str:
    """Give cards and IBANs valid checksums, and make long non-PII numbers fail the Luhn check."""
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    if kind in ("card", "") and value[-1].isdigit() and len(extract_digits(value)) > 12:
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            v for v in candidates if passes_luhn(extract_digits(v)) == (kind == "card")
        )
    return value
