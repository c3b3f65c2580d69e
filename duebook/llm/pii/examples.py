"""Synthetic training sentences, since real PII can rarely be retained as training data.

Each sentence contains fake PII or similar-looking hard negatives, with or without a preceding cue
word. A corpus with its own labelled spans can replace or supplement these examples.
"""

import random
import re
import string
from collections.abc import Iterator

from duebook.llm.pii.candidates import CUES
from duebook.llm.pii.formats import Span, iban_remainder, passes_luhn

Example = tuple[str, list[Span]]

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H a hex digit,
# W a word and ? a check digit.
_PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W##@W.W.de",
        "Wé.W@W.fr",
        "W [at] W [dot] com",
        "W(at)W.net",
        "W.W[at]W(dot)es",
        "W @ W.com",
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "2HHH:HHH:HHHH::HHH:HHHH",
        "fe80::HHHH:HHHH",
        "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
    ),
    "card": (
        "4##############?",
        "5### #### #### ###?",
        "4###-####-####-###?",
        "37## ###### ####?",
        "4###.####.####.###?",
        "4###########?",
        "6011###########?",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-800-###-####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N## / #######",
        "0N## ######",
        "+N# ### ######",
        "+1 (N##) N##-####",
        "+N# #### ####",
        "00N# ### #######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE?? #### #### #### #### ##",
        "FR?? #### #### #### #### #### ###",
        "ES??" + "#" * 20,
        "GB??BARC##############",
        "BE?? #### #### ####",
    ),
}

# These count as PII only after a matching cue word. The card templates model mistyped numbers.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4###############", "5### #### #### ####"),
    "phone": ("N#########", "N##-####", "0##########", "6## ### ###"),
    "ssn": ("#########", "### ## ####"),
}

# Dates, times, ranges, amounts, ISBNs, part numbers, versions, file names and device identifiers.
_NON_PII_TEMPLATES = (
    "20##-0N-1#",
    "1#.0N.19##",
    "0N/2#/20##",
    "20##-0N-2# 1#:3#:4#",
    "1#:2#:5#",
    "19##-20##",
    "N.###.###",
    "N# ### ###",
    "N.###.###.###",
    "N###.####",
    "N.########",
    "978-#-###-#####-#",
    "978##########",
    "#######",
    "########",
    "############",
    "###-#######-#######",
    "## ## ## ##",
    "19## 19## 20## 20##",
    "# ## # ### ## #",
    "1#.#.#####.###",
    "W@N.#.##",
    "W@N.##",
    "HH:HH:HH:HH:HH:HH",
    "AB##CDEF####GK##",
    "XL############",
)

_FILLER_WORDS = "the a of to and is was for with on at my your our please see from by number no".split()


def invented_examples(count: int = 4_000, seed: int = 0) -> Iterator[Example]:
    """Yield ``count`` synthetic sentences with ground-truth spans, deterministic for a ``seed``."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = "", []
        for _ in range(rng.choice((1, 1, 2))):
            kind, cue, template = _sample_scenario(rng)
            text += "".join(f"{_random_filler(rng)} " for _ in range(rng.randrange(5)))
            if cue:
                text += rng.choice((cue, cue.title(), cue.upper())) + rng.choice(
                    (" ", ": ")
                )
                text += "".join(
                    f"{_random_filler(rng)} " for _ in range(rng.choice((0, 0, 1, 2)))
                )
            opening, closing = rng.choice((("", ""),) * 8 + ("()", '""', "<>"))
            value = _fill_template(template, rng)
            if kind:
                spans.append(
                    Span(kind, len(text + opening), len(text + opening + value))
                )
            text += (
                opening
                + value
                + closing
                + rng.choice((" ", " ", ". ", ", ", "\n", "! "))
            )
        yield rng.choice((text.rstrip(), text + _random_filler(rng))), spans


def _sample_scenario(rng: random.Random) -> tuple[str | None, str | None, str]:
    """Sample a PII kind (None for a negative example), an optional cue word and a template."""

    def sample_cue(kind: str, probability: float) -> str | None:
        return rng.choice(CUES[kind].split()) if rng.random() < probability else None

    draw = rng.random()
    if draw < 0.45:
        kind = rng.choice([*_PII_TEMPLATES, "phone", "phone"])
        return kind, sample_cue(kind, 0.5), rng.choice(_PII_TEMPLATES[kind])
    if draw < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_TEMPLATES))
        template = rng.choice(_AMBIGUOUS_TEMPLATES[kind])
        return (
            (kind, sample_cue(kind, 1), template)
            if draw < 0.57
            else (None, sample_cue("other", 0.5), template)
        )
    return None, sample_cue("other", 0.4), rng.choice(_NON_PII_TEMPLATES)


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: rng.choice(string.hexdigits[:16]),
        "W": lambda: _random_word(rng),
    }
    value = re.sub("[#NOHW]", lambda match: generators[match[0]](), template)
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    if "?" in value:
        return next(
            filter(passes_luhn, (value.replace("?", digit) for digit in string.digits))
        )
    return value


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: random.Random) -> str:
    return rng.choice(_FILLER_WORDS) if rng.random() < 0.6 else _random_word(rng)
