"""Synthetic annotated sentences for training when no labelled data is available.

All values are randomly generated. PII entities are embedded in filler text, with and without
context cues, alongside hard negatives such as dates, prices and version numbers.
"""

import re
import string
from collections.abc import Iterator
from random import Random

from streamlens.llm.privacy.patterns import Span, extract_digits, passes_luhn
from streamlens.llm.privacy.segments import GIVEN_NAMES, TITLES
from streamlens.llm.privacy.semi_crf import Example

# Template syntax: <...> marks the entity, # is a random digit, {name} is a field from
# _FIELD_GENERATORS, and (a|b) is a random choice.
_ENTITY_TEMPLATES = {
    "email": [
        "(||email: |mail |contact |to )<{word}(|.{word}|_{word}|.##|##|+{word})@{host}>",
        "(|email: |write to )<{word}(|.{word}) [at] {word} [dot] (com|org|net|de)>",
        "(|email: |write to )<{word}(|.{word})( (at) |(at)|[at]){word}.(com|org|net|fr)>",
    ],
    "ip": [
        "(|||from |IP |host |address )<{byte}.{byte}.{byte}.{byte}>",
        "(|from |IP |address )"
        "<{hex4}:{hex4}(:|:{hex4}:|:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}):{hex4}>",
    ],
    "card": [
        "(|||card |Visa |number: )<(################|#### #### #### ####|####-####-####-####)>",
        "(|card |Amex )<(3### ###### #####|3###-######-#####)>",
    ],
    "phone": [
        "(|||call |phone: )<(+# (###) ###-####|+## ## #### ####|+## ### #######|+###########)>",
        "(|call |phone: |tel. |fax )<((###) ###-####|###-###-####|###.###.####|0# ## ## ## ##)>",
        "(call|phone:|Phone|tel.|Tel:|mobile|Telefon) <(0### #######|0##########|###-####)>",
    ],
    "name": [
        "(||by |from |Dear |Contact )<{given} {Word}(||-{Word})>",
        "{title}(.|) <({Word}|{Word}|{given} {Word}|{Word} {Word})>",
        "(My name is|her name is|Name:) <({Word} {Word}|{given} {Word}|{given})>",
        "(Dear|Contact|contact|Hello|Hi|Regards,|Sincerely,) <{person}>",
        "(written|signed) by <{person}>",
        "(Dear|Contact|{title}|{title}.|My name is|Name:) <{person}>",
    ],
    "address": [
        "(|at |lives at |to )<{house} {Word}(|| {Word}) (Street|Road|Avenue|Lane|Drive|Boulevard)>",
        "(|at |in )<({Word}(straße|weg|gasse|platz) {house}|(Calle|Avenida|Via) {Word} {house})>",
        "(|at |au )<{house} (Rue|Avenue|Boulevard) {Word}(| {Word})>",
    ],
    "account": [
        "(|SSN |SSN: |social security number )<###-##-####>",
        "(|IBAN |IBAN: |account )<{iban}>",
    ],
    "secret": [
        "(password|Password|PASSWORD|secret|token|api_key|key)(=|: | = )<({hex}|{code}|{word}###)>",
        '(password|secret|token|api_key|access_token)(=|: | = )"<({hex}|{code}|{word}###)>"',
        "<(AKIA{upper16}|AKIA{upper16}|ghp_{code}|sk-{code})>",
    ],
}
_HARD_NEGATIVE_TEMPLATES = [
    "(|{Word} |License, )"
    "(version|Version|release|section|Figure|{WORD}|{WORD}-{WORD}) (#|#.#|#.##.#)",
    "(|on |since )(20##-0#-1#|1#.0#.19##|#/1#/20##|1#:##|1#:##:##|19##-20##|March 1#, 20##|19##)",
    "(|for |about )($#,###.##|##.## EUR|##%|###,###,###|#.#####|{house}|## ## ##|#### ####)",
    "(order|invoice|ISBN|serial|item|id|) "
    "(########|################|978-#-###-#####-#|{WORD}-####)",
    "(0x{hex4}|0x##|0o###|#e##|#.#e-#|###{word}|##th|{hex4}|{Word} ####|{Word} ###)",
    "(commit|sha|checksum|build|revision) {hex}",
    "({Word} {house}|{house} {Word}|{house} {Word} {Word}|{word}#|{WORD}##|@{word}|v#.#.#|#x#)",
    "(3##.{byte}.{byte}.4##|{byte}.{byte}.{byte}|http://{host}/{word}/###|{word}(#, ##))",
    "(|The |the |in |by |from |is ){Word} {Word}(|| {Word})",
    "(Dear (Customer|Sir|Team|Valued Customer)|Contact (Us|Details|Customer Service)|Hello World)",
]
_PERSON_TEMPLATE = "{Word} (||||||{Word} |{initial}. |van |de la ){Word}(||||-{Word})"
_FILLER_TEMPLATE = (
    "({word}|{word}|{word}|{word}|{Word}|{WORD}|the|and|of|in|to|is|at|de|la|und)"
)
_PUNCTUATION = [
    "",
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    ",",
    ";",
    "!!",
    "?",
    "...",
    " -",
    " |",
    "**",
]


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _random_iban(rng: Random) -> str:
    country = rng.choice(["DE", "ES", "FR", "NL"])
    bban = str(rng.randrange(10**17, 10**20))
    check_digits = (
        98 - int(bban + "".join(str(int(letter, 36)) for letter in country) + "00") % 97
    )
    iban = f"{country}{check_digits:02}{bban}"
    return rng.choice(["", " "]).join(re.findall(".{1,4}", iban))


def _make_string_generator(alphabet: str, min_length: int, max_length: int):
    return lambda rng: "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )


_FIELD_GENERATORS = {
    "word": _random_word,
    "Word": lambda rng: _random_word(rng).title(),
    "WORD": lambda rng: _random_word(rng).upper(),
    "given": lambda rng: rng.choice(GIVEN_NAMES),
    "person": lambda rng: _render_template(_PERSON_TEMPLATE, rng),
    "initial": _make_string_generator(string.ascii_uppercase, 1, 1),
    "title": lambda rng: rng.choice(TITLES),
    "host": lambda rng: _render_template(
        "(||{word}.|{word}#.|{word}-){word}.(com|org|net|co.uk)", rng
    ),
    "byte": lambda rng: str(rng.randrange(256)),
    "house": lambda rng: str(int(10 ** rng.uniform(0, 3.5))),
    "hex4": _make_string_generator("0123456789abcdef", 3, 4),
    "hex": _make_string_generator("0123456789abcdef", 12, 64),
    "code": _make_string_generator(string.ascii_letters + 2 * string.digits, 12, 48),
    "upper16": _make_string_generator(string.ascii_uppercase + string.digits, 16, 16),
    "iban": _random_iban,
}


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield ``count`` sentences with their entity spans, deterministically for a given seed."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            kind = rng.choice(list(_ENTITY_TEMPLATES)) if rng.random() < 0.6 else None
            template = rng.choice(_ENTITY_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
            prefix, _, rest = _render_template(template, rng).partition("<")
            entity, _, suffix = rest.partition(">")
            if kind == "card":
                candidates = (entity[:-1] + digit for digit in string.digits)
                entity = next(
                    card for card in candidates if passes_luhn(extract_digits(card))
                )
            if kind:
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
            text += f"{prefix}{entity}{suffix}{rng.choice(_PUNCTUATION)} {_random_filler(rng)}"
        yield text.rstrip(), spans


def _random_filler(rng: Random) -> str:
    n_words = rng.choice([0, 1, 2, 2, 3])
    return "".join(
        f"{_render_template(_FILLER_TEMPLATE, rng)}{rng.choice(_PUNCTUATION)} "
        for _ in range(n_words)
    )


def _render_template(template: str, rng: Random) -> str:
    """Resolve choices innermost first, then fill in random digits and fields.

    Parentheses that contain no ``|`` are kept as literal text.
    """
    pattern = r"\(((?:[^()|]|\([^()|]*\))*(?:\|(?:[^()|]|\([^()|]*\))*)+)\)"
    n_replaced = 1
    while n_replaced:
        template, n_replaced = re.subn(
            pattern, lambda match: rng.choice(match[1].split("|")), template
        )
    template = re.sub("#", lambda _: rng.choice(string.digits), template)
    return re.sub(
        r"\{(\w+)\}", lambda match: _FIELD_GENERATORS[match[1]](rng), template
    )
