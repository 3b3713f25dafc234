"""A small labelled dataset for training a span tagger when no annotated text is available.

All values are synthetic. Phrases containing PII, and hard negatives that resemble them, are embedded in random filler
text. The tagger only uses word shapes and cue words, so random letters train it as well as real names would.

In a value template, ``9`` stands for a digit, ``X`` for an uppercase letter, ``#`` for a hexadecimal digit, ``~`` for a
word and ``^`` for a capitalised word. In a context template, ``{}`` stands for the value.
"""

import random
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from motorlake.llm.pii_patterns import Span
from motorlake.llm.word_shapes import CUES
from motorlake.sources.tables import create_literal_df

# Maps each PII kind to (value templates, context templates) pairs.
PII_TEMPLATES = {
    "name": [
        (
            ("^ ^", "^ X. ^", "^ ^-^"),
            (
                "Mr {}",
                "Dr. {}",
                "Dear {},",
                "my name is {}",
                "Name: {}",
                "signed by {}",
            ),
        ),
        (("^",), ("Mr {}", "Mrs. {}", "Dear {},")),
    ],
    "address": [
        (
            ("9 ^ Street", "99 ^ Road", "999 ^ Avenue", "9999 ^ Lane", "99 rue ^"),
            ("{}", "at {},"),
        )
    ],
    "phone": [
        (
            ("(999) 999-9999", "999-999-9999", "999.999.9999"),
            ("{}", "call {}", "Phone: {}"),
        ),
        (
            ("9999 999999", "999 9999 9999", "9999999999", "999-9999"),
            ("tel. {}", "call {}", "Phone: {}"),
        ),
    ],
    "birth_date": [
        (
            ("99/99/9999", "9/9/9999", "9999-99-99", "99.99.9999"),
            ("born {}", "born on {}", "DOB: {}"),
        )
    ],
    "account": [
        (("999-99-9999", "XX99 9999 9999 9999 9999 99"), ("{}", "SSN {}", "IBAN: {}")),
        (
            ("X99999999", "999999999", "XX99999999999999999999"),
            ("passport {}", "account no. {}", "IBAN: {}"),
        ),
    ],
    "secret": [
        (
            (
                "~99",
                "^9999",
                "9" + "#" * 15,
                "9" + "#" * 31,
                "X9" * 8,
                "X9" * 16,
                "9X" * 16,
                "~X9~X9~X9",
            ),
            (
                "password={}",
                "password: {}",
                'token = "{}"',
                "api_key='{}'",
                "secret {}",
                'KEY="{}"',
            ),
        )
    ],
}
NON_PII_TEMPLATES = (
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "9999-9999",
        "99:99",
        "9,999,999",
        "9.9.9",
        "99.99",
        "$999",
        "99%",
    ),
    *(
        "9",
        "99",
        "999",
        "9999",
        "999999",
        "999999999",
        "99-99",
        "(9999)",
        "9 ^",
        "99 ^ ^",
        "9999 ^",
        "X99",
        "~99",
    ),
    *("Dr. ~ ~", "Ms. ~", "Dear ~,", "X X X X X X X X X X X X"),
    *(
        "^ ^",
        "^ ^ ^",
        "the ^ ^, ^ 9.9.",
        "XXX ^ ^",
        "^-^",
        "X. ^",
        "#" * 16,
        "#" * 32,
        "~=~",
        "~=99",
        '~ = "~"',
    ),
)
LETTERS = string.ascii_lowercase * 3 + "äößéèñ"
NOISE_CHARS = "!#$%&*|<>=_/"


def generate_synthetic_examples(
    count: int = 3_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield single-line ``(text, spans)`` examples. About 60% contain one PII span; the rest contain none."""
    rng = random.Random(seed)
    for _ in range(count):
        before = _random_filler_text(rng)
        after = _random_filler_text(rng)
        if rng.random() < 0.4:
            yield f"{before} {_fill_template(rng.choice(NON_PII_TEMPLATES), rng)} {after}".strip(), []
            continue
        kind = rng.choice(list(PII_TEMPLATES))
        templates, contexts = rng.choice(PII_TEMPLATES[kind])
        left_context, right_context = rng.choice(contexts).split("{}")
        prefix = f"{before} {left_context}".lstrip()
        value = _fill_template(rng.choice(templates), rng)
        # Force punctuation before a capitalised word, which would otherwise read as part of a preceding name.
        right_context = right_context or rng.choice(
            [".", ","] if after[:1].isupper() else ["", "", "", ".", ","]
        )
        yield f"{prefix}{value}{right_context} {after}".rstrip(), [
            Span(kind, len(prefix), len(prefix) + len(value))
        ]


def build_example_table(
    spark: SparkSession, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Return the synthetic examples as a DataFrame of ``text`` and ``spans``, ready to union with annotated rows."""
    rows = [
        (text, [span._asdict() for span in spans])
        for text, spans in generate_synthetic_examples(count, seed)
    ]
    return create_literal_df(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: long, end: long>>",
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(LETTERS, k=rng.choice([2, 3, 4, 5, 6, 7, 8, 10, 14])))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.choice(string.digits),
        "X": lambda: rng.choice(string.ascii_uppercase),
        "#": lambda: rng.choice("0123456789abcdef"),
        "~": lambda: _random_word(rng),
        "^": lambda: rng.choice(string.ascii_uppercase) + _random_word(rng),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )


def _random_filler_text(rng: random.Random) -> str:
    """Generate filler text in a random style: prose with occasional cue words but no PII, title case, caps or noise."""
    style = rng.choices(["prose", "headline", "shouted", "strewn"], [12, 1, 1, 1])[0]
    words = []
    for _ in range(rng.randrange(6 if style == "prose" else 24)):
        word = _random_word(rng)[0] if rng.random() < 0.08 else _random_word(rng)
        if style == "prose":
            word = (
                rng.choice(rng.choice(list(CUES.values())).split())
                if rng.random() < 0.1
                else word
            )
            starts_sentence = words[-1].endswith(".") if words else rng.random() < 0.4
            word = (word.capitalize() if starts_sentence else word) + rng.choices(
                ["", ",", "."], [8, 1, 1]
            )[0]
        elif style == "headline":
            word = word.capitalize()
        else:
            word = word.upper() if style == "shouted" else word + rng.choice(["", " "])
            word += rng.choice(NOISE_CHARS) * rng.choice([0, 0, 1, 2, 3])
        words.append(word)
    return " ".join(words)
