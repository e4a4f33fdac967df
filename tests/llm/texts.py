"""Synthetic texts and text generators for the tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ta na mo ri shi ku ne yo ma".split(),
    "bb": "ber sch ung ein lich ver tz ö au ge".split(),
    "cc": "при ст ов ен ко ра ны ли то де".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "it's  <|endoftext|>x <|startoftext|> <s> </s> we'LL\n\n\nDON'T ,x 12345!",
    "no\xa0break \u2028 line\x85end \x1c\x00 e\u0301 İ ΟΔΟΣ ß 文字 \U0001f600 ▁ ",
    "x" * 5000,
    "loop " * 300,
    "tick tock tack " * 100,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, n, lang="aa"):
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def prose(seed, n_words=120, lang="aa"):
    rng = random.Random(seed)
    words = generate_words(rng, n_words, lang)
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    )


def apply_random_edits(rng, words, n_edits):
    """Return a copy of `words` with up to `n_edits` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def generate_templated_texts(n_texts, n_slots, n_values):
    """Generate 300-word texts that differ only in `n_slots` slots, each with `n_values` possible values."""
    rng = random.Random(1)
    words = [f"w{pos}" for pos in range(300)]
    texts = []
    for _ in range(n_texts):
        for slot in range(n_slots):
            words[7 + 300 // n_slots * slot] = (
                f"slot{slot}value{rng.randrange(n_values)}"
            )
        texts.append(" ".join(words))
    return texts
