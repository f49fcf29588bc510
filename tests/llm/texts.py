"""Synthetic text data for tests."""

import random

# Covers null and empty strings, whitespace variants, contractions, non-Latin scripts, special tokens and long inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  ",
    "b \n\n  c\t\r\nd\x0b\x0c",
    "it's 'S they'll'' 12ab3 x.'s",
    "no\xa0 break   em　 \x85 \x1c\x00 ▁",
    "Ünï çödé 日本語の文 привет мир 🙂🙂",
    "before <|endoftext|> after <unk>",
    "z" * 30_000,
    "many words here. " * 20_000,
]


def words(seed: int, count: int) -> list[str]:
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnopé", k=7)) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(words(seed, count))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return the text with `mark` appended to the words at the given positions."""
    return " ".join(
        word + mark if i in positions else word
        for i, word in enumerate(text.split(" "))
    )
