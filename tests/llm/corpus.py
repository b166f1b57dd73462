"""Synthetic text generators and edge cases found in raw corpora."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ba be do fi gu ka lé mo nu pa ri sö ta ve wi zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Ünï😀code e\u0301 \u00a0 \u2003\x1c\x85 ΣΑΣ İ 漢字 \x00",
    "it's we'll 'LL  three   spaces \n\n 12345 <|endoftext|>x ",
    "a" * 5000,
    "long text " * 20_000,
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int = 120) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{seed}y{index}"
    return " ".join(tokens)


def brute_force_components(items: list, is_linked) -> list[int]:
    """Return the smallest index in each item's connected component, using `is_linked` to compare all pairs."""
    roots = list(range(len(items)))
    for j in range(len(items)):
        for i in range(j):
            if roots[i] != roots[j] and is_linked(items[i], items[j]):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots = [min_root if root == max_root else root for root in roots]
    return roots
