"""Labelled findings that the secret scan learns from: made-up secrets and harmless strings that look alike.

Each kind is a rule that draws one string.  Words are put together from
syllables, so that no language's vocabulary is learnt by heart.
"""

from __future__ import annotations

from collections.abc import Collection
from random import Random

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
UPPER = LOWER.upper()
PLAIN = LOWER + UPPER + DIGITS

ONSETS = ["b", "bl", "br", "c", "ch", "d", "f", "g", "gr", "h", "k", "l", "m", "n", "p", "pr", "qu", "r", "s", "sch", "sp",
          "st", "str", "t", "th", "tr", "v", "w", "z", ""]
VOWELS = ["a", "e", "i", "o", "u", "ai", "ei", "eu", "io", "ou", "y"]
CODAS = ["", "", "", "n", "r", "s", "t", "l", "nd", "ng", "nt", "st", "cht", "ck", "rs", "lle", "ment"]
ENDINGS = ["com", "org", "net", "de", "txt", "html", "json", "py", "tar.gz", "jpg", "pdf", "csv"]


def some(rng: Random, alphabet: str, least: int, most: int | None = None) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(least, most or least)))


def word(rng: Random, least: int = 1, most: int = 4) -> str:
    return "".join(rng.choice(ONSETS) + rng.choice(VOWELS) + rng.choice(CODAS) for _ in range(rng.randint(least, most)))


def words(rng: Random, marks: str, least: int = 2, most: int = 5) -> str:
    return rng.choice(marks).join(word(rng, 1, 3) for _ in range(rng.randint(least, most)))


def password(rng: Random) -> str:
    """Random letters of both cases with digits, some with a mark."""
    drawn = [some(rng, a, 2, 4) for a in (LOWER, UPPER, DIGITS)] + [some(rng, PLAIN + "-_+=", 2, 8)]
    return "".join(rng.sample("".join(drawn), len("".join(drawn))))


SECRETS = {
    "hosting token": lambda r: some(r, LOWER, 3) + "_" + some(r, PLAIN, 30, 40),
    "chat token": lambda r: some(r, LOWER, 4) + "-" + some(r, DIGITS, 10, 13) + "-" + some(r, PLAIN, 20, 32),
    "payment key": lambda r: some(r, LOWER, 2) + r.choice(["_live_", "_test_"]) + some(r, PLAIN, 20, 32),
    "base64": lambda r: some(r, PLAIN + "+/", 20, 86) + r.choice(["", "=", "=="]),
    "signed token": lambda r: ".".join(some(r, PLAIN + "-_", n, 2 * n) for n in (18, 30, 40)),
    "base32": lambda r: some(r, UPPER + "234567", 16, 40),
    "lower-case key": lambda r: some(r, LOWER + DIGITS, 20, 40),
    "password": password,
}
HARMLESS = {
    "word": lambda r: r.choice([str, str.title, str.upper])(word(r, 4, 9)) + r.choice(["", "", ".", "."]),
    "joined words": lambda r: words(r, "-_/."),
    "path": lambda r: "/" * r.randint(0, 1) + words(r, "/") + "." + r.choice(ENDINGS),
    "file": lambda r: words(r, "-_", 1, 3) + r.choice(["", "-", "_"]) + some(r, DIGITS, 1, 8) + "." + r.choice(ENDINGS),
    "host": lambda r: word(r, 1, 2) + some(r, DIGITS, 0, 3) + "." + word(r, 2, 4) + "." + r.choice(ENDINGS),
    "identifier": lambda r: "".join(word(r, 1, 2).title() for _ in range(r.randint(2, 5))) + some(r, DIGITS, 0, 2),
    "constant": lambda r: words(r, "_").upper() + r.choice(["", "_" + some(r, DIGITS, 1, 4)]),
    "word and number": lambda r: r.choice([str, str.title])(word(r, 2, 4)) + r.choice(["", ".", "-", "="]) + some(r, DIGITS, 1, 4),
    "number": lambda r: some(r, DIGITS, 8, 20),
    "grouped number": lambda r: r.choice(".-/").join(some(r, DIGITS, 1, 4) for _ in range(r.randint(3, 5))),
    "version": lambda r: word(r) + r.choice("-_") + ".".join(some(r, DIGITS, 1, 2) for _ in range(3)) + r.choice(["", "-beta"]),
    "checksum": lambda r: r.choice([str, str.upper])(some(r, "0123456789abcdef", r.choice([8, 12, 16, 32, 40, 64]))),
    "record id": lambda r: "-".join(some(r, "0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
    "ruler": lambda r: r.choice("-=_.+/x") * r.randint(8, 60),
}
BEFORE = ["", " ", "\n", "key = \"", "Key: ", "pwd: \"", "export KEY='", "Authorization: Bearer ", "<b>", "(", "see ", "> ", "id: "]
AFTER = ["", " ", "\n", "\"", "\" ", "'\n", ", ", ")", "</b>", "; ", "? "]


def labelled_findings(kinds: Collection[str], each: int, seed: int = 0) -> list[tuple[str, str, str, bool]]:
    """``before, text, after, secret`` of ``each`` findings of every kind; all are shown in the same surroundings."""
    found = []
    for name in kinds:
        rng = Random(f"{seed} {name}")
        draw = SECRETS.get(name) or HARMLESS[name]
        for _ in range(each):
            text = draw(rng)
            while len(text) < 8:
                text = draw(rng)
            before = f"{word(rng)} {word(rng)}{rng.choice(BEFORE)}" if rng.random() < 0.9 else ""
            if before and before[-1].isalnum():
                before += " "
            after = rng.choice(AFTER)
            found.append((before, text, after + word(rng) if after else "", name in SECRETS))
    return found
