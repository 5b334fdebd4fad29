"""Generate synthetic training examples for the secret tagger from an unlabelled corpus.

Random credentials in common formats are injected into real texts, along with hard negatives:
harmless strings that resemble them. All values are randomly generated; none is a working secret.
"""

import base64
import json
import random
import string
import uuid
from collections.abc import Sequence

Span = tuple[int, int]

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# (prefix, alphabet, length) of API keys from popular services, and of generic unprefixed keys.
KEY_FORMATS = (
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _ALPHANUMERIC + "_-", 20),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("sk-", _ALPHANUMERIC, 48),
    ("hf_", string.ascii_letters, 34),
    ("npm_", _ALPHANUMERIC, 36),
    ("xoxb-", _ALPHANUMERIC + "-", 46),
    ("AIza", _ALPHANUMERIC + "_-", 35),
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("", _ALPHANUMERIC + "+/", 40),
    ("", _ALPHANUMERIC, 32),
    ("", _HEX, 40),
    ("", _HEX.upper(), 32),
)
# Contexts in which keys and passwords appear in code, configuration and prose.
KEY_TEMPLATES = (
    "{}",
    "{}",
    "{}.",
    "({}),",
    "Authorization: Bearer {}",
    'token = "{}"',
    "export ACCESS_KEY={}",
    '{{"client_secret": "{}", "ttl": 60}}',
    "https://example.org/v1/items?key={}&page=2",
    "use the key {} to",
)
PASSWORD_TEMPLATES = (
    "password={}",
    "pwd: {}",
    "DB_PASS='{}'",
    "the password is {}",
    "with passphrase {},",
    "mysql --password {} --host",
    "postgres://admin:{}@db.example.org/main",
)
PLACEHOLDERS = ("<your-key>", "${SECRET}", "None", "***", "xxxx", "TODO")


def _random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def _random_jwt(rng: random.Random) -> str:
    parts = {"alg": "HS256", "typ": "JWT"}, {
        "sub": rng.randrange(10**9),
        "iss": "example",
    }
    encoded = [json.dumps(part).encode() for part in parts] + [rng.randbytes(32)]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in encoded
    )


def _random_credential(rng: random.Random, word: str) -> tuple[str, str]:
    """Return a format template and a random secret to substitute into it."""
    draw = rng.random()
    if draw < 0.3:
        word_password = f"{word.capitalize()}{rng.randrange(10, 10**4)}"
        random_password = _random_string(rng, _ALPHANUMERIC, rng.randint(9, 18))
        return rng.choice(PASSWORD_TEMPLATES), rng.choice(
            [word_password, random_password, random_password]
        )
    if draw < 0.35:
        lines = [
            _random_string(rng, _ALPHANUMERIC + "+/", 64)
            for _ in range(rng.randint(2, 5))
        ]
        return "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----", "\n".join(
            lines
        )
    prefix, alphabet, length = rng.choice(KEY_FORMATS)
    key = (
        _random_jwt(rng)
        if draw < 0.42
        else prefix + _random_string(rng, alphabet, length)
    )
    return rng.choice(KEY_TEMPLATES), key


def _random_hard_negative(rng: random.Random, words: Sequence[str]) -> str:
    numbers = [rng.randrange(256) for _ in range(4)]
    candidates = [
        str(uuid.UUID(int=rng.getrandbits(128))),
        f"https://{words[0]}.example.org/{words[1]}/{words[2]}-{numbers[0]}.html?id={numbers[1]}",
        f"{words[0]}.{words[1]}{numbers[0]}@mail{numbers[1]}.example.com",
        f"/usr/lib/{words[0]}{numbers[0]}/{words[1]}_{words[2]}.so.{numbers[1]}",
        f"{words[0]}{words[1].capitalize()}{words[2].capitalize()}({words[3]})",
        f"{'_'.join(words[:3]).upper()}={numbers[0]}",
        f"{words[0].capitalize()}{numbers[0]}",
        ".".join(map(str, numbers)),
        _random_string(rng, string.digits, rng.randint(6, 19)),
        f"commit {_random_string(rng, _HEX, rng.randint(7, 12))}",
        rng.choice(KEY_TEMPLATES + PASSWORD_TEMPLATES).format(rng.choice(PLACEHOLDERS)),
        f"the {rng.choice(['password', 'key', 'bearer', 'passphrase'])} is {words[0]}",
    ]
    return rng.choice(candidates)


def inject_synthetic_secrets(
    text: str, known_spans: Sequence[Span], seed: int
) -> tuple[str, list[Span]]:
    """Insert hard negatives and, in most cases, a credential at word boundaries in a text.

    Returns the new text and the spans of all its secrets: the injected one, if any, and
    ``known_spans`` shifted to their new offsets.
    """
    rng, spans = random.Random(seed), list(known_spans)
    words = [
        word.lower() for word in text.split() if word.isascii() and word.isalpha()
    ] or ["item"]
    positions = [0, *(index + 1 for index, char in enumerate(text) if char in " \n")]
    positions = [
        pos
        for pos in positions
        if not any(start < pos < stop for start, stop in known_spans)
    ]
    insertions = [
        (_random_hard_negative(rng, rng.choices(words, k=4)), "", "") for _ in range(2)
    ]
    if rng.random() < 0.8:
        template, secret = _random_credential(rng, rng.choice(words))
        prefix, suffix = template.format("\0").split("\0")
        insertions.insert(rng.randrange(3), (prefix, secret, suffix))

    for pos, (prefix, secret, suffix) in zip(
        sorted(rng.choices(positions, k=3))[::-1], insertions
    ):
        snippet = prefix + secret + suffix + rng.choice("   \n")
        text = text[:pos] + snippet + text[pos:]
        spans = [
            tuple(offset + len(snippet) * (span[0] >= pos) for offset in span)
            for span in spans
        ]
        if secret:
            spans.append((pos + len(prefix), pos + len(prefix + secret)))
    return text, sorted(spans)
