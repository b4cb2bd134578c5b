"""Synthetic labelled findings for bootstrapping the secret classifier when no triaged findings are available.

All credentials here are fake and randomly generated. Lines are built from templates and run through
candidate detection, so the findings resemble those of a real scan.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapdiff.llm.secret_candidates import find_candidates
from snapdiff.sources.inline import inline_table

FINDING_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)

SECRET_NAMES = """
    token access_token auth_token apiKey api_key access_key secret secret_key client_secret
    password passwd pwd credentials
""".split()
NON_SECRET_NAMES = """
    commit revision sha sha256 md5 checksum digest hash etag id request_id trace version name image
""".split()
# Publicly known token prefixes used by common services.
TOKEN_PREFIXES = ["AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-"]
PLACEHOLDERS = [
    "your_{}_here",
    "<insert-{}>",
    "${{{}}}",
    "example-{}",
    "settings.{}",
    "change_this_{}",
    "get_{}()",
]
ASSIGNMENT_TEMPLATES = ['{} = "{}"', "{} = '{}'", "{}={}", "{}: {}", '"{}": "{}"']
SECRET_PATHS = [
    ".env",
    "config/production.yml",
    "deploy/values.yaml",
    "src/settings.py",
]
NON_SECRET_PATHS = [
    "docs/guide.md",
    "examples/demo.py",
    "tests/fixtures.json",
    "package-lock.json",
]

_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], num_lines: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate fake credentials and hard negatives surrounded by corpus words, labelled with ``is_secret``."""
    generator = _SyntheticLineGenerator(
        random.Random(seed), list(dictionary) or NON_SECRET_NAMES
    )
    rows = []
    for line_index in range(num_lines):
        is_secret = line_index % 3 == 0
        line, credential = (
            generator.secret() if is_secret else (generator.look_alike(), None)
        )
        for _, _, finding in find_candidates(
            f"{generator.prose()} {line} {generator.prose()}", generator.path(is_secret)
        ):
            rows.append(
                (
                    *finding,
                    is_secret
                    and (
                        finding.candidate in credential
                        or credential in finding.candidate
                    ),
                )
            )
    return inline_table(spark, rows, FINDING_SCHEMA)


class _SyntheticLineGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self.chance, self.words = rng, words

    def prose(self) -> str:
        return " ".join(self.chance.choices(self.words, k=self.chance.randint(0, 4)))

    def path(self, is_secret: bool) -> str:
        """Sample a path that is weakly correlated with the label. Many paths are uninformative and some are misleading."""
        matching_paths, misleading_paths = (
            (SECRET_PATHS, NON_SECRET_PATHS)
            if is_secret
            else (NON_SECRET_PATHS, SECRET_PATHS)
        )
        return self._pick(
            *matching_paths * 2,
            *misleading_paths,
            *[""] * 4,
            *self.chance.choices(self.words, k=8),
        )

    def secret(self) -> tuple[str, str]:
        """Generate a line containing a fake credential and return ``(line, credential)``."""
        key = self._pick(
            self._hex(),
            self._hex(),
            self._random(_ALPHANUMERIC, 16, 64),
            self._base64(24, 88),
        )
        password = self._random(_ALPHANUMERIC + "!#%*_-", 10, 24)
        prefixed_token = self._pick(*TOKEN_PREFIXES) + self._random(
            self._pick(_ALPHANUMERIC, _ALPHANUMERIC[26:]), 16, 48
        )
        jwt = ".".join(f"eyJ{self._random(_ALPHANUMERIC, 20, 60)}" for _ in range(3))
        pem_body = "\n".join(
            self._base64(64, 64) for _ in range(self.chance.randint(1, 8))
        )
        return self._pick(
            *[(self._assigned(SECRET_NAMES, key), key)] * 5,
            *(
                (self._assigned(SECRET_NAMES, value), value)
                for value in (password, password, prefixed_token)
            ),
            *((value, value) for value in (prefixed_token, prefixed_token, jwt)),
            (f"Authorization: Bearer {key}", key),
            (
                f"{self._pick('postgres', 'mysql', 'https')}://{self._word()}:{password}@db.example.com",
                password,
            ),
            (
                f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----",
                pem_body,
            ),
        )

    def look_alike(self) -> str:
        words = self.chance.choices(self.words, k=self.chance.randint(2, 5))
        compound = self._pick(
            *(separator.join(words) for separator in ("", "", "_", "-", "/")),
            "".join(map(str.title, words)),
        )
        compound = self._pick(
            compound, compound, compound.upper(), compound.capitalize()
        )
        numeric_id = self._pick("", "-").join(
            self._random(string.digits, 4, 5) for _ in words
        )
        random_uuid = str(uuid.UUID(int=self.chance.getrandbits(128), version=4))
        placeholder = self._pick(*PLACEHOLDERS).format(self._pick(*SECRET_NAMES))
        dummy_value = self._pick("x", "X", "*", "0", "1234567890", "abcdef") * 40
        dummy_value = dummy_value[: self.chance.randint(8, 40)]
        return self._pick(
            *[compound] * 4,
            numeric_id,
            random_uuid,
            self._hex(),
            f"{self._pick(*NON_SECRET_NAMES)} {self._hex()}",
            *(
                self._assigned(NON_SECRET_NAMES, value)
                for value in (self._hex(), self._base64(24, 88))
            ),
            *(
                self._assigned(NON_SECRET_NAMES, value)
                for value in (random_uuid, numeric_id)
            ),
            *(
                self._assigned(SECRET_NAMES, value)
                for value in (placeholder, placeholder.upper(), dummy_value)
            ),
            self._assigned(
                words,
                self._pick(
                    compound,
                    self._word(),
                    numeric_id,
                    f"{words[0]}.{numeric_id[:2]}@example.com",
                ),
            ),
            f"https://{words[0]}.example.com/{'/'.join(words)}/{numeric_id[:4]}?page={compound}",
            f"data:image/png;base64,{self._base64(40, 200)}",
        )

    def _assigned(self, names: Sequence[str], value: str) -> str:
        name = self._pick(*names)
        return self._pick(*ASSIGNMENT_TEMPLATES).format(
            self._pick(name, name, name.upper()), value
        )

    def _hex(self) -> str:
        length = self._pick(24, 32, 40, 48, 64)
        digits = self._random("0123456789abcdef", length, length)
        return self._pick(digits, digits, digits.upper())

    def _base64(self, min_length: int, max_length: int) -> str:
        return self._random(_ALPHANUMERIC + "+/", min_length, max_length)

    def _random(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.chance.choices(alphabet, k=self.chance.randint(min_length, max_length))
        )

    def _word(self) -> str:
        return self.chance.choice(self.words)

    def _pick(self, *options):
        return self.chance.choice(options)
