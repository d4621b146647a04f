"""Bootstrap training data for the secret model when no manually reviewed findings are available.

Random strings formatted like credentials, or like harmless look-alikes, are inserted into passages from the
corpus. None of the generated strings is or was a real credential.
"""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Iterator, Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqlytics.functions.numeric import stable_uniform
from seqlytics.llm.frames import bounded_sample, stored
from seqlytics.llm.secret_patterns import CANDIDATE_PATTERNS, RULE_PATTERNS, search
from seqlytics.llm.texts import sanitize_text
from seqlytics.operators.bounded import create_small_dataframe

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_PASSAGE_CHARS = 1000
_MIN_KEY_LENGTH = 16

# Token prefixes used by well-known services.
_TOKEN_PREFIXES = "AIza ghp_ gho_ github_pat_ glpat- hf_ key- npm_ pypi- SG. sk- sk_live_ sk_test_ xoxb- ya29.".split()
_SECRET_NAMES = (
    "access_key accessKey api-key api_key apikey auth auth_token client_secret credential credentials DB_PASS key "
    "pass passphrase passwd password private_key pw pwd secret SECRET_KEY session_key signing_key token X-Api-Key"
).split()
_HARMLESS_NAMES = (
    "author build class color date email encoding etag file host id lang mode name Note order path phone ref region "
    "request_id size Source status time title trace type url user username uuid version width"
).split()
_DIGEST_NAMES = "checksum commit digest hash md5 revision sha1 sha256".split()
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{}={}",
    "{}: {}",
    "{} = {}",
    '{}="{}"',
    '{} = "{}"',
    "{}: '{}'",
    '"{}": "{}",',
    "--{}={}",
)
_EXPRESSION_TEMPLATES = "{}({}) {}({}).{} {}[{}:{}] {}[{}] {}.{}() {}.{}({} __{}__ {}_{} ({}+{}) [{}] *{}* {}{}".split()
_PROSE_TEMPLATES = ("password {}", "Password {}", "password is {}", "passphrase was {}")
_PLACEHOLDERS = "******** ${TOKEN} $PASSWORD changeme hidden os.environ REDACTED required xxxxxxxx YOUR_KEY".split()
_PLAIN_WORDS = (
    "account buffer client config create data default error factory file get handler index item list load main "
    "manager model number open page query read request result server service set stream string summer table test "
    "update user value view window winter with"
).split()


class _MentionGenerator(random.Random):
    """Random generator of synthetic text snippets that contain a secret or a harmless look-alike."""

    def __init__(self, seed: int, words: Sequence[str]):
        super().__init__(seed)
        self.vocabularies = (words or _PLAIN_WORDS, _PLAIN_WORDS)

    def run(self, alphabet: str, min_length: int, max_length: int | None = None) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def words(self, min_count: int, max_count: int) -> list[str]:
        return self.choices(
            self.choice(self.vocabularies), k=self.randint(min_count, max_count)
        )

    def key(self) -> str:
        generators = (
            lambda: self.choice(_TOKEN_PREFIXES) + self.run(_ALPHANUMERIC, 20, 48),
            lambda: self.choice(_TOKEN_PREFIXES)
            + f"{self.run(digits, 10, 13)}-{self.run(_ALPHANUMERIC, 24)}",
            lambda: self.run(_ALPHANUMERIC + self.choice(("", "+/", "-_")), 20, 64)
            + self.choice(("", "", "=", "==")),
            lambda: self.choice(("AKIA", "ASIA", ""))
            + self.run(ascii_uppercase + digits, 16, 28),
            lambda: ".".join(
                prefix + self.run(_ALPHANUMERIC + "-_", 17, 50)
                for prefix in ("eyJ", "eyJ", "")
            ),
            lambda: self.run(ascii_lowercase + digits, 24, 48),
        )
        return self.choice(generators)()

    def password(self) -> str:
        generators = (
            lambda: self.run(_ALPHANUMERIC + self.choice(("", "!#$%&*?_-")), 8, 24),
            lambda: "".join(map(str.title, self.words(1, 2)))
            + self.run(digits, 1, 4)
            + self.run("!#$?", 0, 1),
            lambda: self.run(_HEX, 12, 64),
        )
        return self.choice(generators)()

    def harmless(self) -> str:
        generators = (
            lambda: str(uuid.UUID(int=self.getrandbits(128), version=4)),
            lambda: self.run(digits, 6, 22),
            lambda: self.run(digits, 16),
            lambda: self.choice("-./").join(
                self.run(digits, 1, 4) for _ in range(self.randint(3, 6))
            ),
            lambda: "20{}-{}-{}T{}:{}:{}Z".format(
                *(self.run(digits, 2) for _ in range(6))
            ),
            lambda: self.run(ascii_uppercase, 2, 4)
            + self.choice(("", "-"))
            + self.run(digits, 12, 20),
            lambda: self.choice(("get", ""))
            + "".join(map(str.title, self.words(3, 6)))
            + self.run(digits, 0, 2),
            lambda: self.choice("-_.").join(
                [*self.words(2, 5), self.run(digits, 1, 8)]
            ),
            lambda: "_".join([*self.words(2, 4), self.run(digits, 1, 3)]).upper(),
            lambda: "/".join(["", *self.words(2, 5)])
            + self.run(digits, 1, 5)
            + self.choice((".html", ".py", "")),
            lambda: "https://{}.example.org/{}/".format(*self.words(2, 2))
            + self.run(digits, 2, 8),
            lambda: f"{'.'.join(self.words(1, 3))}.{self.run(digits, 1, 3)}@mail{self.run(digits, 1)}.example.com",
            lambda: "".join(self.words(1, 3)),
        )
        return self.choice(generators)()

    def setting(self) -> str:
        """Generate a short config value, such as a code expression, colour, model number or quantity.

        Only the name it is assigned to distinguishes such a value from a password.
        """
        names = [
            self.choice((*self.words(2, 2), self.run(ascii_lowercase, 1, 8)))
            for _ in range(3)
        ]
        generators = (
            lambda: self.choice(_EXPRESSION_TEMPLATES).format(*names),
            lambda: self.choice((str, str.title))(self.run(ascii_lowercase, 6, 14)),
            lambda: self.choice(("#", "0x")) + self.run(_HEX + "ABCDEF", 6, 8),
            lambda: self.run(ascii_uppercase, 1, 4)
            + self.run(digits, 3, 5)
            + self.run(ascii_lowercase, 0, 3).title(),
            lambda: self.run(digits + ".", 3, 6) + self.run(ascii_letters, 1, 4),
        )
        return self.choices(generators, (4, 2, 1, 1, 1))[0]()

    def assignment(self, names: Sequence[str]) -> str:
        name = self.choice((str, str, str.upper, str.title))(self.choice(names))
        return self.choice(_ASSIGNMENT_TEMPLATES).format(name, "{}")

    def armoured(self, *pem_labels: str) -> tuple[str, str]:
        body = "\n".join(self.run(_ALPHANUMERIC + "+/", 64) for _ in range(2))
        return (
            "-----BEGIN {0}-----\n{{}}\n-----END {0}-----".format(
                self.choice(pem_labels)
            ),
            body,
        )

    def mention(self, is_secret: bool) -> tuple[str, str]:
        """Return a template with one ``{}`` placeholder and the value to substitute into it."""
        secret_generators = (
            (14, lambda: ("{}", self.key())),
            (6, lambda: (self.assignment(_SECRET_NAMES), self.key())),
            (10, lambda: (self.assignment(_SECRET_NAMES), self.password())),
            (
                2,
                lambda: (
                    self.choice(("Authorization: Bearer {}", "Basic {}", '"{}"')),
                    self.key(),
                ),
            ),
            (2, lambda: (self.choice(_PROSE_TEMPLATES), self.password())),
            (2, lambda: ("{}://{}:{{}}@{}".format(*self.words(3, 3)), self.password())),
            (
                1,
                lambda: self.armoured(
                    "PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"
                ),
            ),
        )
        harmless_generators = (
            (22, lambda: ("{}", self.harmless())),
            (
                10,
                lambda: (
                    self.assignment(_HARMLESS_NAMES + self.words(9, 9)),
                    self.harmless(),
                ),
            ),
            (
                14,
                lambda: (
                    self.assignment(_HARMLESS_NAMES + self.words(30, 30)),
                    self.setting(),
                ),
            ),
            (
                4,
                lambda: (
                    self.choice(_DIGEST_NAMES) + self.choice((" {}", ": {}", "={}")),
                    self.run(_HEX, 7, 64),
                ),
            ),
            (2, lambda: (self.assignment(_SECRET_NAMES), self.choice(_PLACEHOLDERS))),
            (2, lambda: (self.choice(_PROSE_TEMPLATES), "".join(self.words(1, 2)))),
            (1, lambda: self.armoured("PUBLIC KEY", "CERTIFICATE")),
        )
        weights, generators = zip(
            *(secret_generators if is_secret else harmless_generators)
        )
        return self.choices(generators, weights)[0]()

    def ending(self) -> str:
        punctuation = (
            "",
            self.choice(".,)"),
            self.choice("!#$%&*") * self.randint(1, 3),
        )
        return self.choices(punctuation, (8, 1, 1))[0] + self.choice("   \n")


def _generate_synthetic_findings(
    passages: Sequence[str], count: int, seed: int
) -> list[tuple]:
    generator = _MentionGenerator(
        seed, re.findall(r"\b[a-z]{2,12}\b", " ".join(passages))
    )
    texts, secret_spans = [], []
    for index in range(count):
        passage = generator.choice(passages or [""])
        is_secret = index % 5 < 2
        insert_at = passage.find(" ", generator.randint(0, len(passage))) + 1
        template, value = generator.mention(is_secret)
        before, after = template.split("{}")
        before = passage[max(0, insert_at - 40) : insert_at] + before
        texts.append(
            before
            + value
            + after
            + generator.ending()
            + passage[insert_at : insert_at + 8]
        )
        secret_spans.append(
            (len(before), len(before) + len(value)) if is_secret else (0, 0)
        )
    return [
        (
            *finding.in_context(texts[row]),
            finding.start < secret_spans[row][1] and finding.end > secret_spans[row][0],
        )
        for row, findings in search(
            pa.array(texts, pa.string()), CANDIDATE_PATTERNS
        ).items()
        for finding in findings
    ]


def _auto_label_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the findings in real texts that can be labelled without manual review."""
    for batch in batches:
        for row, findings in search(
            batch["text"], RULE_PATTERNS + CANDIDATE_PATTERNS
        ).items():
            text = batch["text"][row].as_py()
            covered_end = 0
            labelled = []
            for finding in findings:
                before, value, after = finding.in_context(text)
                if finding.rank < len(RULE_PATTERNS):
                    covered_end = max(covered_end, finding.end)
                    labelled.append((before, value, after, True))
                elif (
                    finding.kind == "value"
                    and finding.start >= covered_end
                    and _looks_harmless(before, value)
                ):
                    labelled.append((before, value, after, False))
            if labelled:
                yield pa.record_batch(
                    list(zip(*labelled)), ["before", "value", "after", "is_secret"]
                )


def _looks_harmless(before: str, value: str) -> bool:
    return len(value) < _MIN_KEY_LENGTH and not any(
        name.lower() in before.lower() for name in _SECRET_NAMES
    )


def bootstrap_training_findings(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text: str = "text",
    sample_size: int = 1000,
    planted: int = 12_000,
    seed: int = 0,
) -> DataFrame:
    """Build labelled findings for ``fit_secret_model`` from the full text of at most ``sample_size`` documents.

    Rule matches in the sample are labelled as secrets, and short values assigned to harmless names as non-secrets.
    These are combined with findings from ``planted`` synthetic snippets, 40% of them secrets, each inserted at a
    random word boundary in a sampled text. If there is no text, the snippets are generated without context.
    """
    keyed_df = documents.select(
        F.col(id_col).alias("key"), sanitize_text(text).alias("text")
    )
    sample_df = stored(bounded_sample(keyed_df, "key", sample_size))
    max_offset = F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(0))
    start = (stable_uniform(seed + 1, "key") * max_offset).cast("int") + 1
    passages = sorted(
        passage
        for (passage,) in sample_df.select(
            F.substring("text", start, _PASSAGE_CHARS)
        ).collect()
    )
    synthetic_df = create_small_dataframe(
        documents.sparkSession,
        _generate_synthetic_findings(passages, planted, seed),
        FINDINGS_SCHEMA,
    )
    return sample_df.mapInArrow(_auto_label_findings, FINDINGS_SCHEMA).union(
        synthetic_df
    )
