"""Generate synthetic training data for the secret tagger when no annotated data is available.

Real credentials must not be collected for training, so random credentials in common formats are injected into
corpus excerpts and generated config files, along with similar-looking non-secret values as hard negatives.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.secret_patterns import find_pattern_spans
from touchledger.llm.tables import hash_sample, valid_utf8_text

# In the templates below, <x8> expands to 8 random characters from alphabet x, and <x8-20> to between 8 and 20.
_ALPHABETS = {
    "d": string.digits,
    "h": "0123456789abcdef",
    "c": string.ascii_uppercase + string.digits,
    "l": string.ascii_lowercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "u": string.ascii_letters + string.digits + "-_",
    "b": string.ascii_letters + string.digits + "+/",
}
_KEY_TEMPLATES = (
    "ghp_<a36> github_pat_<a22>_<a59> glpat-<u20> sk-<a32-48> sk_live_<a24> xoxb-<d11>-<d12>-<a24> AIza<u35> AKIA<c16> "
    "ASIA<c16> hf_<a34> npm_<a36> SG.<u22>.<u43> eyJ<a17-33>.eyJ<a30-60>.<u43> <b40> <b42>== <a20-48> <l28-40> <h32-64>"
).split()
_PASSWORD_TEMPLATES = "<a8-16> <l8-14> {word}<d2-4> {Word}<d1-4>! {Word}{Word}<d2> {word}_{word}<d1-3> <a6>#<a4>".split()
_NON_SECRET_TEMPLATES = (
    "<d16>|<d4>-<d4>-<d4>-<d4>|<d1-3>.<d1-3>.<d1-3>.<d1-3>|+<d1> (<d3>) <d3>-<d4>|<d1-12>|20<d2>-<d2>-<d2>|"
    "{word}.<d1-2>@{word}<d1>.example.com|{word}@{word}.org|v<d1>.<d1-2>.<d1>|<h8>-<h4>-<h4>-<h4>-<h12>|#<h6>|<h7>|"
    "https://{word}.com/{word}/{word}-<d3>.html|/usr/{word}/{word}_{word}.py|get{Word}{Word}By{Word}|{WORD}_{WORD}|"
    "{word}{word}{word}{word}|{Word}{word}{word}|{WORD}{WORD}{WORD}|utf8|sha256|x86_64|true|{word}|{word}<d1-4>"
).split("|")
_PLACEHOLDERS = "${{{WORD}}} <{WORD}> **** null none".split()

_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey key auth credential client_secret access_token "
    "private_key db_pass aws_secret_access_key"
).split()
_NON_SECRET_NAMES = "name user host id url version path email phone date color mode port commit request_id".split()
_ASSIGNMENT_TEMPLATES = [
    '{name} = "\0"',
    "{name}=\0",
    "{name}: \0",
    '"{name}": "\0",',
    "export {name}='\0'",
    "--{name} \0",
]
_PASSWORD_PHRASES = [
    "my password is \0",
    "the {name} is \0",
    "postgres://{word}:\0@{word}.net/db",
]
_KEY_PHRASES = ["\0", "\0", "Authorization: Bearer \0", "use \0.", "(\0)"]
_MENTION_TEMPLATES = [
    "the {name} is {word}",
    "a {name} {word} {word}",
    "bearer of {word}",
    "forgot your {name}?",
]

_EXCERPT_CHARS = 400


def generate_synthetic_examples(
    docs: DataFrame, examples: int = 3_000, max_excerpts: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return `examples` rows of `text` and `spans`, generated from up to `max_excerpts` short document excerpts.

    Matches of the fixed patterns are also labelled as secrets. If `docs` is empty, only config files are generated.
    """
    text = valid_utf8_text()
    start = 1 + F.pmod(
        F.xxhash64(text), F.greatest(F.length(text) - _EXCERPT_CHARS, F.lit(1))
    )
    sample_df = hash_sample(
        docs.select(
            "doc_id", F.substring(text, start, _EXCERPT_CHARS).alias("excerpt")
        ),
        max_excerpts,
    )
    excerpts = [row.excerpt for row in sample_df.collect()] or [""]
    rows = [
        _ExampleBuilder(f"{seed} {i}", excerpts[i % len(excerpts)]).row()
        for i in range(examples)
    ]
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    schema = pa.schema({"text": pa.string(), "spans": spans_type})
    return docs.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


class _ExampleBuilder:
    """Builds one training example. The output is deterministic for a given seed and excerpt."""

    def __init__(self, seed: str, excerpt: str):
        self._random = random.Random(seed)
        self._excerpt = excerpt
        self._words = (
            re.findall(r"[^\W\d_]{2,12}", excerpt.lower()) or _NON_SECRET_NAMES
        )
        self._text, self._spans = "", []

    def row(self) -> dict:
        if self._excerpt and self._random.random() < 0.8:
            words = self._excerpt.split(" ")
            first_split, second_split = sorted(
                self._random.choices(range(len(words) + 1), k=2)
            )
            for chunk in (words[:first_split], words[first_split:second_split]):
                self._text += " ".join([*chunk, ""])
                self._add_phrase(self._random.choice(" \n"))
            self._text += " ".join(words[second_split:])
        else:
            for _ in range(self._random.randint(1, 8)):
                self._add_phrase("\n")
        spans = [
            (start, end) for _, start, end in find_pattern_spans(self._text)
        ] + self._spans
        return {"text": self._text, "spans": spans}

    def _add_phrase(self, separator: str) -> None:
        is_secret, context_templates, names, value_templates = self._random.choices(
            [
                (
                    True,
                    _ASSIGNMENT_TEMPLATES + 2 * _KEY_PHRASES,
                    _SECRET_NAMES,
                    _KEY_TEMPLATES,
                ),
                (
                    True,
                    _ASSIGNMENT_TEMPLATES + _PASSWORD_PHRASES,
                    _SECRET_NAMES,
                    _PASSWORD_TEMPLATES,
                ),
                (
                    False,
                    _ASSIGNMENT_TEMPLATES + 8 * ["\0"],
                    _NON_SECRET_NAMES,
                    _NON_SECRET_TEMPLATES,
                ),
                (False, _ASSIGNMENT_TEMPLATES, _SECRET_NAMES, _PLACEHOLDERS),
                (False, _MENTION_TEMPLATES, _SECRET_NAMES, [""]),
            ],
            weights=[5, 3, 8, 1, 2],
        )[0]
        name = self._random.choice([str.lower, str.upper])(self._random.choice(names))
        prefix, _, suffix = self._filled(
            self._random.choice(context_templates), name
        ).partition("\0")
        value = self._filled(self._random.choice(value_templates), name)
        start = len(self._text) + len(prefix)
        self._text += prefix + value + suffix + separator
        if is_secret:
            self._spans.append((start, start + len(value)))

    def _filled(self, template: str, name: str) -> str:
        def sample_chars(match: re.Match) -> str:
            length = self._random.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(self._random.choices(_ALPHABETS[match[1]], k=length))

        def sample_word(match: re.Match) -> str:
            case_fn = {"word": str.lower, "Word": str.title, "WORD": str.upper}[
                match[1]
            ]
            return case_fn(self._random.choice(self._words))

        template = re.sub(r"<([a-z])(\d+)(?:-(\d+))?>", sample_chars, template)
        return re.sub(r"\{(word|Word|WORD)\}", sample_word, template).format(name=name)
