"""Find secrets in texts: known forms, and random strings that a tokenizer cannot shorten.

Three forms are always reported: a value assigned to a name such as ``password``, a cloud access
key, and a long run of hexadecimal digits.  What else could be a secret is told by its tokens.  A
vocabulary learned from written language covers words and names with few tokens, but needs about
one for every character or two of a random string.  Digests that publicly name a file, and
identifiers made of words and numbers, are left out first.

Texts are read whole.  A null or empty text has no secrets, every row gives one row, and rows
that repeat are each scanned.  Positions count code points; an end is exclusive.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: The kinds of secrets, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
KNOWN_KINDS = KINDS[:3]

ASSIGNED = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED_CHARS = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

#: A run of characters that could be a key or token.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Digests that name public content: upper-case hexadecimal ones, and those with their algorithm in front.
KNOWN_DIGEST = re.compile(r"(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128}|sha\d+[-=][A-Za-z0-9+/=]+)")
UUID = re.compile(r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}")
#: Words in any common case and numbers, joined by marks or by a change of case.
IDENTIFIER = re.compile(r"[+/_=-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[A-Za-z](?![A-Za-z]))[+/_=-]*+)++")

#: How the byte-level vocabulary cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters tokenized at once: merging takes more than linear time in the length of a word.
TOKENIZED_CHARS = 512


class TokenCounter:
    """The number of tokens of a string under a tiktoken vocabulary."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> int:
        parts = (text[k : k + TOKENIZED_CHARS] for k in range(0, len(text), TOKENIZED_CHARS))
        return sum(len(self.encoding.encode_ordinary(part)) for part in parts)


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret of a known form; kinds may overlap."""
    found = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m["value"]) >= ASSIGNED_CHARS]
    found += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]


def random_strings(text: str, count_tokens: TokenCounter, most_chars_per_token: float) -> list[tuple[int, int, str]]:
    """Start, end and kind of the strings that take a token for every few characters."""
    found = []
    for m in CANDIDATE.finditer(text):
        run = m.group()
        if KNOWN_DIGEST.fullmatch(run) or UUID.fullmatch(run) or IDENTIFIER.fullmatch(run):
            continue
        if len(run) < most_chars_per_token * count_tokens(run):
            found.append((*m.span(), "random"))
    return found


def secrets_in(text: str, count_tokens: TokenCounter, most_chars_per_token: float) -> list[dict]:
    """All secrets of a text by start; random strings only where no known form lies."""
    found = sorted(known_secrets(text), key=lambda s: (s[0], KINDS.index(s[2])))
    free, k, reach = [], 0, -1
    for start, end, kind in random_strings(text, count_tokens, most_chars_per_token):
        while k < len(found) and found[k][0] < end:
            reach, k = max(reach, found[k][1]), k + 1
        if reach <= start:
            free.append((start, end, kind))
    merged = sorted(found + free, key=lambda s: (s[0], KINDS.index(s[2])))
    return [{"kind": kind, "start": start, "end": end} for start, end, kind in merged]


def find_secrets(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    most_chars_per_token: float = 2.0,
    column: str = "text",
    result: str = "secrets",
) -> DataFrame:
    """The other columns of ``docs`` and ``result``, the array of (kind, start, end) of all secrets.

    The vocabulary file must lie at the same path on every machine; by default it is taken from
    the folder named by TOKENIZER_DIR.  A column of ``docs`` called ``result`` gives way to it.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kept = [f for f in docs.schema if f.name.lower() not in (column.lower(), result.lower())]
    schema = T.StructType([*kept, T.StructField(result, T.ArrayType(T.StructType.fromDDL("kind string, start bigint, end bigint")))])
    kind = to_arrow_type(schema[result].dataType)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = TokenCounter(path)
        for batch in batches:
            found = [secrets_in(x.as_py() or "", count_tokens, most_chars_per_token) for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(found, kind)], names=schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{column}`").cast("string").alias("__text")).mapInArrow(scan, schema)


def listed(spans: Column) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(found: DataFrame, result: str = "secrets") -> DataFrame:
    """Replace the spans by their counts per known kind, a checksum of those kinds, and all spans as one text."""
    spans = F.col(result)

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in KNOWN_KINDS]
    others = [F.col(f"`{c}`") for c in found.columns if c != result]
    return found.select(*others, *counts, F.sha2(listed(of(*KNOWN_KINDS)), 256).alias("base_sha256"), listed(spans).alias("spans"))
