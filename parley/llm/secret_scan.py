"""Finds secrets in texts, including credentials that are split into several parts.

Some strings are secrets by their form. Others, such as a short password or a
user name, only count when the parts that complete them stand nearby.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SCOPE = 200  # characters at most between the end of a part and the start of the next that belongs to it

# Secrets by their form. Letters of the key words count in either case.
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_LENGTH = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Parts that mean little alone. Key words may end a longer name, such as DB_USER or db-host.
IDENTIFIER = re.compile(
    r"""(?<![^\W_])(?ai:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}"""
)
WEAK_SECRET = re.compile(
    r"""(?ai:(?<![^\W_])(?:pwd|pass|credential|client_?secret|password|passwd|secret|token|api_?key"""
    r"""|secret_?access_?key|access_?key|secret_?key))["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}"""
)
ENDPOINT = re.compile(
    r"""\b(?ai:[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+)|(?<![^\W_])(?ai:(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]{3,}(?::\d+)?)"""
)

KINDS = ("assign", "access", "hex", "identifier", "weak_secret", "endpoint")
SPAN = "array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    start: int
    kind: int  # place in KINDS
    end: int


class Reach:
    """Spans by start, each with the furthest end so far, as spans may overlap."""

    def __init__(self, spans: list[Span]) -> None:
        spans = sorted(spans)
        self.starts = [s.start for s in spans]
        self.ends = list(accumulate((s.end for s in spans), max))

    def within(self, gap: int, span: Span) -> bool:
        """Whether at most ``gap`` characters lie between ``span`` and one of these; -1 asks for a shared character."""
        before = bisect_right(self.starts, span.end + gap)
        return before > 0 and self.ends[before - 1] >= span.start - gap


def secrets_by_form(text: str) -> list[Span]:
    """Spans that count alone, leftmost and non-overlapping within a kind."""
    spans = []
    if ":" in text or "=" in text:
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    spans += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return spans + [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def linked_parts(text: str, known: list[Span]) -> list[Span]:
    """Weak identifiers, secrets and endpoints whose complementary parts lie within ``SCOPE``.

    An interval join over sorted starts. An identifier needs a secret, a secret
    an identifier, and an endpoint both. Parts that overlap a known secret
    are not reported again.
    """
    if ":" not in text and "=" not in text:
        return []
    weak = [
        Span(m.start(), kind, m.end())
        for kind, pattern in ((3, IDENTIFIER), (4, WEAK_SECRET), (5, ENDPOINT))
        for m in pattern.finditer(text)
    ]
    taken = Reach(known)
    identifiers = Reach([s for s in [*known, *weak] if s.kind in (1, 3)])
    secrets = Reach([s for s in [*known, *weak] if s.kind in (0, 2, 4)])
    needs = {3: (secrets,), 4: (identifiers,), 5: (identifiers, secrets)}
    return [s for s in weak if all(parts.within(SCOPE, s) for parts in needs[s.kind]) and not taken.within(-1, s)]


def find_secrets(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind; none for a null or empty text."""
    known = secrets_by_form(text or "")
    return sorted(known + linked_parts(text or "", known))


def secret_spans(text: Column) -> Column:
    """``find_secrets`` as an array of (kind, start, end), in code points with the end exclusive."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_secrets(t)] for t in texts],
            dtype=object,
        )

    return spans(text)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
