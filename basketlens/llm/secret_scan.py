"""Detect and redact credentials, including those that are only recognisable from context.

A credential has up to three parts: an identifier, a secret and an endpoint. Matches from strong detectors
are always reported. Weak matches, such as a user name, a host or a random string, are usually harmless,
so they are reported only if an interval join finds a complementary part nearby in the same paragraph.
Links never cross documents, so the join runs map-side and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from basketlens.llm.batches import map_text_chunks
from basketlens.llm.columns import temp_column_name, with_struct_fields

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET,),
    SECRET: (IDENTIFIER, ENDPOINT),
    ENDPOINT: (SECRET,),
}
MAX_LINK_DISTANCE = 200


class Detector(NamedTuple):
    """A detection rule for one kind of credential part.

    ``pattern`` must be valid in both RE2 and Python. Its ``value`` group must have at least ``min_length``
    characters and ``min_entropy`` bits per character. A strong detector reports the whole match,
    and a weak one only the value.
    """

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0
    strong: bool = False


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i){key_pattern}["']?\x20*[:=]\x20*["']?(?P<value>{value_pattern})"""


# Common config keys that hold secrets, and the characters allowed in their values.
_SECRET_ASSIGNMENT_PATTERN = _assignment_pattern(
    "(?:password|passwd|secret|token|api_?key)", "[A-Za-z0-9+/_.=-]+"
)
_ANY_VALUE_PATTERN = r"""[^\s"',;]+"""

DETECTORS = (
    Detector("assign", SECRET, _SECRET_ASSIGNMENT_PATTERN, min_length=6, strong=True),
    Detector("access", IDENTIFIER, r"(?P<value>AKIA[A-Z0-9]{16,})", strong=True),
    Detector("hex", SECRET, r"(?P<value>[0-9a-f]{24,})", strong=True),
    Detector(
        "password",
        SECRET,
        _assignment_pattern(
            r"(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key)",
            _ANY_VALUE_PATTERN,
        ),
    ),
    Detector("password", SECRET, r"://[^\s:/@]*:(?P<value>[^\s/@]+)@"),
    Detector(
        "random",
        SECRET,
        r"""(?:^|[\s"'=:,(])(?P<value>[A-Za-z0-9+][A-Za-z0-9+/_-]{27,}={0,2})""",
        28,
        4.2,
    ),
    Detector(
        "user",
        IDENTIFIER,
        _assignment_pattern(
            r"(?:\b|_)(?:user(?:_?name)?|login|(?:client|key|u)_?id)",
            _ANY_VALUE_PATTERN,
        ),
    ),
    Detector("user", IDENTIFIER, r"://(?P<value>[^\s:/@]+):[^\s/@]+@"),
    Detector("session", IDENTIFIER, r"\b(?P<value>ASIA[A-Z0-9]{16})\b"),
    Detector(
        "host",
        ENDPOINT,
        r"://(?:[^\s/@]+@)?(?P<value>[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?::[0-9]+)?)",
    ),
    Detector(
        "host",
        ENDPOINT,
        _assignment_pattern(
            r"(?:\b|_)(?:host(?:name)?|server|endpoint)", _ANY_VALUE_PATTERN
        ),
    ),
    Detector(
        "host", ENDPOINT, r"\b(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]+)?)\b"
    ),
)

_PARAGRAPH_BREAK_PATTERN = re.compile(r"\n[ \t\r]*\n")
_SECRETS_SCHEMA = "secrets ARRAY<STRUCT<kind: STRING, role: STRING, start: BIGINT, end: BIGINT, linked: BOOLEAN>>"


class _Finding(NamedTuple):
    start: int
    rank: int
    end: int
    detector: Detector
    linked: bool = False

    @property
    def reported(self) -> bool:
        return self.linked or self.detector.strong


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Add a ``secrets`` column of reported findings, sorted by start offset and then by detector order.

    Each finding has ``kind``, ``role``, ``start`` and ``end`` (in code points, end exclusive), and
    ``linked``: whether a complementary finding lies at most ``max_distance`` code points before or after it,
    with no blank line between. Weak matches contained in an earlier finding are redundant and are
    dropped. Null and empty texts have no secrets, and every row is scanned independently.
    """

    def to_record(finding: _Finding) -> tuple:
        return (
            finding.detector.kind,
            finding.detector.role,
            finding.start,
            finding.end,
            finding.linked,
        )

    def scan_chunk(texts: pa.Array) -> dict:
        findings_by_row = _scan_texts(texts, detectors, max_distance)
        return {
            "secrets": [
                [to_record(finding) for finding in findings if finding.reported]
                for findings in findings_by_row
            ]
        }

    return with_struct_fields(
        documents, map_text_chunks("text", scan_chunk, _SECRETS_SCHEMA)
    )


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Replace each contiguous span of ``text`` that ``find_secrets`` reports with a single ``mask``.

    A span extends to the end of any weak match that starts inside it, so a password is fully redacted even if
    it contains a character that the strong detector stops at. ``n_chars``, if present, is updated to the new
    length. Rows without secrets, including null texts, are unchanged.
    """

    def redact_chunk(texts: pa.Array) -> dict:
        indexed_findings = enumerate(_scan_texts(texts, detectors, max_distance))
        return {
            "masked": [
                _mask_findings(texts[row].as_py(), findings, mask) if findings else None
                for row, findings in indexed_findings
            ]
        }

    masked_column = temp_column_name()
    updates = {
        "text": coalesce(masked_column, "text"),
        "n_chars": coalesce(length(masked_column), "n_chars"),
    }
    scanned = documents.withColumn(
        masked_column, map_text_chunks("text", redact_chunk, "masked STRING")["masked"]
    )
    return scanned.withColumns(
        {name: updates[name] for name in updates if name in documents.columns}
    ).drop(masked_column)


def _scan_texts(
    texts: pa.Array, detectors: Sequence[Detector], max_distance: int
) -> list[list[_Finding]]:
    """Return all findings for each text, reported or not. A fast RE2 prefilter skips most texts."""
    patterns = [
        detector.pattern
        for detector in detectors
        if detector.strong or detector.role == SECRET
    ]
    prefilter = "|".join(
        f"(?:{pattern.replace('(?P<value>', '(?:')})" for pattern in patterns
    )
    findings_by_row = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
    ):
        text = texts[row].as_py()
        breaks = [match.start() for match in _PARAGRAPH_BREAK_PATTERN.finditer(text)]
        findings_by_row[row] = list(
            _link_findings(
                _drop_nested_findings(sorted(_find_candidates(text, detectors))),
                [-1, *breaks, len(text)],
                max_distance,
            )
        )
    return findings_by_row


def _find_candidates(text: str, detectors: Sequence[Detector]) -> Iterator[_Finding]:
    for rank, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, text, re.ASCII):
            if (
                len(match["value"]) >= detector.min_length
                and _shannon_entropy(match["value"]) >= detector.min_entropy
            ):
                start, end = match.span(0 if detector.strong else "value")
                yield _Finding(start, rank, end, detector)


def _shannon_entropy(value: str) -> float:
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


def _drop_nested_findings(findings: list[_Finding]) -> list[_Finding]:
    retained, max_end = [], 0
    for finding in findings:
        if finding.detector.strong or finding.end > max_end:
            retained.append(finding)
            max_end = max(max_end, finding.end)
    return retained


def _link_findings(
    findings: list[_Finding], paragraph_bounds: list[int], max_distance: int
) -> Iterator[_Finding]:
    """Set ``linked`` on each finding with an interval semi-join, using binary search to avoid comparing all pairs."""
    starts = {
        role: [finding.start for finding in findings if finding.detector.role == role]
        for role in COMPLEMENTARY_ROLES
    }
    ends = {
        role: sorted(
            finding.end for finding in findings if finding.detector.role == role
        )
        for role in COMPLEMENTARY_ROLES
    }
    for finding in findings:
        paragraph = bisect_right(paragraph_bounds, finding.start)
        any_before = partial(
            _any_between,
            max(finding.start - max_distance, paragraph_bounds[paragraph - 1] + 1),
            finding.start,
        )
        any_after = partial(
            _any_between,
            finding.end,
            min(finding.end + max_distance, paragraph_bounds[paragraph]),
        )
        linked = any(
            any_before(ends[role]) or any_after(starts[role])
            for role in COMPLEMENTARY_ROLES[finding.detector.role]
        )
        yield finding._replace(linked=linked)


def _any_between(low: int, high: int, ordered: list[int]) -> bool:
    return bisect_left(ordered, low) < bisect_right(ordered, high)


def _mask_findings(text: str, findings: list[_Finding], mask: str) -> str:
    pieces, masked_end = [], -1
    for finding in findings:
        if finding.reported and finding.start > masked_end:
            pieces += [text[max(masked_end, 0) : finding.start], mask]
        if finding.reported or finding.start < masked_end:
            masked_end = max(masked_end, finding.end)
    return "".join(pieces) + text[masked_end:]
