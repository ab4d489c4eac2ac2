"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """A half-open range ``[start, end)`` with the cumulative score at its start (``low``) and end (``high``)."""

    start: int
    end: int
    low: int
    high: int


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, ISMB 1999).

    ``positive_segments`` holds one segment per positive score, in sequence order. The result contains the
    highest-scoring segment and, recursively, the maximal segments on either side of it, sorted by
    position.
    """
    segments: list[Segment] = []
    prev_lower_indices: list[int] = []
    for segment in positive_segments:
        while True:
            index = len(segments) - 1
            while index >= 0 and segments[index].low >= segment.low:
                index = prev_lower_indices[index]
            if index < 0 or segments[index].high >= segment.high:
                break
            segment = Segment(
                segments[index].start, segment.end, segments[index].low, segment.high
            )
            del segments[index:], prev_lower_indices[index:]
        segments.append(segment)
        prev_lower_indices.append(index)
    return segments


class ExtremeValues(NamedTuple):
    """Null model: n random tokens yield ``n * density * exp(-decay * s)`` expected segments scoring at least s.

    The maximum segment score then follows a Gumbel distribution (Karlin and Altschul, PNAS 1990).
    """

    decay: float
    density: float

    @classmethod
    def fit(cls, scores: Sequence[float], num_tokens: int) -> "ExtremeValues":
        """Estimate the parameters from all segment scores of background sequences totalling ``num_tokens`` tokens.

        One pseudo-observation of score 1 acts as a prior, since log-odds scores have a theoretical decay of 1.
        """
        return cls(
            (len(scores) + 1) / (math.fsum(scores) + 1),
            (len(scores) + 1) / (num_tokens + 1),
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log E-value of ``score`` in a sequence of ``num_tokens`` tokens."""
        return self.decay * score - math.log(self.density * num_tokens)

    def evidence(self, scores: Sequence[float], num_tokens: int) -> float:
        """Return the negative log p-value of a sequence's top segments combined, or 0 if there are none.

        The top segment is tested against the Gumbel distribution, and the top r against the tail of their sum
        (Karlin and Altschul, PNAS 1993). The most significant r is used.
        """
        normalized_scores = sorted(
            (self.surprise(score, num_tokens) for score in scores), reverse=True
        )
        if not normalized_scores:
            return 0.0
        score_sum = normalized_scores[0]
        best = (
            score_sum
            if score_sum > 30
            else -math.log(-math.expm1(-math.exp(-score_sum)))
        )
        for count, normalized_score in enumerate(
            (value for value in normalized_scores[1:] if value > 1), start=2
        ):
            score_sum += normalized_score
            best = max(
                best,
                score_sum
                - (count - 1) * math.log(score_sum)
                + math.lgamma(count + 1)
                + math.lgamma(count),
            )
        return best
