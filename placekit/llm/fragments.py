"""A monoid for merging the token alignments of adjacent byte ranges.

Two tokenizations of a text, A and B, are traversed together. Each *step* advances to the next byte
offset at which a token ends, and so represents one pair of overlapping tokens. A *cut* is a token
boundary shared by both, and the tokens between two cuts form a *group*. A token belongs to the
range in which it ends.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from placekit.llm.byte_tokenizers import Tokens

A_ENDS, B_ENDS = 1, 2
CUT = A_ENDS | B_ENDS


@dataclass(frozen=True)
class Run:
    """Consecutive steps up to byte offset ``end``, with the ids of tokens ending at those steps."""

    end: int = 0
    a_ids: bytes = b""
    b_ids: bytes = b""
    steps: bytes = b""

    def __add__(self, other: Run) -> Run:
        ids = self.a_ids + other.a_ids, self.b_ids + other.b_ids
        return Run(max(self.end, other.end), *ids, self.steps + other.steps)


@dataclass(frozen=True)
class Fragment:
    """The partial alignment of a byte range. Addition is associative, with identity ``Fragment()``.

    The open ``prefix`` extends to the first cut, and is None if the range has no cut. The
    ``closed`` runs are complete groups, which adjacent ranges cannot affect. The open ``suffix``
    follows the last cut.
    """

    prefix: Run | None = None
    closed: tuple[Run, ...] = ()
    suffix: Run = Run()

    @classmethod
    def of_range(cls, start: int, end: int, a: Tokens, b: Tokens) -> Fragment:
        """Align the tokens that end after the offset ``start``, up to and including ``end``."""
        flags = np.zeros(end - start + 1, np.uint8)
        flags[a.ends - start] = A_ENDS
        flags[b.ends - start] |= B_ENDS
        steps = flags[flags != 0].tobytes()
        flag_bytes = flags.tobytes()
        if CUT not in steps:
            return cls(suffix=Run(end, a.ids.tobytes(), b.ids.tobytes(), steps))
        ends = start + flag_bytes.index(CUT), start + flag_bytes.rindex(CUT), end
        a_bounds, b_bounds = (
            [0, *side.ends.searchsorted(ends, "right").tolist()] for side in (a, b)
        )
        step_bounds = 0, steps.index(CUT) + 1, steps.rindex(CUT) + 1, len(steps)
        prefix, closed, suffix = (
            Run(
                ends[i],
                a.ids[a_bounds[i] : a_bounds[i + 1]].tobytes(),
                b.ids[b_bounds[i] : b_bounds[i + 1]].tobytes(),
                steps[step_bounds[i] : step_bounds[i + 1]],
            )
            for i in range(3)
        )
        return cls(prefix, (closed,) if closed.steps else (), suffix)

    def __add__(self, other: Fragment) -> Fragment:
        if other.prefix is None:
            return replace(self, suffix=self.suffix + other.suffix)
        boundary_run = self.suffix + other.prefix
        if self.prefix is None:
            return replace(other, prefix=boundary_run)
        return Fragment(
            self.prefix, (*self.closed, boundary_run, *other.closed), other.suffix
        )
