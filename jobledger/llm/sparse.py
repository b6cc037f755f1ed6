"""Incidence matrices in compressed sparse row (CSR) format, multiplied with Gustavson's algorithm (1978)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

MAX_TERMS = 1 << 18


class ProductRows(NamedTuple):
    """The non-zero entries of consecutive rows of a matrix product, in row-major coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class IncidenceMatrix:
    """A binary CSR matrix with `width` columns. Row `i` is non-zero at `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    @classmethod
    def of_ranges(cls, bounds: np.ndarray) -> IncidenceMatrix:
        """Build a matrix whose row `i` covers columns `[bounds[i], bounds[i + 1])`. `bounds[0]` must be 0."""
        return cls(bounds, np.arange(bounds[-1]), int(bounds[-1]))

    def transposed(self) -> IncidenceMatrix:
        """Return the transpose, which lists the non-zero rows of each column."""
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        starts = _counts_to_offsets(np.bincount(self.columns, minlength=self.width))
        return IncidenceMatrix(
            starts, rows[np.argsort(self.columns, kind="stable")], len(self.starts) - 1
        )

    def times(self, other: IncidenceMatrix) -> Iterator[ProductRows]:
        """Yield the matrix product in blocks of whole rows, each summing about `MAX_TERMS` terms.

        Output row `i` is the sum of the rows of `other` selected by the non-zeros of row `i`. A dense accumulator
        spans its minimum to maximum column, so the cost is linear when those columns are close together.
        """
        term_starts = other.starts[self.columns]
        fanouts = other.starts[self.columns + 1] - term_starts
        nonzero_offsets = _counts_to_offsets(fanouts)
        row_offsets = nonzero_offsets[self.starts]
        block_starts = (
            np.searchsorted(
                row_offsets, np.arange(0, row_offsets[-1], MAX_TERMS), "right"
            )
            - 1
        )
        for start_row, end_row in pairwise(
            [*np.unique(block_starts), len(self.starts) - 1]
        ):
            nonzeros = slice(self.starts[start_row], self.starts[end_row])
            bounds = row_offsets[start_row : end_row + 1]
            shifts = np.repeat(
                term_starts[nonzeros] - nonzero_offsets[nonzeros], fanouts[nonzeros]
            )
            terms = other.columns[np.arange(bounds[0], bounds[-1]) + shifts]
            nonempty_rows = np.flatnonzero(np.diff(bounds))
            yield _accumulate(
                start_row + nonempty_rows, bounds[nonempty_rows] - bounds[0], terms
            )


def _accumulate(
    rows: np.ndarray, term_starts: np.ndarray, terms: np.ndarray
) -> ProductRows:
    """Count the occurrences of each column index in each row's `terms`. All accumulators share one array."""
    term_rows = np.repeat(np.arange(len(rows)), np.diff(term_starts, append=len(terms)))
    min_cols = terms[term_starts]
    max_cols = terms[term_starts]
    np.minimum.at(min_cols, term_rows, terms)
    np.maximum.at(max_cols, term_rows, terms)
    widths = max_cols - min_cols + 1
    shifts = _counts_to_offsets(widths)[:-1] - min_cols
    sums = np.bincount(terms + shifts[term_rows])
    nonzero_idx = np.flatnonzero(sums)
    row_idx = np.repeat(np.arange(len(rows)), widths)[nonzero_idx]
    return ProductRows(rows[row_idx], nonzero_idx - shifts[row_idx], sums[nonzero_idx])


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(counts))
