"""QR factorization by column panels, for matrices too wide to transfer their full square R factor.

The triangular factor is stored as *strips*: the block of rows for one panel, from that panel to the last column.
Strips are keyed by width, and the zero columns to their left are not stored. New rows are processed left to right,
eliminating one panel per strip with a block of Householder reflections (Schreiber and Van Loan, 1989).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

PANEL_COLUMNS = 128

# Number of values (32 MiB) to buffer before updating the factor.
VALUES_PER_UPDATE = 1 << 22


class IncrementalQR:
    """The R factor of all rows added so far, as ``strips`` keyed by width. Never stores more rows than were added."""

    def __init__(self, width: int):
        self.width = width
        self.strips: dict[int, np.ndarray] = {}

    def take_in(self, blocks: Iterable[np.ndarray]) -> None:
        """Update the factor with samples or the strips of other factors. Narrower blocks are left-padded with zeros."""
        buffer, n_rows = [], 0
        for block in blocks:
            buffer.append(block)
            n_rows += len(block)
            if n_rows * buffer[0].shape[1] >= VALUES_PER_UPDATE:
                self._update(_pad_and_stack(buffer))
                buffer, n_rows = [], 0
        if buffer:
            self._update(_pad_and_stack(buffer))

    def diagonal(self) -> np.ndarray:
        """Return the absolute diagonal of R: each column's distance from the span of the preceding columns."""
        diagonal = np.zeros(self.width)
        for width, strip in self.strips.items():
            diagonal[-width:][: len(strip)] = np.abs(strip.diagonal())
        return diagonal

    def column_lengths(self) -> np.ndarray:
        norms = np.zeros(self.width)
        for width, strip in self.strips.items():
            norms[-width:] = np.hypot(norms[-width:], np.hypot.reduce(strip, axis=0))
        return norms

    def last_columns(self, count: int) -> np.ndarray:
        """Return the last ``count`` columns of R."""
        return _pad_and_stack(
            [
                self.strips[width][:, -count:]
                for width in sorted(self.strips, reverse=True)
            ]
        )

    def solve(self, inputs: int) -> np.ndarray:
        """Solve least squares for the column after the first ``inputs`` columns, which must be linearly independent."""
        coefficients = np.append(np.zeros(inputs), -1.0)
        for start in reversed(range(0, inputs, PANEL_COLUMNS)):
            size = min(PANEL_COLUMNS, inputs - start)
            strip = self.strips[self.width - start][:size, : inputs + 1 - start]
            solved_terms = strip[:, size:] @ coefficients[start + size :]
            coefficients[start : start + size] = np.linalg.solve(
                strip[:, :size], -solved_terms
            )
        return coefficients[:-1]

    def _update(self, rows: np.ndarray) -> None:
        while rows.size:
            width = rows.shape[1]
            rows = np.vstack([self.strips.get(width, rows[:0]), rows])
            raw_qr, tau = np.linalg.qr(rows[:, :PANEL_COLUMNS], mode="raw")
            count = len(tau)
            trailing = rows[:, PANEL_COLUMNS:]
            reflectors = np.triu(raw_qr[:count], 1)
            np.fill_diagonal(reflectors, 1.0)
            # Each reflection applies to the result of the previous ones, which couples them in a small triangular system.
            coupling = np.eye(count) + tau[:, None] * np.tril(
                reflectors @ reflectors.T, -1
            )
            trailing -= reflectors.T @ (
                np.linalg.solve(coupling, np.diag(tau)) @ (reflectors @ trailing)
            )
            self.strips[width], rows = (
                np.hstack([np.triu(raw_qr.T[:count]), trailing[:count]]),
                trailing[count:],
            )


def _pad_and_stack(blocks: list[np.ndarray]) -> np.ndarray:
    width = max(block.shape[1] for block in blocks)
    return np.vstack(
        [np.pad(block, [(0, 0), (width - block.shape[1], 0)]) for block in blocks]
    )
