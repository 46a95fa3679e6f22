"""Exceptions raised by densefit."""


class InvalidInputError(ValueError):
    """The input contains an invalid record that cannot be skipped, or has too few records for the job."""


class NoUniqueFitError(ValueError):
    """Least squares has many solutions: the features are linearly dependent or the samples too few."""


class NotConvergedError(ArithmeticError):
    """An iterative fit did not converge to the requested tolerance."""


class ModelTooLargeError(ValueError):
    """A model table is too large to collect to the driver or broadcast to tasks."""


class ProgressMismatchError(ValueError):
    """The checkpoint was written by a run with different parameters or input data."""
