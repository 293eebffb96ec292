"""Exceptions raised by the library."""


class DataQualityError(ValueError):
    """Raised when the input fails a data quality check that the job enforces."""


class IncompleteDeliveryError(DataQualityError):
    """Raised when part of a delivery is missing, so loading it would delete valid rows."""


class ConvergenceError(ArithmeticError):
    """Raised when an iterative fit does not converge within its iteration limit."""
