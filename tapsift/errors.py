"""Exceptions raised for problems with a job's input."""


class InputError(ValueError):
    """Base class for invalid input that prevents a job from running."""


class TooFewBucketsError(InputError):
    """Raised when there are fewer than two buckets, so the feature covariance is undefined."""


class InvalidLogLineError(InputError):
    """Raised in strict mode when a log line cannot be parsed as a packet."""


class SchemaMismatchError(InputError):
    """Raised when a required column is missing or has the wrong data type."""


class DataNotFoundError(FileNotFoundError):
    """Raised when a table or model is read before it has been written."""


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit reaches its iteration limit without converging."""
