"""Exceptions for job failures caused by invalid data or the runtime environment."""

from collections.abc import Mapping


class TillrollError(Exception):
    """Base class for all tillroll exceptions."""


class MalformedRecordsError(TillrollError):
    """Raised in strict mode when an export line is not a JSON object with an ID."""


class KeyViolationError(TillrollError):
    """Raised when a key is null or shared by multiple distinct rows."""


class LimitViolationError(TillrollError):
    """Raised in strict mode when staged values exceed the limits of their warehouse columns."""


class MissingTableError(TillrollError):
    """Raised when reading a table that has no published version."""


class ConcurrentWriteError(TillrollError):
    """Raised when another job published a table while this job was modifying it."""


class PartialFailureError(TillrollError):
    """Raised when some independent steps failed and the remaining steps completed."""

    def __init__(
        self, failures: Mapping[str, BaseException], results: Mapping[str, object]
    ):
        self.failures = dict(failures)
        self.results = dict(results)
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
