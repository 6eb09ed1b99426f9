"""Exceptions that abort a job before it commits any changes."""


class StarloomError(Exception):
    """Base class for all Starloom exceptions."""


class IntegrityError(StarloomError):
    """Raised when changes would violate a key, foreign key or length constraint."""


class ConcurrentWriteError(StarloomError):
    """Raised when another job committed to the same store first."""
