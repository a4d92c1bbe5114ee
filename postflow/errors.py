"""Exceptions that callers can catch and handle."""


class PostflowError(Exception):
    """Base class for all postflow errors."""


class SchemaMismatchError(PostflowError, ValueError):
    """A required source column is missing or has the wrong type."""


class UnknownReadMode(PostflowError, ValueError):
    """A subscription specifies an unknown read mode."""


class AlreadyRunningError(PostflowError):
    """Another consumer is already using the same checkpoint."""


class DestinationMismatchError(PostflowError):
    """The destination does not match the job's checkpoint."""


class ConcurrentUpdateError(PostflowError):
    """Another writer changed a table first. Nothing was written, and the job can be rerun."""
