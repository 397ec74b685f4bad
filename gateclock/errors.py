"""Exceptions with user-facing messages for problems in a job's input or configuration."""


class GateclockError(Exception):
    """Base class for all gateclock exceptions."""


class MissingInputError(GateclockError, FileNotFoundError):
    """A required file, folder or stored table does not exist."""


class MissingColumnError(GateclockError, ValueError):
    """An input is missing a required column."""


class StorageError(GateclockError):
    """Shared storage is not configured, or rejected a change."""


class IntegrityError(GateclockError):
    """Tables staged for publishing are inconsistent with each other."""
