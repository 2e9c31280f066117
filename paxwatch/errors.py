"""Exceptions for input, configuration and storage failures."""


class InputError(ValueError):
    """The input is invalid and cannot be processed."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""


class BadPeriodError(InputError):
    """Raised in strict mode when a record's period is not a valid YYYYMM."""


class RejectedFileError(InputError):
    """Raised in strict mode when a file is skipped, unreadable or malformed, has no CSV or lacks required headers."""


class MissingExportError(FileNotFoundError):
    """An export is missing or incomplete."""


class SetupError(RuntimeError):
    """The Spark session is missing required configuration."""


class StorageError(Exception):
    """A storage failure interrupted a file read. This does not imply the file is invalid, so the task is retried."""
