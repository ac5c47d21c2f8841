"""Exceptions for errors that the user can fix."""


class InputError(ValueError):
    """Raised when a job's input is missing, empty or lacks required data."""
