"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The input does not meet the job's requirements."""


class MissingTableError(InputError):
    """A required table was not found at the given location."""


class MissingColumnError(InputError):
    """A required column is missing from the table."""


class ColumnCollisionError(InputError):
    """An operation would produce duplicate column names."""
