"""Exceptions for invalid job input or configuration, with user-facing messages."""


class TallyhouseError(Exception):
    """Base class for all errors explicitly raised by this library."""


class InputError(TallyhouseError, ValueError):
    """An input table, file or argument is invalid."""


class MissingColumnsError(InputError):
    """A table is missing required columns."""

    def __init__(self, table: str, missing: list[str]):
        super().__init__(f"{table} lacks the required column(s): {', '.join(missing)}")
        self.missing = missing


class ModelError(TallyhouseError):
    """A model cannot be fitted, found or loaded."""


class ConfigurationError(TallyhouseError):
    """The Spark session is missing a required setting."""
