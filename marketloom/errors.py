"""Exceptions raised when a job's input cannot produce a meaningful result."""


class MissingInputError(FileNotFoundError):
    """A required table, file or column is missing."""


class NoMatchingHeadlinesError(ValueError):
    """No headline matches any keyword, which suggests the wrong feed or keyword list."""


class MalformedInputError(ValueError):
    """An input file cannot be parsed unambiguously or without losing records."""
