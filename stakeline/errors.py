"""User-facing exceptions with actionable error messages."""


class StakelineError(Exception):
    """Base class for fatal job errors. The CLI prints the message instead of a traceback."""


class SchemaDriftError(StakelineError):
    """A release is missing a required field, or has headers that collide after normalization."""


class UnresolvedSourceError(StakelineError):
    """A required source has no dataset id in the catalog."""


class MissingInputError(StakelineError):
    """A stage's input is missing because the upstream stage has not run."""


class SizeLimitExceededError(StakelineError):
    """A table that must be small, such as a list of headers, exceeded its size limit."""
