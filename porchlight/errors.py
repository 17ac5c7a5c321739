"""User-facing exceptions raised by Porchlight jobs."""


class PorchlightError(Exception):
    """Base class for errors that can be fixed by changing the input or configuration."""


class MissingInputError(PorchlightError):
    """An input file, directory or table does not exist."""


class SchemaError(PorchlightError):
    """An input is missing a required column or has an unexpected structure."""


class MalformedRecordError(PorchlightError):
    """A record cannot be parsed without losing data or misaligning fields."""


class RowCountError(PorchlightError):
    """A step unexpectedly dropped or added rows."""


class ConfigurationError(PorchlightError):
    """A job setting or parameter is missing or invalid."""


class RunStoppedError(PorchlightError):
    """A staged run was stopped on request; the next attempt will resume it."""
