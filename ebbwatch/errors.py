"""Exceptions raised by ebbwatch jobs."""


class EbbwatchError(Exception):
    """Base class for errors in a job's input or output."""


class SettingsError(EbbwatchError, ValueError):
    """Settings are invalid, or differ from those used to build a job's existing state."""


class MissingInputError(EbbwatchError):
    """A required file, table, event set or model does not exist."""


class MissingColumnsError(EbbwatchError):
    """A table is missing required columns."""


class OutputConflictError(EbbwatchError):
    """An output path contains something other than a previous output of the same kind."""


class NotEnoughDataError(EbbwatchError):
    """The log is too short for a training snapshot, or the training data is missing a class."""


class DataValidationError(EbbwatchError):
    """A table violates a constraint that downstream steps rely on."""


class QualityGateError(EbbwatchError):
    """A model's evaluation metric is below the required threshold."""
