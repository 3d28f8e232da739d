"""Custom exceptions raised by the library."""


class ForecourtError(Exception):
    """Base class for all Forecourt exceptions."""


class MissingInputError(ForecourtError, FileNotFoundError):
    """Raised when a table, file or saved model is missing or incomplete."""


class MissingColumnsError(ForecourtError, ValueError):
    """Raised when a table is missing required columns."""


class DataCheckError(ForecourtError, ValueError):
    """Raised when a table fails a data quality check that a job depends on."""


class NotFittedError(ForecourtError, ValueError):
    """Raised when predicting with a model that has not been fitted."""
