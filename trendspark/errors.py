"""Exceptions that abort a job."""


class TrendsparkError(Exception):
    """Base class for trendspark exceptions."""


class MissingInputError(TrendsparkError):
    """A file, table or report that the job needs does not exist."""


class MissingColumnError(TrendsparkError):
    """An input is missing a required column."""


class InputModifiedError(TrendsparkError):
    """A file was modified while the job was copying it."""


class LossyCastError(TrendsparkError):
    """A stored value cannot be cast to its column's declared type without data loss."""


class NotTrainableError(TrendsparkError):
    """The model cannot be fitted on the training data, for example because it contains only one class."""


class ModelStoreError(TrendsparkError):
    """A stored model is missing, incomplete or incompatible with the inputs."""


class ConcurrentWriteError(TrendsparkError):
    """Another writer published to the same location first."""


class MissingImageDecoderError(TrendsparkError):
    """A required image decoder is not installed, and the caller chose to treat this as an error."""


class OutputPathConflictError(TrendsparkError):
    """An export would overwrite data that is not from a previous export."""
