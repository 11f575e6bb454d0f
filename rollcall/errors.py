"""Custom exceptions raised to abort a job."""


class RunConfigError(ValueError):
    """Raised when a job's configuration is invalid, before any data is fetched."""


class OutputExistsError(FileExistsError):
    """Raised when the output folder already exists; jobs never overwrite existing output."""

    def __init__(self, path: str):
        super().__init__(f"{path} exists and will not be overwritten")


class IncompleteOutputError(RuntimeError):
    """Raised when an output folder's row count does not match the number of rows fetched."""
