"""Exceptions that callers are expected to handle."""


class JobError(Exception):
    """Raised when a job aborts, leaving its targets unchanged."""


class BadInputError(JobError):
    """Raised when a job in strict mode encounters input it would otherwise quarantine."""

    def __init__(self, rejected: int, quarantine: str):
        super().__init__(
            f"{rejected} bad input rows; see table {quarantine} for the reasons"
        )
        self.rejected = rejected
