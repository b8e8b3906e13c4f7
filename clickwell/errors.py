"""Errors raised by the loaders and validators."""


class ClickwellError(Exception):
    """Base class of every error this library raises on purpose."""


class MissingColumnsError(ClickwellError):
    """An export lacks required columns; ``missing`` lists them sorted."""

    def __init__(self, missing, source=""):
        self.missing = sorted(missing)
        where = f" in {source}" if source else ""
        super().__init__(f"missing required columns{where}: {self.missing}")


class MissingInputError(ClickwellError):
    """An input file or folder does not exist."""


class ConstraintViolation(ClickwellError):
    """A write was refused because it breaks a NOT NULL or key rule.

    ``report`` holds the offending counts as plain Python rows.
    """

    def __init__(self, message, report=None):
        self.report = report or []
        super().__init__(message)


class StaleWriteError(ClickwellError):
    """A table changed between the read that a write was derived from and its publication."""


class LoadStopped(ClickwellError):
    """Raised by a stop hook to interrupt a load at a chosen point."""
