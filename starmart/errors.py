"""Exceptions that jobs raise to avoid publishing unreliable results."""


class StarmartError(Exception):
    """Base class of the errors raised by this package."""


class InputError(StarmartError):
    """An input is missing or does not match the expected schema."""


class LoadRefused(StarmartError):
    """Incoming rows violate warehouse constraints, so nothing was published."""

    def __init__(self, findings: dict[str, int]):
        self.findings = findings
        details = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(findings.items())
        )
        super().__init__(f"load refused: {details}")


class ConcurrentPublishError(StarmartError):
    """Another job published to the same folder after this one had opened it."""
