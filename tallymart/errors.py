"""Exceptions for invalid input, failed output verification and write conflicts."""


class LayoutError(ValueError):
    """Raised when a file's header does not match the expected layout."""


class VerificationError(RuntimeError):
    """Raised when stored data fails verification."""


class ConcurrentLoadError(RuntimeError):
    """Raised when a concurrent load modifies a table that this load is using. Safe to retry."""
