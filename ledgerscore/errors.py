"""Exceptions raised by jobs for invalid input data or models."""


class InputError(ValueError):
    """Raised when input data does not meet the requirements for processing."""


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or inconsistent."""
