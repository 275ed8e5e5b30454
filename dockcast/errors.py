"""Exceptions raised by jobs. Invalid options raise a plain ``ValueError``."""


class DataError(ValueError):
    """An input table violates a constraint that the job depends on."""


class ModelError(RuntimeError):
    """A model cannot be loaded, or its predictions are unusable."""
