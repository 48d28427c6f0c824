"""Errors raised by the library."""


class SchemaError(ValueError):
    """An input lacks a declared column or stores it in a type that cannot be read as declared."""


class OutputExistsError(FileExistsError):
    """A write would replace tile output that already exists and overwrite was not asked for."""


class PublishCheckError(RuntimeError):
    """A result failed a check that must hold before it is published."""
