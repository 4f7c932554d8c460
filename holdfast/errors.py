"""Exceptions raised by holdfast jobs."""


class HoldfastError(Exception):
    """Base class for all expected job failures."""


class SettingsError(HoldfastError, ValueError):
    """The settings are inconsistent or would produce a meaningless result."""


class LeakageError(SettingsError):
    """A customer identifier or a column that leaks the label was configured as a feature."""


class SchemaError(HoldfastError, ValueError):
    """A required column is missing or has an unsupported type or format."""


class DataQualityError(HoldfastError, ValueError):
    """A table failed a data quality check that must pass before it is used or published."""


class ModelNotFoundError(HoldfastError, FileNotFoundError):
    """A scoring job could not find a saved model."""


class SizeLimitError(HoldfastError, ValueError):
    """Data that must fit on a single machine, such as model parameters, exceeds the size limit."""
