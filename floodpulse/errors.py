"""Library exceptions. Input errors are raised early, so they never leave partial output."""


class InputError(ValueError):
    """An input or setting is invalid."""


class MissingInputError(InputError):
    """A required table or directory does not exist or was only partially written."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class SchemaConflictError(InputError):
    """A delivery has a column whose type is incompatible with earlier deliveries."""


class ModelUnavailableError(RuntimeError):
    """The model cannot serve any prompt. Raise this from a model to abort the run immediately."""
