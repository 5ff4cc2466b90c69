"""Exceptions raised for invalid job inputs."""


class InputError(ValueError):
    """The input is missing a required column or has too little data for the job."""


class ModelError(ValueError):
    """A saved model is missing, unreadable or inconsistent."""
