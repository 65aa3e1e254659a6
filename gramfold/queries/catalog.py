"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gramfold.queries import (
    corpus,
    estimation,
    evaluation,
    learning,
    prediction,
    releases,
    smoothing,
    spelling,
    usage,
)

_TOPICS = (
    corpus,
    estimation,
    smoothing,
    prediction,
    evaluation,
    spelling,
    releases,
    usage,
    learning,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
