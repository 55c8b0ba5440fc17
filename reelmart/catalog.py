"""Registry of jobs by name. Each takes a session and an input directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart import (
    history,
    models,
    networks,
    plans,
    quality,
    reports,
    steps,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        plans,
        streaming,
        quality,
        history,
        reports,
        networks,
        models,
        steps,
    )
    for name in package.__all__
}
