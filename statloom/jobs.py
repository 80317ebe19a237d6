"""Registry of all jobs, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from statloom import streaming
from statloom.plans import (
    codes,
    indicators,
    landing,
    matrices,
    models,
    rates,
    sdmx,
    selections,
    series,
    unified,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (
        landing,
        unified,
        indicators,
        sdmx,
        selections,
        codes,
        rates,
        matrices,
        series,
        models,
        streaming,
    )
    for name in module.__all__
}
