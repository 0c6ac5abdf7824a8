"""Job registry: discovers public functions that require only ``(spark, data_dir)`` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

from queuelight import models, plans, quality, reports, streaming


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    is_public = not func.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def _discover_jobs() -> Iterator[Callable[..., DataFrame]]:
    for package in (plans, quality, reports, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for member in vars(import_module(module_info.name)).values():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_job(member)
                ):
                    yield member


JOBS = {job.__name__: job for job in _discover_jobs()}
