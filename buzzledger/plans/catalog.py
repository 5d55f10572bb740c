"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buzzledger.plans import (
    audits,
    brands,
    ingestion,
    keywords,
    live,
    models,
    monitoring,
    repairs,
    reporting,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        monitoring,
        ingestion,
        reporting,
        repairs,
        audits,
        keywords,
        brands,
        live,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
