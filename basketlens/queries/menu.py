"""Registry of built-in queries that the CLI can run by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from basketlens.queries import (
    features,
    jobs,
    loading,
    quality,
    sales,
    segments,
    similarity,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        loading,
        quality,
        sales,
        features,
        similarity,
        segments,
        streams,
        jobs,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    params: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the named query and return its result. Any tables and streaming checkpoints are written to ``output_dir``.

    ``params`` maps additional parameter names to string values, which are converted to the annotated types.
    """
    declared_params = inspect.signature(QUERIES[name]).parameters
    allowed_params = [
        key for key in declared_params if key not in ("spark", "data_dir", "output_dir")
    ]
    kwargs = {"output_dir": output_dir} if "output_dir" in declared_params else {}
    for key, raw_value in (params or {}).items():
        if key not in allowed_params:
            raise ValueError(
                f"{name} has no parameter {key}; it has {', '.join(allowed_params) or 'none'}."
            )
        param_type = (
            *get_args(declared_params[key].annotation),
            declared_params[key].annotation,
        )[0]
        kwargs[key] = (
            datetime.fromisoformat(raw_value)
            if param_type is datetime
            else param_type(raw_value)
        )
    return QUERIES[name](spark, data_dir, **kwargs)
