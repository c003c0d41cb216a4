"""Parse command-line strings into typed parameters for the built-in queries."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from typing import get_args

TYPE_PARSERS = {str: str, int: int, float: float, date: date.fromisoformat}


def parse_query_parameters(
    query: Callable, pairs: Iterable[tuple[str, str]]
) -> dict[str, object]:
    """Parse name/value pairs using the query's type hints, collecting sequence values in lists."""
    _, _, *optional_params = inspect.signature(query).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in optional_params}
    kwargs = {}
    for name, raw_value in pairs:
        if name not in types:
            raise ValueError(
                f"{query.__name__} takes {list(types) or 'no parameter'}, not {name}"
            )
        if item_types := get_args(types[name]):
            kwargs.setdefault(name, []).append(TYPE_PARSERS[item_types[0]](raw_value))
        else:
            kwargs[name] = TYPE_PARSERS[types[name]](raw_value)
    return kwargs
