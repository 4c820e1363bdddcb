"""Registry of all predefined queries, keyed by name."""

import inspect

from tiltbook.plans import (
    archive,
    books,
    feed,
    history,
    learning,
    market,
    metric,
    serving,
    streams,
    topic,
)

QUERIES = {
    name: function
    for module in (
        metric,
        books,
        feed,
        topic,
        streams,
        serving,
        archive,
        history,
        market,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
