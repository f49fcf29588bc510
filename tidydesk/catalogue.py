"""Registry of query entry points, keyed by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidydesk.analysis import queries as analysis
from tidydesk.exploration import queries as exploration
from tidydesk.jobs import queries as jobs
from tidydesk.models import queries as models
from tidydesk.plans import queries as plans
from tidydesk.quality import fault_queries
from tidydesk.quality import queries as quality
from tidydesk.reports import queries as reports

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        plans,
        quality,
        exploration,
        reports,
        analysis,
        models,
        fault_queries,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
