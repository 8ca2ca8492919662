"""Registry of named queries. Each takes a session and a raw, clean zone or mart directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.analysis import queries as analysis
from blotter.cleansing import queries as cleansing
from blotter.geo import queries as geo
from blotter.plans import queries as plans
from blotter.quality import queries as quality
from blotter.sources import queries as sources
from blotter.star import queries as star

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, geo, cleansing, star, plans, quality, analysis)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
