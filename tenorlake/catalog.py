"""Catalog of built-in queries by name. Each takes a SparkSession and an input directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "functions",
    "operators",
    "plans",
    "quality",
    "analytics",
    "portfolio",
    "models",
    "streaming",
)


def discover_queries(package: str) -> dict[str, Query]:
    module = importlib.import_module(f"tenorlake.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


def discover_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in PACKAGES
        for name, query in discover_queries(package).items()
    }
