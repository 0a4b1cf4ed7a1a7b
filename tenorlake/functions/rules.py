"""Row validation rules defined as named SQL predicates. A null result counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_all_rules(rules: Mapping[str, str]) -> Column:
    """Return true if every rule passes; otherwise false or null."""
    return F.expr(" AND ".join(f"({rule})" for rule in rules.values()))


def first_failed_rule(rules: Mapping[str, str]) -> Column:
    """Return the name of the first failed rule, or null if all rules pass."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'" for name, rule in rules.items()
    )
    return F.expr(f"CASE {cases} END")
