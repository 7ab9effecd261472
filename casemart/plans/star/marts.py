"""The five marts that make up the exported star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from casemart.plans.star.attributes import build_attribute_fact
from casemart.plans.star.departments import build_department_bridge
from casemart.plans.star.issues import (
    STANDARD_OPTIONS,
    FactOptions,
    build_issue_fact,
    measured_issues,
)
from casemart.plans.star.people import (
    build_people_bridge,
    people_links,
    person_dimension,
)
from casemart.session import run_concurrently
from casemart.sources.bronze import Bronze


def build_marts(
    bronze: Bronze,
    options: FactOptions = STANDARD_OPTIONS,
    *,
    issues_known: bool = False,
) -> dict[str, DataFrame]:
    """Build the marts, keyed by name. The person dimension is computed once, so they share its surrogate keys.

    Set `issues_known` if every child row references an existing issue; `people_links` then skips a scan of three tables.
    """
    keyed_dfs = run_concurrently(
        {
            "issues": partial(measured_issues, bronze, options),
            "people": partial(person_dimension, bronze),
        }
    )
    return {
        "dim_person": keyed_dfs["people"],
        "fct_issues": build_issue_fact(keyed_dfs["issues"], keyed_dfs["people"]),
        "bridge_issue_people": build_people_bridge(
            people_links(bronze, issues_known=issues_known), keyed_dfs["people"]
        ),
        "bridge_issue_departments": build_department_bridge(bronze.departments),
        "fct_issue_attributes": build_attribute_fact(bronze.attributes),
    }
