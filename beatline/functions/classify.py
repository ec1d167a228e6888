"""Offense labels: violent, property or other.

The rules are checked in order and the first match wins. Comparison is exact
(case and spaces matter); a NULL or the text ``nan`` matches nothing, and the
label is never NULL. ``crime_against_category`` is not consulted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIOLENT = "violent"
PROPERTY = "property"
OTHER = "other"
LABELS = (VIOLENT, PROPERTY, OTHER)

# Ordered labelling rules: (column, exact value, label).
OFFENSE_RULES = [
    ("offense_parent_group", "HOMICIDE OFFENSES", VIOLENT),
    ("offense_parent_group", "ROBBERY", VIOLENT),
    ("offense", "Rape", VIOLENT),
    ("offense", "Aggravated Assault", VIOLENT),
    ("offense_parent_group", "ARSON", PROPERTY),
    ("offense", "Burglary/Breaking & Entering", PROPERTY),
    ("offense_parent_group", "LARCENY-THEFT", PROPERTY),
    ("offense_parent_group", "MOTOR VEHICLE THEFT", PROPERTY),
]


def _fold(match) -> Column:
    expr = None
    for column, value, label in OFFENSE_RULES:
        cond = match(column, value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER))


def classify(group="offense_parent_group", offense="offense") -> Column:
    """Exact-match label of a row, as one CASE expression."""
    cols = {"offense_parent_group": F.col(group) if isinstance(group, str) else group,
            "offense": F.col(offense) if isinstance(offense, str) else offense}
    return _fold(lambda column, value: cols[column] == F.lit(value))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def classify_normalized(group="offense_parent_group", offense="offense") -> Column:
    """Label after trimming white space and ignoring case; NULL and ``nan`` still match nothing."""
    cols = {"offense_parent_group": F.col(group) if isinstance(group, str) else group,
            "offense": F.col(offense) if isinstance(offense, str) else offense}

    def match(column, value):
        c = cols[column]
        usable = c.isNotNull() & (c != F.lit("nan"))
        return usable & (F.upper(_strip(c)) == F.lit(value.upper()))

    return _fold(match)
