"""Warehouse constraints. File storage enforces none, so each is a SQL predicate that matches violating rows."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lotwise import plant
from lotwise.functions.cells import PLACEHOLDER_WORDS
from lotwise.schemas import (
    CALENDAR,
    DATE_COLUMNS,
    FACT,
    JOB_ORDERS,
    MACHINE_COLUMNS,
    MACHINE_ROLES,
    MACHINES,
    PRODUCTS,
    STAR_TABLES,
    TARGETS,
    UNIT_COLUMNS,
    YIELD_COLUMNS,
)


class Rule(NamedTuple):
    """A constraint on one typed column. A row fails only if `broken` is true, so nulls pass range checks."""

    column: str
    name: str
    broken: str


def violates_any(rules: Iterable[Rule]) -> Column:
    """Return a non-null boolean column that is true if any rule is violated."""
    return expr(f"coalesce({' OR '.join(rule.broken for rule in rules)}, false)")


def describe_violations(rules: Sequence[Rule]) -> Column:
    """The broken rules in words, such as 'dosage_form: enum; batch_size: range'; null if none is.

    Only failing rows pay for the wording. `array_compact` also ends the generated method around it, which with
    all the rules inlined would be too long for the JVM to compile, and twice as slow.
    """
    messages_sql = ", ".join(
        f"if({rule.broken}, '{rule.column}: {rule.name}', NULL)" for rule in rules
    )
    return when(
        violates_any(rules),
        expr(f"array_join(array_compact(array({messages_sql})), '; ')"),
    )


def _not_null_rules(*columns: str) -> list[Rule]:
    return [Rule(column, "missing", f"{column} IS NULL") for column in columns]


def _enum_rules(column: str, allowed_values: Iterable[str]) -> list[Rule]:
    return [
        Rule(
            column, "enum", f"{column} NOT IN ({', '.join(map(repr, allowed_values))})"
        )
    ]


def _max_length_rules(max_length: int, *columns: str) -> list[Rule]:
    return [
        Rule(column, "length", f"length({column}) > {max_length}") for column in columns
    ]


def _range_rules(min_value: float, max_value: float, *columns: str) -> list[Rule]:
    return [
        Rule(column, "range", f"{column} < {min_value} OR {column} > {max_value}")
        for column in columns
    ]


def _exempt_placeholders(rule: Rule) -> Rule:
    is_placeholder = " OR ".join(
        f"contains(lower({rule.column}), '{word}')" for word in PLACEHOLDER_WORDS
    )
    return rule._replace(broken=f"{rule.broken} AND NOT ({is_placeholder})")


_DOSAGE_FORM_RULES = _enum_rules("dosage_form", plant.DOSAGE_FORMS)
_STAGE_RULES = _not_null_rules("stage") + _enum_rules("stage", plant.STAGES)
_PRODUCT_RULES = _DOSAGE_FORM_RULES + _max_length_rules(
    plant.MAX_NAME_LENGTH, "product_name", "generic_name"
)
_JOB_ORDER_RULES = _max_length_rules(
    plant.MAX_CODE_LENGTH, "jo_number", "lot_number"
) + _range_rules(1, plant.MAX_UNITS, "batch_size")

# Fields required to store a batch. Blank strings count as present.
REQUIRED_COLUMNS = (
    "jo_number",
    "product_name",
    "generic_name",
    "dosage_form",
    "batch_size",
)
REQUIRED_FIELD_RULES = _not_null_rules(*REQUIRED_COLUMNS)

# Every stage date must fall within the calendar dimension's range.
CALENDAR_RANGE_RULES = [
    Rule(
        column,
        "calendar",
        f"{column} < DATE'{plant.CALENDAR_START}' OR {column} > DATE'{plant.CALENDAR_END}'",
    )
    for column in DATE_COLUMNS
]

# The warehouse's enum, length, range and calendar constraints, expressed on the parsed sheet's columns.
SHEET_VALUE_RULES = [
    *_PRODUCT_RULES,
    *_JOB_ORDER_RULES,
    *map(
        _exempt_placeholders, _max_length_rules(plant.MAX_NAME_LENGTH, *MACHINE_COLUMNS)
    ),
    *_range_rules(0, plant.MAX_UNITS, *UNIT_COLUMNS),
    *_range_rules(0, plant.MAX_YIELD, *YIELD_COLUMNS),
    *CALENDAR_RANGE_RULES,
]

# Post-cleaning checks: every DONE stage must have a yield, and filled yields must be within range.
YIELD_COMPLETENESS_RULES = [
    Rule(
        f"{stage}_yield",
        "missing",
        f"{stage}_yield IS NULL AND {stage}_source = '{plant.IMPUTED}'",
    )
    for stage in plant.FINISHING_STAGES
]
YIELD_RANGE_RULES = _range_rules(
    0, plant.MAX_YIELD, *(f"{stage}_yield" for stage in plant.FINISHING_STAGES)
)

# Not-null, enum, length and range rules for each stored table. These apply even before surrogate ids are assigned.
TABLE_VALUE_RULES = {
    PRODUCTS.name: _not_null_rules(*PRODUCTS.key) + _PRODUCT_RULES,
    MACHINES.name: [
        *_not_null_rules("machine_name", "machine_type"),
        *_max_length_rules(plant.MAX_NAME_LENGTH, "machine_name"),
        *_enum_rules("machine_type", (role.machine_type for role in MACHINE_ROLES)),
        *_STAGE_RULES,
    ],
    CALENDAR.name: [
        *_not_null_rules(*CALENDAR.schema.names),
        *_range_rules(1, 4, "quarter"),
        *_range_rules(1, 12, "month"),
        *_range_rules(1, 7, "day_of_week"),
        *_max_length_rules(10, "month_name", "day_name"),
    ],
    JOB_ORDERS.name: _not_null_rules("jo_number", "batch_size", "product_id")
    + _JOB_ORDER_RULES,
    TARGETS.name: [
        *_not_null_rules("dosage_form", "target_yield_pct", "effective_date"),
        *_range_rules(0, 100, "target_yield_pct"),
        *_DOSAGE_FORM_RULES,
        *_STAGE_RULES,
    ],
    FACT.name: [
        *_not_null_rules("jo_id", "product_id"),
        *_max_length_rules(plant.MAX_NAME_LENGTH, "source_file"),
        *_range_rules(0, plant.MAX_UNITS, "actual_output_units", "batch_size"),
        *_range_rules(0, plant.MAX_YIELD, "yield_pct"),
        *_STAGE_RULES,
    ],
}
TABLE_ROW_RULES = {
    table.name: _not_null_rules(*filter(None, [table.id_column]))
    + TABLE_VALUE_RULES[table.name]
    for table in STAR_TABLES
}
