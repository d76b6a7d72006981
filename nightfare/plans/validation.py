"""Data quality checks to run on the source tables before pricing."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightfare.functions.columns import aliased_exprs
from nightfare.operators.skew import join_summary
from nightfare.session import resolve_output_folder
from nightfare.sources.catalog import Source, Sources, open_sources
from nightfare.sources.table import FileTable


@dataclass(frozen=True)
class ForbiddenConditionRule:
    """A rule that flags rows matching a SQL condition."""

    name: str
    condition: str

    def flag(self, df: DataFrame, tables: Sources) -> DataFrame:
        """Add a column named after the rule that is true for violating rows."""
        return df.withColumn(self.name, F.expr(self.condition))


@dataclass(frozen=True)
class ForeignKeyRule:
    """A rule that flags rows with no match in the referenced table. Null keys never match.

    ``columns`` maps the foreign key columns to the referenced table's columns.
    """

    name: str
    other: str
    columns: dict[str, str]
    only_if: str = "true"

    def flag(self, df: DataFrame, tables: Sources) -> DataFrame:
        """Add a column named after the rule that is true for violating rows."""
        key_exprs = [
            f"{ref_col} AS {fk_col}" for fk_col, ref_col in self.columns.items()
        ]
        referenced_keys = (
            tables[self.other].selectExpr(*key_exprs, "true AS has_partner").distinct()
        )
        joined = join_summary(df, referenced_keys, list(self.columns), "left")
        is_violation = F.expr(f"has_partner IS NULL AND ({self.only_if})")
        return joined.withColumn(self.name, is_violation).drop("has_partner")


@dataclass(frozen=True)
class UniqueKeyRule:
    """A rule that flags every row with a duplicate non-null key."""

    name: str
    key: tuple[str, ...]

    def flag(self, df: DataFrame, tables: Sources) -> DataFrame:
        """Add a column named after the rule that is true for violating rows."""
        duplicate_flags = df.groupBy(*self.key).agg(
            F.expr("count(*) > 1").alias(self.name)
        )
        return join_summary(df, duplicate_flags.filter(self.name), self.key, "left")


RULES = {
    "snapshots": [
        ForeignKeyRule("snapshot_company", "hotels", {"company_id": "company_id"}),
        ForbiddenConditionRule(
            "snapshot_time", "considered_date IS NULL OR created_date IS NULL"
        ),
        ForbiddenConditionRule("snapshot_occupancy", "cf_occ < 0 OR cf_occ > 100"),
    ],
    "hotels": [
        ForeignKeyRule(
            "hotel_room_type",
            "room_types",
            {"room_type_id": "id", "id": "hotel_id"},
            only_if="room_type_id IS NOT NULL",
        ),
    ],
    "room_types": [ForeignKeyRule("room_type_hotel", "hotels", {"hotel_id": "id"})],
    "price_bands": [
        ForeignKeyRule("band_room_type", "room_types", {"room_type_id": "id"}),
        ForbiddenConditionRule("band_order", "min_price > max_price"),
    ],
    "special_events": [
        ForbiddenConditionRule("event_order", "start_date > end_date"),
        ForeignKeyRule("event_power", "event_coefficients", {"power": "power"}),
    ],
    "bookings": [
        ForeignKeyRule("booking_hotel", "hotels", {"hotel_id": "id"}),
        ForbiddenConditionRule("booking_order", "arrival_date > departure_date"),
        ForeignKeyRule(
            "booking_unpriced", "booking_prices", {"id": "hotel_booking_id"}
        ),
    ],
    "booking_prices": [
        ForeignKeyRule("charge_booking", "bookings", {"hotel_booking_id": "id"})
    ],
    "price_history": [
        ForbiddenConditionRule(
            "history_invalid", "version IS NULL OR price_index IS NULL"
        )
    ],
    "pricing_state": [UniqueKeyRule("state_repeat", ("hotel_id", "considered_date"))],
}


def violations(tables: Sources, table_name: str) -> DataFrame:
    """Return one row per rule and violating record, with the record serialized as JSON."""
    flagged_rows = tables[table_name]
    for rule in RULES[table_name]:
        flagged_rows = rule.flag(flagged_rows, tables)
    rule_names = [rule.name for rule in RULES[table_name]]
    violated_rules_sql = ", ".join(f"if({name}, '{name}', NULL)" for name in rule_names)
    return flagged_rows.filter(" OR ".join(rule_names)).selectExpr(
        f"explode(array_compact(array({violated_rules_sql}))) AS rule",
        f"'{table_name}' AS table_name",
        f"to_json(struct({', '.join(tables[table_name].columns)})) AS record",
    )


def validate_sources(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write every source row that violates a rule and return violation counts per rule.

    A missing column or data type mismatch fails the job instead.
    """
    tables = open_sources(spark, source)
    all_violations = reduce(
        DataFrame.unionByName, (violations(tables, table_name) for table_name in RULES)
    )
    saved_violations = (
        FileTable(spark, f"{resolve_output_folder(spark, output)}/violations")
        .replace(all_violations)
        .read()
    )

    def get_rules_with_row_count(table_name: str) -> DataFrame:
        rule_col = F.explode(F.lit([rule.name for rule in RULES[table_name]])).alias(
            "rule"
        )
        return (
            tables[table_name]
            .agg(*aliased_exprs(table_rows="count(*)"))
            .select(rule_col, "table_rows")
        )

    violation_counts = saved_violations.groupBy("rule").agg(
        *aliased_exprs(bad_rows="count(*)")
    )
    rules = reduce(DataFrame.unionByName, map(get_rules_with_row_count, RULES))
    return rules.join(violation_counts, "rule", "left").fillna(0, ["bad_rows"])
