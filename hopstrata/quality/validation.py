"""Validate records against the data quality rules and quarantine the failures."""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from hopstrata.feed import BREWERY_TYPES, DATE_COLUMN, LOCATION_KEYS
from hopstrata.functions.geo import is_valid_position, parse_decimal
from hopstrata.functions.text import is_blank
from hopstrata.operators.calendar import snapshot_dates
from hopstrata.operators.listings import COORDINATES
from hopstrata.operators.partitioning import cluster_by, repartition_for_parallelism
from hopstrata.plans.lake import Lake
from hopstrata.session import run_concurrently
from hopstrata.sources.tables import SNAPSHOTS


def build_validation_rules() -> dict[str, Column]:
    """Map each rule name to a condition that is true when a record violates the rule."""
    longitude, latitude = map(col, COORDINATES)
    country_blank, state_blank, city_blank = (
        is_blank(col(name)) for name in LOCATION_KEYS
    )
    has_coordinate = longitude.isNotNull() | latitude.isNotNull()
    has_valid_position = is_valid_position(
        parse_decimal(longitude), parse_decimal(latitude)
    )
    brewery_type = col("brewery_type")
    return {
        "missing_id": is_blank(col("id")),
        "missing_name": is_blank(col("name")),
        "missing_location": country_blank | state_blank | city_blank,
        "unknown_type": brewery_type.isNull() | ~brewery_type.isin(*BREWERY_TYPES),
        # Silver drops two fields on the assumption that the next two rules hold.
        "state_mismatch": ~col("state").eqNullSafe(col("state_province")),
        "address_3_filled": ~is_blank(col("address_3")),
        "bad_position": has_coordinate & ~has_valid_position,
    }


class ValidatedRecords:
    """Snapshot rows split into ``passed`` and ``quarantine``, which adds ``broken_rules``."""

    def __init__(self, lake: Lake):
        self.passed = lake.table("validated", SNAPSHOTS.schema)
        self.quarantine = lake.table(
            "quarantine/records", f"{SNAPSHOTS.schema}, broken_rules array<string>"
        )

    def load(self, snapshots: DataFrame) -> None:
        """Validate ``snapshots`` and overwrite their date partitions in both tables."""
        rules = build_validation_rules()
        dates = snapshot_dates(snapshots)
        is_invalid = reduce(or_, rules.values())
        violations = array_compact(
            array(*(when(rule, name) for name, rule in rules.items()))
        )
        invalid_df = snapshots.filter(is_invalid).withColumn("broken_rules", violations)
        writes = (
            partial(
                self.passed.replace,
                repartition_for_parallelism(snapshots.filter(~is_invalid), DATE_COLUMN),
                dates,
            ),
            partial(
                self.quarantine.replace, cluster_by(invalid_df, [DATE_COLUMN]), dates
            ),
        )
        run_concurrently(snapshots.sparkSession, writes)

    def violations(self) -> DataFrame:
        """Return one row per quarantined record and violated rule."""
        rule_name = explode("broken_rules").alias("rule_name")
        return (
            self.quarantine.read()
            .select("record_no", rule_name, DATE_COLUMN, "id")
            .distinct()
        )
