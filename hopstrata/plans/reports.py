"""Gold report definitions: grouping keys, sort order and output column names."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from hopstrata.feed import DATE_COLUMN, LOCATION_KEYS, STATE_KEYS
from hopstrata.operators.counts import (
    count_order,
    filter_by_min_count,
    key_order,
    with_share,
)
from hopstrata.operators.partitioning import sort_for_write


@dataclass(frozen=True)
class Report:
    """A daily count ``n`` of silver rows grouped by the string columns ``keys``.

    ``labels`` renames columns in the stored files. ``share`` adds ``pct``, the percentage of the
    daily total. Groups with fewer than ``minimum`` rows are dropped but still count towards that
    total. Rows are stored by descending count, or ascending by ``order_by`` if it is given.
    """

    name: str
    keys: tuple[str, ...]
    labels: Mapping[str, str] = field(default_factory=dict)
    share: bool = True
    minimum: int = 1
    order_by: tuple[str, ...] = ()

    @property
    def stored_schema(self) -> str:
        types = {DATE_COLUMN: "date", **dict.fromkeys(self.keys, "string"), "n": "long"}
        if self.share:
            types["pct"] = "double"
        return ", ".join(
            f"`{self.labels.get(name, name)}` {dtype}" for name, dtype in types.items()
        )

    def from_counts(self, counts: DataFrame) -> DataFrame:
        """Build the sorted report from counts grouped by date and ``keys``."""
        df = filter_by_min_count(
            with_share(counts, [DATE_COLUMN]) if self.share else counts, self.minimum
        )
        sort_keys = [
            *self.order_by,
            *(key for key in self.keys if key not in self.order_by),
        ]
        return sort_for_write(
            df,
            DATE_COLUMN,
            key_order(sort_keys) if self.order_by else count_order(sort_keys),
        )


# The four standard reports, with the Portuguese column labels that downstream consumers expect.
BY_TYPE = Report(
    "by_type",
    ("brewery_type",),
    labels={
        "brewery_type": "tipo_cervejarias",
        "n": "qtd_cervejarias",
        "pct": "tipo_por_regiao_%",
    },
)
BY_CITY = Report(
    "by_city",
    LOCATION_KEYS,
    labels={
        "country": "pais",
        "state": "estado",
        "city": "cidades",
        "n": "qtd_cervejarias",
        "pct": "tipo_por_cidade_%",
    },
)
BY_STATE = Report(
    "by_state",
    STATE_KEYS,
    labels={
        "country": "pais",
        "state": "estado",
        "n": "qtd_cervejarias",
        "pct": "tipo_por_estado_%",
    },
)
BY_STATE_TYPE = Report(
    "by_state_type",
    (*STATE_KEYS, "brewery_type"),
    labels={
        "country": "pais",
        "state": "estado",
        "brewery_type": "tipo_cervejarias",
        "n": "qtd_cervejarias",
    },
    share=False,
    order_by=("state",),
)
STANDARD_REPORTS = (BY_TYPE, BY_CITY, BY_STATE, BY_STATE_TYPE)
