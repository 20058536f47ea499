"""DuckDB SQL equivalents of this package's queries, used as references in tests."""

from hopstrata.operators.sql import KEPT, SILVER
from hopstrata.storage.queries import SERVED_COUNTRIES

HISTORY_BY_LOCATION = f"SELECT record_no, ingestion_date, {KEPT} FROM {SILVER}"

SERVED_COUNTRIES_HISTORY = f"{HISTORY_BY_LOCATION} WHERE country IN {SERVED_COUNTRIES}"
