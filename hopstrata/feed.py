"""Schema fields and key columns of the brewery feed."""

DATE_COLUMN = "ingestion_date"

# The fields of a feed record, in source order.
FEED_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Dropped from silver: the first is almost always empty and the second duplicates ``state``.
DROPPED_FIELDS = ("address_3", "state_province")
RETAINED_FIELDS = tuple(field for field in FEED_FIELDS if field not in DROPPED_FIELDS)

# State and city names are not globally unique, so both need a composite key.
STATE_KEYS = ("country", "state")
LOCATION_KEYS = ("country", "state", "city")

# The ``brewery_type`` values documented by the source directory.
BREWERY_TYPES = (
    "micro",
    "brewpub",
    "taproom",
    "nano",
    "regional",
    "large",
    "contract",
    "planning",
    "closed",
)


def string_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL schema string that declares ``names`` as string columns."""
    return ", ".join(f"`{name}` string" for name in names)
