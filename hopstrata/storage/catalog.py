"""Register snapshot tables in the Spark SQL catalog."""

from hopstrata.feed import DATE_COLUMN
from hopstrata.storage.snapshots import SnapshotTable


def register_table(table: SnapshotTable, name: str) -> None:
    """Create or update the external table ``name`` over the committed snapshots of ``table``.

    Partitions are added explicitly rather than discovered, to exclude uncommitted snapshots.
    """
    if table.layout.partition_by != (DATE_COLUMN,):
        raise ValueError(
            f"{table.folder.path} is partitioned by more than {DATE_COLUMN}"
        )
    spark, sql_args = table.spark, {"name": name}
    location = table.folder.path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.layout.schema.toDDL()}) "
        f"USING {table.layout.file_format} PARTITIONED BY ({DATE_COLUMN}) LOCATION '{location}'",
        sql_args,
    )
    if dates := table.finished_dates():
        partitions = " ".join(
            f"PARTITION ({DATE_COLUMN} = '{day.isoformat()}')" for day in dates
        )
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partitions}", sql_args
        )
    spark.catalog.refreshTable(name)
