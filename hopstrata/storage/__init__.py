"""Tables stored as plain folders of Parquet or JSON Lines files, resilient to interrupted jobs."""
