"""Data lake layout and daily jobs, from the web feed or files through bronze, silver and gold."""
