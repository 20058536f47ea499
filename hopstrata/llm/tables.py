"""Corpus tables read by the built-in queries, each stored at ``<data_dir>/<name>.parquet``."""

from hopstrata.sources.tables import RawTable

DOCUMENTS = RawTable(
    "documents", "doc_id long, text string, lang string, source string, n_chars long"
)

# Binary labels (0 or 1) for a subset of the documents.
LABELS = RawTable("labels", "doc_id long, quality long, toxic long")

CONVERSATIONS = RawTable(
    "conversations", "conv_id long, turn long, role string, text string"
)

# Float components are upcast to double on read.
EMBEDDINGS = RawTable("embeddings", "vec_id long, embedding array<double>")

PAGES = RawTable("pages", "page_id long, url string, html string")
