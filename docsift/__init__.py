"""docsift: document search and indexing as Spark DataFrame jobs.

Documents are rows keyed by (index_name, doc_type, doc_id). Text analysis,
ranked search, sorting, parent/child relations, bulk writes, schema migration
and search-as-you-type all run as DataFrame or Structured Streaming jobs over
Parquet tables; no search server is involved.
"""

KEY = ("index_name", "doc_type", "doc_id")
