"""Reading the document, specification and request tables, and loading raw JSON."""
