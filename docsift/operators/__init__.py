"""DataFrame -> DataFrame operators: token tables, scoring, sorting, relations and writes."""
