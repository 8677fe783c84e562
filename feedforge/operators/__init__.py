"""DataFrame operators: record conversion, routing, joins, counts and audit tables."""
