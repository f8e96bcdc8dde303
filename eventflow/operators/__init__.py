"""DataFrame-to-DataFrame operators: dedup, joins, aggregates, running and windowed state."""
