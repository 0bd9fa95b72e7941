"""DataFrame-to-DataFrame operators: filters, aggregates, rankings, joins and text jobs."""
