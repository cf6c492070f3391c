"""DataFrame operators the reports are built from: filters, joins, counts, rankings."""
