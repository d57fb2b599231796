"""DataFrame -> DataFrame building blocks: contracts, filters, joins, ranking, sketches, graphs."""
