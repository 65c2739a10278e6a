"""DataFrame-to-DataFrame operators: filters, aggregates, reports, versions, checks, sketches."""
