"""DataFrame-to-DataFrame steps of a load: extract filters, stamping, delete by key, union, views."""
