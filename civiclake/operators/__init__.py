"""DataFrame-to-DataFrame transformations: the warehouse layers, reports and audits."""
