"""DataFrame -> DataFrame building blocks: preparation, search, ordering, taxonomy, reports,
sketches, graph relations and learned helpers."""
