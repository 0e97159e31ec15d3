"""DataFrame-to-DataFrame operators: silver, gold, reports, quality checks, pages, trends,
approximations, tag clusters, incremental state and learned estimates."""
