"""Reading the feed's tables and bronze storage, and writing silver and gold tables."""
