"""Sources: stored tables, paged JSON feeds and catalog listings."""
