"""DataFrame -> DataFrame steps of the crawl and folder jobs."""
