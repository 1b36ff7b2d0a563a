"""Jobs that turn a crawl into training data: search, filter, deduplicate, pack and measure documents."""
