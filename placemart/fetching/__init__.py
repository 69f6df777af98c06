"""Send requests to a paid scraping service from Spark tasks and ingest the responses."""
