"""Crawl plans: resolve links from fetched pages, then land and extract the archives."""
