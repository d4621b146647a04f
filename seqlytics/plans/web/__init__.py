"""Extract tables from crawled article, product and search result pages."""
