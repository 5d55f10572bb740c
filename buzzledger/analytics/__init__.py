"""Analytics on crawl results, keyword lists and brand mentions."""
