"""DDL schemas for the input tables. Timestamps have no time zone and are interpreted as UTC."""

CRAWL_RUNS = "run_id bigint, run_ts timestamp_ntz, board string"
LISTING_PAGES = (
    "run_id bigint, page_no bigint, url string, html string, stored_at timestamp_ntz"
)
LISTING_RECORDS = (
    "run_id bigint, page_no bigint, row_pos int, post_no string, title string, href string, "
    "posted_text string, views_text string, replies_text string, stored_at timestamp_ntz"
)
PAGE_FILES = "path string, modified_at timestamp_ntz, content binary"
SEEN_LINES = "line string"
EXPORT_FILES = "path string, content string"
TITLE_REVIEWS = "review_id bigint, title string, true_brand string, true_sentiment string, holdout boolean"
KEYWORD_RULES = "priority int, label string, keyword string"
BRAND_ALIASES = f"profile string, {KEYWORD_RULES}"
BRAND_DISPLAY = "brand string, display_rank int"
WEB_PAGES = "page_id bigint, url string, html string"

BY_TABLE = {
    "crawl_runs": CRAWL_RUNS,
    "listing_pages": LISTING_PAGES,
    "listing_records": LISTING_RECORDS,
    "page_files": PAGE_FILES,
    "seen_lines": SEEN_LINES,
    "export_files": EXPORT_FILES,
    "title_reviews": TITLE_REVIEWS,
    "brand_aliases": BRAND_ALIASES,
    "sentiment_terms": KEYWORD_RULES,
    "brand_display": BRAND_DISPLAY,
    "pages": WEB_PAGES,
}
