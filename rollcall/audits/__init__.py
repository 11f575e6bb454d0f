"""Data quality audits for a crawl's API calls, responses and stored rows."""
