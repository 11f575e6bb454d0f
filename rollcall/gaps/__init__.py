"""Detect and backfill ids in the crawled ranges that are missing from storage."""
