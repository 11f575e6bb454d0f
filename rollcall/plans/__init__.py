"""Crawl request planning from run settings and id lists."""
