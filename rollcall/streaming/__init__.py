"""Streaming jobs that process the files of a running crawl as they arrive.

No job uses a watermark: new and duplicate responses may arrive arbitrarily late, and the final
tables are the same regardless of arrival order or restarts.
"""
