"""Reports on stored and classified profiles.

An id can have several conflicting rows. Unless a report states that it uses the latest row,
it counts distinct ids, and an id is counted in every group that contains one of its rows.
"""
