"""Incremental jobs: batches of late files, revisions and reloads added to stored tables.

A batch only adds files to the months it touches; readers take the winning row of each
key.  Rows that arrive again change nothing, so a batch replayed after a failure or a
restart yields the same table; Structured Streaming's checkpoint records which files
were consumed.
"""
