"""Structured Streaming jobs over delivery folders of the quote feed and of forecast submissions.

Each job reads a folder of Parquet deliveries as a stream, keeps a checkpoint
in the folder it is given so a stopped job resumes where it left off, and
merges every micro-batch into a stored table with the idempotent upsert of
:mod:`tickcast.operators.upsert`, so a micro-batch replayed after a failure
changes nothing.
"""
