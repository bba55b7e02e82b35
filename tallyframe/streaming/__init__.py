"""Structured Streaming jobs: the search log and traffic or text files arriving in a folder.

Every job reads a file source, keeps its progress and state in a checkpoint folder, and
writes through a sink that makes a replayed micro-batch harmless, so a job can be stopped
and started again on the same checkpoint without losing or doubling anything.
"""
