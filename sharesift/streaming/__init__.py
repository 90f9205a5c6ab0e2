"""Streaming jobs that update tables incrementally as captures, snapshots and ratings arrive.

No job sets a watermark: late data is always processed, and the stored result does not depend
on arrival order or micro-batch boundaries.
"""
