"""Structured Streaming versions of the jobs, for continuously arriving data.

Each job takes a streaming DataFrame and a lake, and returns writers to run with ``runner.start`` or
``runner.run_available_now``. No job uses a watermark: it would silently drop late plays, and a single
bad timestamp could advance it into the future. Results do not depend on arrival order, micro-batch
boundaries or restarts.
"""
