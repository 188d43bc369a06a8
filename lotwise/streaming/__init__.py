"""Structured Streaming jobs.

Records can arrive weeks or years late and must not be dropped, so no job sets a watermark. Results are independent
of arrival order, micro-batch boundaries and restarts.
"""
