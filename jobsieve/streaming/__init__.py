"""Structured Streaming jobs.

Input can arrive late and out of order. Results must not depend on arrival order, so no job sets a
watermark. Every job resumes after a restart without data loss or duplicates.
"""
