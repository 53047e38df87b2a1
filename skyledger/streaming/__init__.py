"""Structured Streaming jobs that process new files in the input tables.

Each job processes all available data, stops, and returns its output table. Rerunning with the same ``output_dir``
resumes from the checkpoint without losing or duplicating rows. No job uses a watermark, because reports and
corrections must be processed no matter how late they arrive.
"""
