"""Structured Streaming jobs over arriving lines.

Row rules are the same Column expressions as the batch jobs; stateful steps
use Spark's watermarked operators where they fit (windowed counts,
de-duplication within a watermark) and applyInPandasWithState where a rule
needs per-visitor memory (burst detection, visitor profiles).
"""
