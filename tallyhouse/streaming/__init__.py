"""Streaming jobs that incrementally update stored tables as files and rows arrive.

Rows can arrive months late and must still be counted, so no watermark could safely evict state.
The jobs therefore keep their state in the stored tables themselves: each micro-batch is aggregated
first, and then merged into only the affected partitions.
"""
