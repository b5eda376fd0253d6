"""Structured Streaming jobs that update tables incrementally as deliveries arrive.

Each job stores its checkpoint alongside its output and can be stopped and restarted at any point without
losing or duplicating rows. None uses a watermark, because reports can arrive years late and must
still be counted.
"""
