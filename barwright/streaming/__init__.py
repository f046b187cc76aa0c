"""Structured Streaming jobs over landing files.

No job uses a watermark, which would drop late data: years-old bars and trades booked weeks late
are normal here. Each job stores its checkpoint alongside its output and resumes from it on restart.
"""
