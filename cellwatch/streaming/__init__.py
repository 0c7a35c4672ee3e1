"""Continuous versions of the alarm and KPI jobs on Structured Streaming.

Each job reads its input incrementally with ``readStream``, keeps what it must
remember either in Spark's state store or in tables it writes per micro-batch,
and can be stopped and restarted from its checkpoint without losing or
repeating output. ``read_*`` functions give the result as it stands.
"""
