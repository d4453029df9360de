"""Structured Streaming versions of the jobs that must keep up with arriving messages.

Arriving messages are a file stream of the message log in arrival (``ingestedAt``)
order.  Each job checkpoints its progress, so a restart neither loses nor repeats
input: plain appends use Spark's exactly-once file sink, and jobs that keep their
own tables write them per micro-batch under the batch id, so a re-run batch
replaces exactly what it wrote before.
"""
