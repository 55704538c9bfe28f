"""Structured Streaming: ingestion from landing folders and live alerting.

Every job writes under a checkpoint, so a stopped or failed query resumes
where it left off. Appends go through Spark's file sink, whose commit log
makes each micro-batch visible exactly once. Running aggregates keep their
state in the checkpoint and publish each micro-batch's changed groups to a
change log tagged with the batch id; the current result is the latest entry
per group, so a replayed micro-batch rewrites the same values.
"""
