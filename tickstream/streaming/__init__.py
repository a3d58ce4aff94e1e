"""The pipelines as Structured Streaming queries.

Stages are separate queries joined by tables, as the stages of a log-based
pipeline are joined by topics: each query reads a stream of files, keeps its
own checkpoint and appends to a file sink, whose commit log makes its output
exactly-once and lets the next stage read it as a stream.
"""
