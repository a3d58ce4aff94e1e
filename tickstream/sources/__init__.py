"""Readers and writers: keyed log dumps, recorded frame files, wire codecs and sinks."""
