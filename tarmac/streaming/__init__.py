"""Continuous processing of arriving feed files with Structured Streaming.

Every job keeps its progress in a checkpoint folder, so a restart resumes
where it stopped: files already committed are not read again and results
already written are not written twice.
"""
