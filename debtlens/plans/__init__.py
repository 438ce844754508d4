"""Pipelines composed from operators: the debt model and the jobs that run and publish it."""
