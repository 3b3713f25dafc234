"""Scheduled jobs that chain plans and write each stage's output to a warehouse."""
