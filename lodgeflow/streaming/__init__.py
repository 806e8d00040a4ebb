"""Structured Streaming jobs that keep raw tables and metrics current as data arrives."""
