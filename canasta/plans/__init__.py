"""Runnable jobs and composed plans: the report, the notebook tables and the capture assembly."""
