"""Streaming versions of the batch jobs, which process each file once and resume after restarts.

None uses a watermark. Trips arrive months late and meters report timestamps in future years, so a
watermark would drop valid trips. State is keyed by calendar period instead, which keeps it small.
"""
