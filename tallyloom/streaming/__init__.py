"""Streaming jobs. Each can be stopped and resumed from its checkpoint directory.

By default a job processes all available data and then stops. Given a trigger ``interval``, such
as ``"1 minute"``, it keeps running. No job uses a watermark, so late rows are never dropped.
"""
